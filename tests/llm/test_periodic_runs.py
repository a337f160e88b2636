"""Runs of repeated words against a search of every period."""

import hashlib
import random
import re

import numpy as np

from keelson.llm.periodic_runs import collapse_runs, find_runs, run_report
from tests.llm.corpora import ODD, frame


def all_runs(words: list) -> list[tuple[int, int, int]]:
    best = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                best.setdefault((i, j + q), q)
            i = j + 1
    return sorted((i, j - i, q) for (i, j), q in best.items())


def stuck_texts(rnd: random.Random, n: int) -> list[str]:
    texts = []
    for _ in range(n):
        words = []
        while len(words) < rnd.randrange(120):
            phrase = [rnd.choice("ab" if rnd.random() < 0.5 else "abcdé") for _ in range(rnd.choice([1, 1, 2, 3, 5, 9]))]
            words += (phrase * rnd.randrange(1, 8))[:rnd.randrange(1, 60)]
        texts.append("".join(w + rnd.choice([" ", "\n", "\t ", "  "]) for w in words))
    return texts


def test_runs_and_collapsed_texts_equal_a_full_search(spark):
    texts = [*ODD, *stuck_texts(random.Random(4), 400), "x " * 5000, "a b c " * 700 + "d", "  " * 9]
    rows = {r.doc_id: r for r in collapse_runs(frame(spark, texts)).collect()}
    report = {r.doc_id: r for r in run_report(frame(spark, texts)).collect()}
    assert len(rows) == len(report) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = all_runs(words)
        assert [tuple(r) for r in rows[i].runs] == want, (i, text)
        gone = {k for start, length, q in want for k in range(start + q, start + length)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert rows[i].collapsed == collapsed and rows[i].keep == "own"
        start, length, q = min(want, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        listed = "".join("%d,%d,%d\n" % r for r in want)
        assert tuple(report[i]) == (i, len(want), start, length, q, 1000 * length // q if q else None,
                                    hashlib.sha256(listed.encode()).hexdigest(),
                                    hashlib.sha256(collapsed.encode()).hexdigest())


def test_work_stays_small_on_one_endless_word():
    begin, end, period = find_runs(np.full(1_000_000, 7, np.uint64), np.zeros(1_000_000, np.int64))
    assert (begin.tolist(), end.tolist(), period.tolist()) == ([0], [1_000_000], [1])


def test_empty_table(spark):
    assert collapse_runs(frame(spark, ["a"]).limit(0)).count() == 0
