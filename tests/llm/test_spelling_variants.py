"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from keelson.llm.spelling_variants import neighbour_keys, reduced_keys, spelling_variants
from tests.llm.corpora import LOWER, ODD, frame


def edits(word: str, letters: str) -> set[str]:
    cuts = range(len(word) + 1)
    return ({word[:i] + word[i + 1:] for i in cuts[:-1]} | {word[:i] + c + word[i:] for i in cuts for c in letters}
            | {word[:i] + c + word[i + 1:] for i in cuts[:-1] for c in letters}) - {word}


def expected(texts: list[str | None], letters: str) -> dict:
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    rows = {}
    for word, n in counts.items():
        near = edits(word, letters) & counts.keys()
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 10 * n else None
        rows[word] = [form, word, n, len(near), counts.get(form)]
    for row in rows.values():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return rows


def test_variants_equal_all_pairs(spark):
    rnd = random.Random(2)
    letters = "aeinrÉé÷z"
    texts = list(ODD)
    for size in (7, 8, 9, 30, 40, 41, 42, 200):
        for _ in range(6):
            word = "".join(rnd.choice(letters) for _ in range(size))
            for times in (400, 30, 3, 2):  # each a misspelling of the one before, and rarer
                texts += [f"{word.upper() if rnd.random() < 0.01 else word}, " * (times // 2)] * 2
                word = rnd.choice(sorted(edits(word, letters)))
    want = expected(texts, letters + letters.upper().translate(LOWER))
    got = spelling_variants(frame(spark, texts)).collect()
    assert {r.word: list(r)[1:] for r in got} == want and len(got) == len(want)
    assert any(want[w][1] not in (w, want[w][0]) for w in want)


def test_neighbourhoods_are_complete_and_single():
    rnd = random.Random(3)
    for _ in range(40):
        word = "".join(rnd.choice("abcdefgh") for _ in range(rnd.randrange(1, 12)))
        _, keys = neighbour_keys(pa.array(["other", word]))
        row, keys = neighbour_keys(pa.array([word]))
        near = reduced_keys(pa.array(sorted(edits(word, "abcdefgh") | {word}), pa.string()))
        assert sorted(keys.tolist()) == sorted(near.tolist()) and set(row.tolist()) == {0}


def test_no_words(spark):
    assert spelling_variants(frame(spark, ["short"]).limit(0)).count() == 0
    assert spelling_variants(frame(spark, ["short", None])).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(frame(spark, ["short"]), times=1)
