"""Operators with one right answer, against brute-force versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import exact_search, line_dedup, repeated_passages
from keelson.llm.decontamination import find_contamination, hit_words, remove_contamination
from tests.llm.corpora import LOWER, ODD, frame, sentence, words


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    parts = [sentence(rnd, 30) for _ in range(6)]
    mixed = ["\n".join(rnd.choice(parts)[rnd.randrange(60):] for _ in range(rnd.randrange(1, 5))) for _ in range(60)]
    return ODD + mixed + mixed[:5]


def earlier_passages(texts, length):
    seen, kept = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            piece = data[k:k + length]
            if piece in seen:
                gone[k:k + length] = b"\1" * length
            seen.add(piece)
        kept.append(bytes(b for b, g in zip(data, gone) if not g))
    return kept


def test_repeated_passages_are_cut_at_their_later_places(spark, texts):
    cut = repeated_passages.remove_repeats(frame(spark, texts)).collect()
    want = earlier_passages(texts, 100)
    assert {r.doc_id: bytes(r.kept) for r in cut} == dict(enumerate(want))
    for row in cut:
        removed = sum(s.end - s.start for s in row.removed)
        assert removed + len(row.kept) == len((texts[row.doc_id] or "").encode())


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines_go(spark, texts, keep_first):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    lines = [(t or "").split("\n") for t in texts]
    holders = {}
    for i, own in enumerate(lines):
        for k, line in enumerate(own):
            holders.setdefault(key(line), []).append((i, k))
    common = {k: at for k, at in holders.items() if k and len({i for i, _ in at}) >= 3}
    got = line_dedup.drop_common_lines(frame(spark, texts), min_documents=3, keep_first=keep_first)
    assert got.columns == ["doc_id", "text", "text_length", "keep", "hits"]
    for row in got.collect():
        own = lines[row.doc_id]
        left = [x for k, x in enumerate(own) if key(x) not in common
                or keep_first and common[key(x)][0] == (row.doc_id, k)]
        assert (row.text or "") == "\n".join(left)
        assert row.keep == "own"


def test_lines_differ_by_letters_beyond_ascii(spark):
    got = line_dedup.drop_common_lines(frame(spark, ["Été", "éTé", "été", "ÉTÉ"]), min_documents=2)
    assert {r.doc_id: r.text for r in got.collect()} == {0: "Été", 1: "", 2: "", 3: "ÉTÉ"}


@pytest.mark.parametrize("max_windows", [2_000_000, 15])
def test_benchmark_words_are_found(spark, texts, max_windows):
    items = [texts[20][:200], texts[25][5:160], "Zoë été", "", None, texts[20][:200]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    windows = {}
    for i, item in enumerate(items):
        own = words(item)
        n = min(10, len(own))
        for k in range(len(own) - n + 1 if n else 0):
            windows.setdefault(tuple(own[k:k + n]), set()).add(str(i))
    found = find_contamination(frame(spark, texts), benchmark, max_windows=max_windows)
    for row in found.withColumn("n_hit", hit_words(F.col("hits"))).collect():
        own, hit, names = words(texts[row.doc_id]), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in windows:
                    names |= windows[tuple(own[k:k + n])]
                    hit.update(range(k, k + n))
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(names))


def test_benchmark_passages_go_and_the_rest_stays(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = frame(spark, [f"Before, {passage.upper()}! After", "clean text", None])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    spans = remove_contamination(docs, benchmark, whole_documents=False)
    assert {r.doc_id: r.text for r in spans.collect()} == {0: "Before, ! After", 1: "clean text", 2: None}
    assert {r.doc_id for r in remove_contamination(docs, benchmark).collect()} == {1, 2}
    nothing = benchmark.limit(0)
    assert remove_contamination(docs, nothing).count() == 3


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD_ROWS", 60)
    rnd = np.random.default_rng(5)
    vectors = {i: rnd.integers(-40, 40, 12).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 330)} | {400: [0] * 12, 401: [5], 402: [-3, 2]}
    odd = [(500, None), (501, [1, None]), (502, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "id long, v array<bigint>")
    got = exact_search.top_inner_products(table, table.where("id % 10 = 0"), "id", "v", 5).collect()
    pad = {i: np.array(v + [0] * (12 - len(v))) for i, v in (vectors | {502: []}).items()}
    want = {(q, n + 1, i, -s) for q in pad if q % 10 == 0
            for n, (s, i) in enumerate(sorted((-int(pad[q] @ v), i) for i, v in pad.items() if i != q)[:5])}
    assert {tuple(r) for r in got} == want


def test_empty_tables(spark):
    empty = frame(spark, ["x"]).limit(0)
    assert repeated_passages.remove_repeats(empty).count() == 0
    assert line_dedup.drop_common_lines(empty).count() == 0
    vectors = spark.createDataFrame([], "id long, v array<bigint>")
    assert exact_search.top_inner_products(vectors, vectors, "id", "v", 5).count() == 0


REPEATED = [(1, "menu\nAlpha"), (1, "menu\nAlpha"), (1, "Beta\nmenu"), (None, "menu\nGamma"), (2, "menu"), (2, None)]


def test_common_lines_where_ids_repeat_or_lack(spark):
    rows = spark.createDataFrame(REPEATED, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in line_dedup.drop_common_lines(rows, min_documents=4).collect()]
    assert sorted(kept, key=str) == sorted(
        [(1, "Alpha"), (1, "Alpha"), (1, "Beta"), (None, "Gamma"), (2, ""), (2, None)], key=str)
    # a row delivered twice counts once: the menu stands in four documents
    again = line_dedup.drop_common_lines(rows, min_documents=5).collect()
    assert sorted(map(tuple, again), key=str) == sorted(REPEATED, key=str)


def test_repeated_passages_where_ids_repeat(spark):
    rnd = random.Random(12)
    one, two = sentence(rnd, 40), sentence(rnd, 40)
    rows = [(5, one), (5, one), (5, f"{two} x"), (7, two), (9, one), (9, "short"), (None, one)]
    cut = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    got = sorted((r.doc_id, bytes(r.kept).decode()) for r in cut.collect())
    assert got == sorted([(5, one), (5, f"{two} x"), (7, ""), (9, ""), (9, "short")])
