"""Group spelling variants: words one edit apart, led by the frequent form.

Two words are near if they differ by one inserted, deleted or replaced letter.
Trying all edits with a full alphabet gives hundreds of strings a word.  Here
letters are first hashed to a few symbols: words one edit apart are at most one
edit apart as reduced words too.  So each word gives the full neighbourhood of
its reduced word, which is joined with the reduced vocabulary, and what meets
is verified on the letters themselves.  Reduced words are 64-bit hashes that
follow an edit without reading the word again.

A bitmap of the reduced vocabulary, of fixed size, goes to all tasks first and
keeps out neighbours that no word has; it only saves work, however full it is.

A neighbourhood grows with the square of a word's length, so words of more than
``LONG`` letters are found by their halves instead: a single edit leaves one
half of the shorter word as it is.

The text is read once, to count its words.  Null and empty texts have none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.text_bytes import BASE, mix, powers
from keelson.session import scratch_path

SYMBOLS = 8
LONG = 40
BITMAP_BITS = 1 << 26
BUCKET_BITS = 1 << 15  # bits in each binary value that bitmap_construct_agg returns
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(documents: DataFrame, text: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n) of every word of at least ``least_letters`` letters that occurs
    ``least_count`` times.  A word is a run of Latin letters, A-Z in lower case."""
    pattern = F.lit(f"[{LETTERS}]{{{least_letters},}}")
    found = documents.select(F.explode(F.regexp_extract_all(F.col(text), pattern, F.lit(0))).alias("w"))
    lowered = F.when(F.lower("w") == F.col("w"), F.col("w")).otherwise(F.translate("w", UPPER, LOWER))
    return found.groupBy(lowered.alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def _symbols(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Symbols (1 to SYMBOLS) of all words, one after another, and the bounds of each."""
    texts = words.to_pylist()
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return (letters % SYMBOLS + 1).astype(np.uint64), np.cumsum([0, *map(len, texts)])


def _terms(words: pa.Array) -> tuple[np.ndarray, ...]:
    """Per letter: its word, symbol, weight, and the sum of terms before it in the word."""
    symbols, bounds = _symbols(words)
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(words)), sizes)
    weight = powers(BASE, int(sizes.max(initial=0)) + 1)[np.arange(len(row)) - bounds[:-1][row]]
    sums = np.append(np.uint64(0), np.cumsum(symbols * weight, dtype=np.uint64))
    return row, symbols, weight, sums[:-1] - sums[bounds[:-1]][row], sums[bounds[1:]] - sums[bounds[:-1]], sizes


def reduced_keys(words: pa.Array) -> np.ndarray:
    """Hash of each reduced word."""
    return mix(_terms(words)[4])


def neighbour_keys(words: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(word's place, hash) of every reduced word at most one edit away, each
    once; with the bitmap ``known``, only those that it may hold."""
    row, symbol, weight, before, total, sizes = _terms(words)
    base, back = np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))
    after = total[row] - before  # this letter and those behind it
    every = np.arange(len(words))
    rows, keys = [every, row], [total, before + (after - symbol * weight) * back]
    for new in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        rows += [row, row, every]
        keys += [total[row] + (new - symbol) * weight,  # replaced
                 before + new * weight + after * base,  # inserted before the letter
                 total + new * powers(BASE, int(sizes.max(initial=0)) + 1)[sizes]]  # and at the end
    found = []
    for r, k in zip(rows, map(mix, keys)):
        if known is not None:
            bit = k % np.uint64(BITMAP_BITS)
            held = (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
            r, k = r[held], k[held]
        found.append((r, k))
    pairs = np.unique(np.rec.fromarrays([np.concatenate(c) for c in zip(*found)], names="row,key"))
    return pairs.row, pairs.key


def _bitmap(vocabulary: DataFrame) -> np.ndarray:
    """One bit per reduced word: at most BITMAP_BITS / 8 bytes, whatever the vocabulary."""
    bit = F.pmod("key_low", F.lit(BITMAP_BITS))
    buckets = vocabulary.select((bit / BUCKET_BITS).cast("long").alias("bucket"), (bit % BUCKET_BITS).alias("bit")) \
        .groupBy("bucket").agg(F.expr("bitmap_construct_agg(bit)").alias("bits"))
    known = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in buckets.toLocalIterator():
        part = np.frombuffer(row.bits, np.uint8)
        known[row.bucket * len(part):(row.bucket + 1) * len(part)] = part
    return known


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = reduced_keys(batch.column(0))
        low = (keys % np.uint64(BITMAP_BITS)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64)), pa.array(low)],
                                         ["word", "n", "key", "key_low"])


def _halves(word: Column) -> Column:
    """The first and the last h letters, for every h that half of the shorter
    word of a near pair can have."""
    size = F.length(word)
    half = F.array_distinct(F.array(F.floor((size - 1) / 2), F.floor(size / 2)))
    return F.flatten(F.transform(half, lambda h: F.array(
        F.struct(F.lit("first").alias("side"), F.substring(word, F.lit(1), h.cast("int")).alias("half")),
        F.struct(F.lit("last").alias("side"), F.substring(word, size - h.cast("int") + 1, h.cast("int")).alias("half")))))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) of every near pair, in both directions."""
    spark = vocabulary.sparkSession
    known = spark.sparkContext.broadcast(_bitmap(vocabulary))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                words = batch.column(0).slice(first, 2000)
                row, key = neighbour_keys(words, known.value)
                yield pa.RecordBatch.from_arrays([words.take(pa.array(row)), pa.array(key.view(np.int64))],
                                                 ["word", "key"])

    size = F.length("word")
    reduced = vocabulary.where(size <= LONG).select("word").mapInArrow(neighbours, "word string, key long")
    others = vocabulary.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    halves = vocabulary.where(size >= LONG).select("word", "n", F.explode(_halves(F.col("word"))).alias("part"))
    long = halves.where(size > LONG).select("word", "part").join(
        halves.select("part", F.col("word").alias("near"), F.col("n").alias("near_n")), "part")
    one_edit = F.levenshtein("word", "near", 1) == 1
    return reduced.join(others, "key").where(one_edit).select("word", "near", "near_n") \
        .unionByName(long.where(one_edit).select("word", "near", "near_n").distinct())


def _roots(forms: DataFrame, hops: int) -> DataFrame:
    """(word, root): forms followed to the last; each join doubles the way gone."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(hops, 1)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"))
    return roots


def spelling_variants(documents: DataFrame, text: str = "text", least_letters: int = 7, least_count: int = 2,
                      times: int = 10) -> DataFrame:
    """Every word with its count ``n`` and number of near words ``n_near``.

    ``form`` is the most frequent near word (ties: the first in code-point
    order) if it occurs at least ``times`` as often, else null; ``form_n`` is
    its count.  ``root`` is the last word that forms lead to, or the word."""
    if times < 2:
        raise ValueError("times must be 2 or more, or forms could lead in a circle")
    spark = documents.sparkSession
    path = scratch_path(spark, "vocabulary")
    word_counts(documents, text, least_letters, least_count) \
        .mapInArrow(_with_keys, "word string, n long, key long, key_low long").write.parquet(f"{path}/words")
    vocabulary = spark.read.parquet(f"{path}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    leads = -F.col("best.n") >= times * F.col("n")
    vocabulary.select("word", "n").join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.word")).alias("form"),
        F.when(leads, -F.col("best.n")).alias("form_n")).write.parquet(f"{path}/forms")
    words = spark.read.parquet(f"{path}/forms")
    most = words.agg(F.max("n")).first()[0] or 1
    hops = 1 + int(math.log(most, times))  # the count grows by ``times`` with each
    roots = _roots(words.where(F.col("form").isNotNull()), hops)
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
