"""Group documents whose word shingles are nearly the same.

1. Texts with the same words are copies; one row stands for all of them.
2. ProbMinHash signatures: each shingle, weighted by its occurrences, sends a
   Poisson process of arrivals to random registers, and the earliest arrival
   wins a register.  A shingle stops once its next arrival is later than every
   register's winner.  The share of equal registers estimates the probability
   Jaccard similarity.  A text that repeats shingles gets a second signature with
   all weights 1, which estimates the similarity of the shingle sets; for other
   texts both are the same.
3. Banding: texts that agree on all registers of a band share a bucket.
4. Verification: the exact Jaccard similarity of the shingle sets decides.
   First the most central member of each bucket (the one that shares most
   buckets with others) is compared with all others, and what stays outside its
   class gets the next pivot, as long as a pass finds links.  That joins large
   groups of copies at a cost that grows with their members.  Then every pair
   of a bucket that still lies in two classes is compared, so no link is missed.
   Set sizes and parity bitmaps rule out most of these pairs beforehand: the
   bits in which two bitmaps differ can't outnumber the shingles in which the
   sets differ.

Null texts and texts without words are duplicates of nothing.  A text shorter
than a shingle is one shingle.  A document's class is named by the smallest id
in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.text_bytes import BASE, find_words, mix, prefix_hashes, span_hashes, text_slices, window_hashes
from keelson.llm.text_columns import with_text_columns
from keelson.operators.components import connected_components
from keelson.session import checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 30, 6  # misses one pair in 9,000 at a similarity of 0.8
PARITY_BITS = 2048


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
    """Text, hash (48 bits) and occurrences of each distinct shingle, sorted; and the words."""
    _, _, words, at = find_words(data, offsets)
    sizes = np.diff(at)
    texts = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    hashes = window_hashes(words, size)
    starts = np.flatnonzero(texts[:len(hashes)] == texts[size - 1:]) if len(hashes) else np.empty(0, np.int64)
    short = np.flatnonzero((sizes > 0) & (sizes < size))
    whole = span_hashes(prefix_hashes(words), at[:-1][short], at[1:][short])
    keys = np.concatenate([texts[starts] << np.uint64(48) | hashes[starts] >> np.uint64(16),
                           short.astype(np.uint64) << np.uint64(48) | whole >> np.uint64(16)])
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts, (words, at)


def signatures(texts: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n: int, registers: int) -> np.ndarray:
    """ProbMinHash: the winning shingle of each register for each of ``n`` texts."""
    times = np.full(n * registers, np.inf)
    winners = np.zeros(n * registers, np.uint64)
    clock = np.zeros(len(texts))
    done, step = 0, 1
    while len(texts):
        # the next ``step`` arrivals of every shingle that can still win
        turns = np.arange(done + 1, done + step + 1, dtype=np.uint64) * np.uint64(BASE)
        draws = mix(shingles[:, None] + turns)
        waits = -np.log(((draws >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weights[:, None]
        arrivals = clock[:, None] + np.cumsum(waits, 1)
        latest = times.reshape(n, registers).max(1)
        early = arrivals < latest[texts][:, None]
        places = (texts[:, None] * registers + (mix(draws) % np.uint64(registers)).astype(np.int64))[early]
        arrived, who = arrivals[early], np.broadcast_to(shingles[:, None], early.shape)[early]
        np.minimum.at(times, places, arrived)
        won = times[places] == arrived
        winners[places[won]] = who[won]
        active = arrivals[:, -1] < times.reshape(n, registers).max(1)[texts]
        texts, shingles, weights, clock = texts[active], shingles[active], weights[active], arrivals[active, -1]
        done, step = done + step, min(done + step, 64)
    return winners.reshape(n, registers)


def _sign(size: int, bands: int, rows: int):
    """Two word-sequence hashes and the band keys of each text; no keys without words."""

    def band_keys(won: np.ndarray) -> np.ndarray:
        keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(won), 1))
        for i in range(rows):
            keys = mix(keys * np.uint64(BASE) + won[:, i::rows])
        return keys

    def compute(texts: pa.Array) -> list[pa.Array]:
        parts = []
        for first, end, data, offsets in text_slices(texts):
            # 48-bit shingle keys leave room for 65,536 texts in one call
            for a in range(0, end - first, 65_000):
                own = offsets[a:min(a + 65_000, end - first) + 1]
                n = len(own) - 1
                text, shingle, counts, (words, at) = _shingles(data[own[0]:own[-1]], own - own[0], size)
                present = np.unique(text)
                won = np.zeros((n, bands * rows), np.uint64)
                won[present] = signatures(np.searchsorted(present, text), shingle, counts, len(present), bands * rows)
                repeats = np.unique(text[counts > 1])
                among = np.isin(text, repeats)
                plain = signatures(np.searchsorted(repeats, text[among]), shingle[among],
                                   np.ones(np.count_nonzero(among)), len(repeats), bands * rows)
                keys = np.concatenate([band_keys(won), np.zeros((n, bands), np.uint64)], 1)
                held = np.zeros(keys.shape, bool)
                held[:, :bands] = (np.diff(at) > 0)[:, None]
                keys[repeats, bands:] = band_keys(plain)
                held[repeats, bands:] = keys[repeats, bands:] != keys[repeats, :bands]
                one = span_hashes(prefix_hashes(words), at[:-1], at[1:])
                two = span_hashes(prefix_hashes(mix(words ^ np.uint64(BASE))), at[:-1], at[1:])
                parts.append((one, two, held.sum(1), keys[held]))
        one, two, sizes, keys = (np.concatenate(c) for c in zip(*parts))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes))).cast(pa.int32()),
                                         pa.array(keys.view(np.int64)))
        return [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), lists]

    return compute


def _sets(size: int):
    """The sorted 32-bit shingle hashes of each text, their number and the parity bitmap."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        found, sizes, parities = [], [], []
        for first, end, data, offsets in text_slices(texts):
            for i in range(end - first):
                _, shingle, _, _ = _shingles(data[offsets[i]:offsets[i + 1]], np.array([0, offsets[i + 1] - offsets[i]]),
                                             size)
                hashes = np.unique((shingle >> np.uint64(16)).astype("<u4"))
                found.append(hashes.tobytes())
                sizes.append(len(hashes))
                odd = np.bincount(hashes % PARITY_BITS, minlength=PARITY_BITS) & 1
                parities.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
        return [pa.array(found, pa.binary()), pa.array(sizes, pa.int32()), pa.array(parities, pa.list_(pa.int64()))]

    return compute


def _similar(least: float):
    """Keep the pairs whose sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(one.as_buffer(), "<u4"), np.frombuffer(two.as_buffer(), "<u4")
                small, large = sorted((len(a), len(b)))
                common = len(np.intersect1d(a, b, assume_unique=True)) if small >= least * large else 0
                keep.append(common >= least * (small + large - common) > 0)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _with_classes(rows: DataFrame, classes: DataFrame | None) -> DataFrame:
    """``rows`` with the class of their document; an unlinked document is its own class."""
    if classes is None:
        return rows.withColumn("class", F.col("doc"))
    return rows.join(classes, "doc", "left").withColumn("class", F.coalesce("class", "doc"))


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the similarity, stored."""
    return (pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(_similar(similarity), "a long, b long").checkpoint())


def _merged(links: DataFrame, classes: DataFrame | None) -> DataFrame:
    """The classes after adding ``links``."""
    if classes is not None:
        links = links.union(classes.select("doc", "class"))
    return (connected_components(links, "a", "b")
            .select(F.col("node").alias("doc"), F.col("component").alias("class")).checkpoint())


def _open_pairs(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) that share a bucket, lie in two classes and may reach the similarity.

    One of two classes isn't the largest of the bucket, so members outside the
    largest are joined with all, and a large class is never paired with itself.
    """
    largest = (members.groupBy("bucket", "class").agg(F.count("*").alias("n"))
               .groupBy("bucket").agg(F.max(F.struct("n", "class")).alias("top"), F.count("*").alias("classes"))
               .where("classes > 1").select("bucket", F.col("top.class").alias("largest")))
    mixed = (members.select("bucket", "doc", "class").join(largest, "bucket")
             .join(sets.select("doc", "size", "parity"), "doc"))
    one = mixed.where("class <> largest").select(
        "bucket", *(F.col(c).alias(f"{c}_a") for c in ("doc", "class", "size", "parity")))
    two = mixed.select("bucket", "largest", *(F.col(c).alias(f"{c}_b") for c in ("doc", "class", "size", "parity")))
    differing = reduce(add, (F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i]))
                             for i in range(PARITY_BITS // 64)))
    total = F.col("size_a") + F.col("size_b")
    return (one.join(two, "bucket")
            .where("class_a <> class_b AND (class_b = largest OR doc_a < doc_b)")
            .where(F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b") - 1e-6)
            .where((1 + similarity) * differing <= (1 - similarity) * total + 1e-6)
            .select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b")).distinct())


def duplicate_classes(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                      similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id among its near copies."""
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("body"))
    signed = with_text_columns(texts, ["body"], "one long, two long, keys array<long>", _sign(size, bands, rows),
                               drop=["body"]).checkpoint()
    filled = signed.where(F.size("keys") > 0)
    firsts = filled.groupBy("one", "two").agg(F.min("doc").alias("doc"))
    distinct = filled.join(firsts, ["one", "two", "doc"], "left_semi").dropDuplicates(["doc"])

    # buckets with more than one text, and how central each member is
    members = distinct.select("doc", F.explode("keys").alias("bucket"))
    crowds = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(crowds, "bucket")
    weights = members.groupBy("doc").agg(F.sum("n").alias("weight"))
    members = members.join(weights, "doc").select("bucket", "doc", "weight").checkpoint()
    sets = with_text_columns(texts.join(members.select("doc").distinct(), "doc"), ["body"],
                             "shingles binary, size int, parity array<long>", _sets(size), drop=["body"]).dropDuplicates(["doc"]).checkpoint()

    left, classes = members.withColumn("class", F.col("doc")), None
    while True:
        # the most central member of each bucket that no earlier pivot of the bucket has reached
        pivots = left.groupBy("bucket").agg(F.min(F.struct(-F.col("weight"), "doc", "class")).alias("p")).select(
            "bucket", F.col("p.doc").alias("pivot"), F.col("p.class").alias("pivot_class")).checkpoint()
        pairs = (_with_classes(members, classes).join(pivots, "bucket").where("class <> pivot_class")
                 .select(F.least("doc", "pivot").alias("a"), F.greatest("doc", "pivot").alias("b")).distinct())
        links = _verified(pairs, sets, similarity)
        if links.isEmpty():
            break
        classes = _merged(links, classes)
        reached = _with_classes(pivots.select("bucket", F.col("pivot").alias("doc")), classes).select("bucket", "class")
        left = (_with_classes(left.drop("class"), classes)
                .join(reached, ["bucket", "class"], "left_anti").checkpoint())

    links = _verified(_open_pairs(_with_classes(members, classes), sets, similarity), sets, similarity)
    if not links.isEmpty():
        classes = _merged(links, classes)
    if classes is None:
        classes = distinct.select("doc", F.col("doc").alias("class")).limit(0)
    named = _with_classes(firsts, classes)
    copies = filled.select("doc", "one", "two").join(named.drop("doc"), ["one", "two"]).select("doc", "class")
    return (copies.union(signed.where(F.size("keys") == 0).select("doc", F.col("doc").alias("class")))
            .select(F.col("doc").alias(doc_id), F.col("class").alias("class_id")))


def drop_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``documents`` with one document of each class: the one with the smallest id.

    Of rows with the same id and text one is kept.  A row without an id can't be
    told from others, so all such rows are kept and none stands for a class.
    """
    named = documents.where(F.col(doc_id).isNotNull())
    firsts = duplicate_classes(named, doc_id, text, **options).where(F.col(doc_id) == F.col("class_id"))
    kept = named.join(firsts.select(doc_id).distinct(), doc_id, "left_semi").dropDuplicates([doc_id, text])
    return kept.select(*documents.columns).union(documents.where(F.col(doc_id).isNull()))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
