"""Grade documents by ordinal regression on hashed text features.

A cumulative-link model: all grades share one weight per hashed feature, and
ordered thresholds cut the score into grades, P(grade > k) = 1 / (1 +
exp(t_k - score)).  It gives an expected grade and the probability of the best
grade, by which documents are selected.

Features are the words of the whole text, their beginnings, the runs of symbols
and the shares of repeated words and of symbols; each counts once however often
it occurs.  The model is
fitted on at most ``max_rated`` rated documents, chosen by a hash of their id,
so its cost is bounded; every document is scored.  A null or empty text has
no features and its score is that of the bias.  Unrated rows, rows without a
text and ratings of unknown ids are left out of the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.text_bytes import BYTE_CODES, WORD_CODES, find_words, mix, prefix_hashes, span_hashes, text_slices
from keelson.llm.text_columns import boxed, with_text_columns

BUCKET_BITS = 20
MAX_RATED = 12_000
LEAST_PROBABILITY = 0.5
# Visible characters that belong to no word.
SYMBOL_CODES = np.where((WORD_CODES == 0) & (np.arange(256) > 32), BYTE_CODES, np.uint64(0))


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all texts' distinct features, and where each text's begin."""
    found, sizes = [], []
    for first, end, data, offsets in text_slices(texts):
        starts, ends, words, at = find_words(data, offsets)
        n = end - first
        text = np.repeat(np.arange(n), np.diff(at))
        lower = np.where((data >= 65) & (data <= 90), data + 32, data)
        sums = prefix_hashes(BYTE_CODES[lower])
        parts, owners = [words], [text]
        for size in (4, 5):
            long = ends - starts > size
            parts.append(mix(span_hashes(sums, starts[long], starts[long] + size) + np.uint64(size)))
            owners.append(text[long])
        _, _, runs, marks_at = find_words(data, offsets, SYMBOL_CODES)
        parts.append(mix(runs))
        owners.append(np.repeat(np.arange(n), np.diff(marks_at)))
        # shares of repeated words and of symbols, in tenths
        again = np.flatnonzero((words[1:] == words[:-1]) & (text[1:] == text[:-1]))
        repeats = np.bincount(text[again], minlength=n) / np.maximum(np.diff(at), 1)
        symbols = np.diff(marks_at) / np.maximum(np.diff(at), 1)
        for kind, share in enumerate((repeats, np.minimum(symbols, 2))):
            for copy in range(4):  # several buckets, so a share weighs as much as a few words
                parts.append(mix((np.ceil(share * 10) + 100 * (4 * kind + copy + 1)).astype(np.uint64)))
                owners.append(np.arange(n))
        buckets = np.concatenate(parts) >> np.uint64(64 - BUCKET_BITS)
        keys = np.unique(np.concatenate(owners).astype(np.uint64) << np.uint64(BUCKET_BITS) | buckets)
        found.append((keys & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int32))
        sizes.append(np.bincount((keys >> np.uint64(BUCKET_BITS)).astype(np.int64), minlength=n))
    return np.concatenate(found), np.append(0, np.cumsum(np.concatenate(sizes)))


@dataclass
class OrdinalModel:
    """Shared weights and ordered thresholds; grades run from 0 to len(thresholds)."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, features: np.ndarray, at: np.ndarray) -> np.ndarray:
        """P(grade > k) per text and threshold."""
        sums = np.append(0, np.cumsum(self.weights[features], dtype=float))
        return 1 / (1 + np.exp(self.thresholds - (sums[at[1:]] - sums[at[:-1]])[:, None]))


def fit_ordinal(features: np.ndarray, at: np.ndarray, grades: np.ndarray, steps: int = 1200, rate: float = 0.1,
                shrink: float = 2e-3, batch: int = 64, least_texts: int = 40, seed: int = 7) -> OrdinalModel:
    """Adaptive gradient descent on the likelihood of the graded texts.

    Features of fewer than ``least_texts`` texts would only be learnt by heart and get no weight.
    """
    common = np.bincount(features, minlength=1 << BUCKET_BITS) >= least_texts
    kept = common[features]
    features, at = features[kept], np.append(0, np.cumsum(kept))[at]
    levels = max(int(grades.max()), 1)
    model = OrdinalModel(np.zeros(1 << BUCKET_BITS), np.linspace(-1, 1, levels) if levels > 1 else np.zeros(1))
    seen = np.full(1 << BUCKET_BITS, 1e-6)
    random = np.random.default_rng(seed)
    for _ in range(-(-steps * batch // max(len(grades), batch))):  # whole passes over the texts
        order = random.permutation(len(grades))
        for i in range(0, len(order), batch):
            rows = order[i:i + batch]
            sizes = at[rows + 1] - at[rows]
            own = np.repeat(at[rows] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
            cells = features[own]
            above = model.above(cells, np.append(0, np.cumsum(sizes)))
            # likelihood of the grade is the difference of two neighbouring tails
            padded = np.pad(above, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
            y = grades[rows]
            high, low = padded[np.arange(len(y)), y], padded[np.arange(len(y)), y + 1]
            slope_high, slope_low = high * (1 - high), low * (1 - low)
            chance = np.maximum(high - low, 1e-9)
            pull = np.repeat((slope_high - slope_low) / chance, sizes)
            used, place = np.unique(cells, return_inverse=True)
            step = np.bincount(place, pull) / len(rows) - shrink * model.weights[used]
            seen[used] += step**2
            model.weights[used] += rate * step / np.sqrt(seen[used])
            for k in range(levels):
                move = np.where(y == k + 1, -slope_high, 0) + np.where(y == k, slope_low, 0)
                model.thresholds[k] += 0.05 * (move / chance).mean()
            model.thresholds.sort()
    return model


def fit_quality_model(documents: DataFrame, ratings: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      grade: str = "grade", max_rated: int = MAX_RATED) -> OrdinalModel:
    """Fit on ``ratings`` (id and whole-number grade from 0) of at most ``max_rated`` documents."""
    rated = (ratings.select(F.col(doc_id).alias("doc"), F.col(grade).cast("int").alias("grade"))
             .where("doc IS NOT NULL AND grade >= 0").orderBy(F.xxhash64("doc"), "grade").limit(max_rated))
    texts = documents.select(F.col(doc_id).alias("doc"), F.col(text).alias("body")).where("body IS NOT NULL")

    def features(column: pa.Array) -> list[pa.Array]:
        cells, at = hashed_features(column)
        return [pa.array([cells[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())]

    # the rated rows are at most max_rated, so they can go to every task
    table = with_text_columns(texts.join(F.broadcast(rated), "doc"), ["body"], "features binary", features,
                              drop=["body"]).select("doc", "grade", "features").toArrow().sort_by(
                                  [("doc", "ascending"), ("grade", "ascending")])
    if not table.num_rows:
        return OrdinalModel(np.zeros(1 << BUCKET_BITS), np.zeros(1))
    cells = [np.frombuffer(x.as_buffer(), np.int32) for x in table["features"]]
    at = np.append(0, np.cumsum([len(c) for c in cells]))
    return fit_ordinal(np.concatenate(cells), at, table["grade"].to_numpy())


def grade_documents(documents: DataFrame, model: OrdinalModel, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``documents`` with ``expected_grade`` and ``best_probability``, that of the highest grade."""
    shared = documents.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds))

    def score(column: pa.Array) -> list[pa.Array]:
        above = OrdinalModel(*shared.value).above(*hashed_features(column))
        return [pa.array(above.sum(1)), pa.array(above[:, -1])]

    return with_text_columns(documents, [text], "expected_grade double, best_probability double", score, drop)


def label_grade() -> Column:
    """0 for toxic, 1 for poor and 2 for good documents; null if a label is missing."""
    return F.when(F.col("toxic") == 1, 0).when(F.col("toxic").isNotNull(), F.col("quality") + 1)


def select_documents(documents: DataFrame, ratings: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     least: float = LEAST_PROBABILITY) -> DataFrame:
    """``documents`` that have the best grade with a probability of ``least`` or more."""
    model = fit_quality_model(documents, ratings, doc_id, text)
    graded = grade_documents(boxed(documents, text), model, "body", drop=("body",))
    return graded.where(F.col("best_probability") >= least).select("row.*")


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade, probability of the best grade and the selection of each document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality_model(documents, labels.select("doc_id", label_grade().alias("grade")))
    graded = grade_documents(documents, model, drop=("text",))
    return graded.withColumn("selected", F.col("best_probability") >= LEAST_PROBABILITY)
