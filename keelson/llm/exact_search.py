"""Exact top-k search by inner product with the MaxScore method.

Every dimension gives two terms, one for positive and one for negative values,
and each shard of rows keeps a posting list per term with the largest weight in
it.  A query's terms whose sign agrees add to a score, the others only take
away.  Sorted by the most they can add, the weakest terms are non-essential:
a row found under none of the others can't reach the k-th best score.  Only the
postings of essential terms are traversed; the rows found there are probed for
the rest, strongest term first, while their bound can still compete.

Queries and rows meet in blocks of bounded size.  Each block returns k rows per
query, and the shards' results are merged by rank.  Ties go to the smaller id.
Rows without a vector, or with null or non-finite components, take no part;
missing trailing components count as zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
QUERY_ROWS = 512


class Postings:
    """Posting lists of one shard: rows and absolute weights by dimension and sign."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, dims: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids = ids[order]  # in id order, so a row's number breaks ties
        terms = 2 * dims + (values < 0)
        n = int(terms.max()) + 1 + (int(terms.max()) + 1) % 2 if len(terms) else 0
        order = np.argsort(terms, kind="stable")
        starts = np.searchsorted(terms[order], np.arange(n + 1))
        rows, weights = place[rows[order]], np.abs(values[order])
        self.lists = [(rows[a:b], weights[a:b]) for a, b in zip(starts, starts[1:])]
        self.most = np.array([w.max() if len(w) else 0 for _, w in self.lists], np.int64)
        self.table = np.zeros((len(ids), n // 2), np.int64)
        for term, (r, w) in enumerate(self.lists):
            self.table[r, term // 2] = -w if term % 2 else w
        self.columns = np.ascontiguousarray(self.table.T)

    def top(self, query: np.ndarray, k: int, skip: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows, without the row of id ``skip``."""
        query = np.pad(query, (0, max(0, self.table.shape[1] - len(query))))[:self.table.shape[1]]
        dims = np.flatnonzero(query)
        terms = 2 * dims + (query[dims] < 0)
        bounds = np.abs(query[dims]) * self.most[terms]
        order = np.argsort(bounds)
        dims, terms, bounds = dims[order], terms[order], bounds[order]
        able = self.ids != skip
        # a first threshold: exact scores of the rows heaviest in the strongest term
        floor = None
        if len(terms) and len(self.lists[terms[-1]][0]) > k:
            rows, weights = self.lists[terms[-1]]
            seed = rows[np.argpartition(weights, -k - 1)[-8 * k - 1:]]
            seed = seed[able[seed]]
            if len(seed) >= k:
                floor = np.partition(self.table[seed] @ query, -k)[-k]
        reach = np.cumsum(bounds)  # the most that terms 0..i can add together
        weak = 0 if floor is None else int(np.searchsorted(reach, floor, "left"))
        if floor is None or floor <= 0:
            rows = np.flatnonzero(able)  # rows without any matching term compete too
            weak = len(terms)
            partial = np.zeros(len(rows), np.int64)
        else:
            found = np.zeros(len(self.ids), np.int64)
            seen = np.zeros(len(self.ids), bool)
            for i in range(weak, len(terms)):
                rows, weights = self.lists[terms[i]]
                found[rows] += weights * abs(int(query[dims[i]]))
                seen[rows] = True
            rows = np.flatnonzero(seen & able)
            partial = found[rows]
            if len(rows) > 8 * k:  # exact scores of the most promising rows raise the threshold
                seed = rows[np.argpartition(partial, -8 * k)[-8 * k:]]
                floor = max(floor, np.partition(self.table[seed] @ query, -k)[-k])
            rest = reach[weak - 1] if weak else 0
            strong = dims[weak:]
            for i, dim in enumerate(strong[::-1]):  # the values of the other sign take away
                if i % 8 == 0:
                    live = partial + rest >= floor
                    rows, partial = rows[live], partial[live]
                partial = partial + np.minimum(self.columns[dim][rows] * query[dim], 0)
        for i in range(weak - 1, -1, -1):
            if floor is not None:
                live = partial + reach[i] >= floor
                rows, partial = rows[live], partial[live]
            partial = partial + self.columns[dims[i]][rows] * query[dims[i]]
        best = np.lexsort((rows, -partial))[:k]
        return self.ids[rows[best]], partial[best]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, postings = None, None
        for batch in batches:
            for number, ids, vectors, query_ids, queries in zip(*batch.columns):
                if shard != number.as_py():
                    flat = vectors.values
                    sizes = np.diff(flat.offsets.to_numpy())
                    values = flat.flatten().to_numpy()
                    rows = np.repeat(np.arange(len(sizes)), sizes)
                    dims = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    real = values != 0
                    postings = Postings(ids.values.to_numpy(), rows[real], dims[real], values[real])
                    shard = number.as_py()
                out = []
                for query_id, query in zip(query_ids.values.to_numpy(), queries.values):
                    found, scores = postings.top(query.values.to_numpy(), k, query_id)
                    out.append((np.full(len(found), query_id), found, scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 ["query_id", "row_id", "score"])

    return run


def _blocks(vectors: DataFrame, rows: int, names: tuple[str, str, str]) -> DataFrame:
    """The vectors in blocks of about ``rows`` rows each."""
    n = max(1, -(-vectors.count() // rows))
    return (vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(n)).alias(names[0]))
            .agg(F.collect_list(F.struct("id", "v")).alias("all"))
            .select(names[0], F.col("all.id").alias(names[1]), F.col("all.v").alias(names[2])))


def top_inner_products(rows: DataFrame, queries: DataFrame, row_id: str, vector: str, k: int) -> DataFrame:
    """(query_id, rank, row_id, score): the k best other rows of each query.

    Both tables hold ids and arrays of whole numbers.  A query never finds its own id.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col(row_id).cast("long").alias("id"), F.col(vector).cast("array<bigint>").alias("v")).where(
            "id IS NOT NULL AND v IS NOT NULL AND NOT exists(v, x -> x IS NULL)")

    shards = _blocks(clean(rows), SHARD_ROWS, ("shard", "ids", "vectors"))
    asked = _blocks(clean(queries), QUERY_ROWS, ("block", "query_ids", "queries"))
    pairs = shards.crossJoin(asked.drop("block"))  # blocks, not rows: each holds hundreds of queries
    found = pairs.mapInArrow(_search(k), "query_id long, row_id long, score long")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "row_id")
    return (found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("row_id").alias(row_id), "score"))


def scaled_vectors(embeddings: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Each component x as floor(scale * x); vectors with null or non-finite components become null."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return embeddings.withColumn(vector, F.when(~bad, whole))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings of highest integer inner product for every fiftieth embedding."""
    vectors = scaled_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), "vec_id", "embedding", 5)
