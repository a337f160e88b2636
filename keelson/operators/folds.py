"""Deterministic stratified folds without a one-task window per class.

Within each label value, rows are ranked by id; the first (n mod k) folds get
one row more.  The rank is computed in id-range buckets: bucket boundaries
come from approximate quantiles of the id (a bounded list), each bucket is
ranked in its own task, and exact offsets come from the small
(label, bucket) count table.  The result equals a global per-class ranking.

Only labels and ids are ranked.  They give the first id of each fold, by which
every row finds its fold where it lies.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 10_000


def class_rank(df: DataFrame, label: str, key: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds ``__rank`` (0-based rank of ``key`` within its ``label``) and ``__class_n``."""
    n = df.count()
    buckets = max(1, min(MAX_BUCKETS, math.ceil(n / rows_per_bucket)))
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = df.select(F.percentile_approx(F.col(key).cast("double"), probs, 10_000)).first()[0]
        splits = [-math.inf] + sorted(set(bounds)) + [math.inf]
        keyed = df.withColumn("__kd", F.col(key).cast("double"))
        bucketed = Bucketizer(splits=splits, inputCol="__kd", outputCol="__bucket") \
            .transform(keyed).drop("__kd")
    else:
        bucketed = df.withColumn("__bucket", F.lit(0.0))
    counts = bucketed.groupBy(label, "__bucket").agg(F.count(F.lit(1)).alias("__bn"))
    w = Window.partitionBy(label).orderBy("__bucket")
    offsets = counts.select(
        label, "__bucket",
        (F.sum("__bn").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("__bn")).alias("__off"),
        F.sum("__bn").over(Window.partitionBy(label)).alias("__class_n"))
    local = F.row_number().over(Window.partitionBy(label, "__bucket").orderBy(key)) - 1
    ranked = bucketed.withColumn("__local", local)
    out = ranked.join(F.broadcast(offsets), [label, "__bucket"], "inner")
    return out.withColumn("__rank", F.col("__local") + F.col("__off")).drop("__local", "__off", "__bucket")


def stratified_fold(df: DataFrame, label: str, key: str, k: int, name: str = "fold") -> DataFrame:
    """Fold 0..k-1: consecutive id-ordered groups per label, larger groups first.

    ``df`` is read once to find the folds, so store it first if it is costly to make.
    Rows without a label are left out; rows with the same id share a fold."""
    ranked = class_rank(df.select(label, key), label, key)
    r, n = F.col("__rank"), F.col("__class_n")
    q, rem = F.floor(n / k), n % k
    big = (q + 1) * rem
    fold = F.when(r < big, F.floor(r / (q + 1))).otherwise(rem + F.floor((r - big) / q))
    firsts = ranked.groupBy(label, fold.alias("__fold")).agg(F.min(key).alias("__first")).where("__fold > 0").collect()
    passed = [((F.col(label) == F.lit(row[label])) & (F.col(key) >= F.lit(row["__first"]))) for row in firsts]
    number = reduce(add, (F.coalesce(p, F.lit(False)).cast("int") for p in passed), F.lit(0))
    return df.where(F.col(label).isNotNull()).withColumn(name, number)
