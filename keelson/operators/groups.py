"""Whole-group values attached to every row, without one-task windows.

A window partitioned by a key sends every row of that key to one task; with a
block booking holding a large share of all rows that task becomes the whole
job.  Here a group statistic is aggregated first (partial aggregation makes the
hot key cheap) and then joined back.  Keys that hold at least ``heavy_share``
of the rows are joined by broadcast: there can be at most ``1 / heavy_share``
of them, so that broadcast has a proven size bound.  Every other key is joined
by a regular shuffle, where no key can dominate a task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAVY_SHARE = 1.0 / 1000


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join where a null key matches a null key; keeps one copy of each key."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def attach_group_stats(rows: DataFrame, stats: DataFrame, keys: list[str], weight: str,
                       heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """Left-join per-key ``stats`` (one row per key) onto ``rows``.

    ``weight`` is the column of ``stats`` holding how many of ``rows`` carry
    the key.  Rows with a null key get null statistics; they match nothing, so
    they stay out of the shuffle join, where all of them would meet in one task.
    """
    total = stats.select(F.sum(weight)).first()[0] or 0
    is_heavy = F.col(weight) >= F.lit(total * heavy_share)
    heavy = stats.where(is_heavy).withColumn("__hot", F.lit(True))
    light = stats.where(~is_heavy)
    stat_cols = [c for c in stats.columns if c not in keys]
    tagged = rows.join(F.broadcast(heavy), keys, "left")
    done = reduce(or_, [F.col("__hot").isNotNull(), *(F.col(k).isNull() for k in keys)])
    hot = tagged.where(done).drop("__hot")
    cold = (tagged.where(~done).drop("__hot", *stat_cols)
            .join(light, keys, "left"))
    return hot.unionByName(cold)


def group_sizes(df: DataFrame, keys: list[str], name: str = "n", where: Column | None = None) -> DataFrame:
    """Rows per key, optionally over a subset; null keys are left out."""
    src = df if where is None else df.where(where)
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def attach_group_size(df: DataFrame, keys: list[str], name: str = "n",
                      heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """Add the number of rows sharing each row's key (null key: null)."""
    return attach_group_stats(df, group_sizes(df, keys, name), keys, name, heavy_share)


def shared_count(n: Column) -> Column:
    """Group size, but 0 for a group of one."""
    return F.when(n > 1, n).otherwise(F.lit(0))


def first_per_key(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """One row per key: the values of ``cols`` on the row with the smallest ``order``.

    An aggregate (``min_by`` on a struct), so a hot key is reduced map-side
    rather than sorted in one task.
    """
    packed = F.struct(*[F.col(c) for c in [order] + cols])
    out = df.groupBy(*keys).agg(F.min_by(packed, F.col(order)).alias("__first"),
                                F.count(F.lit(1)).alias("holders"))
    return out.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in [order] + cols], "holders")
