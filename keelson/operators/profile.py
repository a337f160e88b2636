"""Column profiles, correlations and box-plot statistics as aggregates.

Each profile is a single grouped pass (partial + final aggregation); wide
inputs are unpivoted with ``inline`` so many columns share one shuffle.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.groups import null_safe_join
from keelson.session import stored


def unpivot(df: DataFrame, keep: list[str], columns: list[tuple[str, Column]],
            name: str = "column", value: str = "value") -> DataFrame:
    """Long form (keep..., column, value) of the given (name, expression) pairs."""
    pairs = F.array(*[F.struct(F.lit(n).alias(name), e.alias(value)) for n, e in columns])
    return df.select(*keep, F.inline(pairs))


def pearson(x: Column, y: Column) -> Column:
    """Correlation over rows where both are non-null; null when either is
    constant there or fewer than two rows remain (never a division error)."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_long(df: DataFrame, cols: list[str]) -> DataFrame:
    """Every ordered pair (a, b, n, r), computed in one aggregation over the
    unordered pairs and mirrored, so r(a, b) = r(b, a) exactly."""
    aggs = []
    for i, a in enumerate(cols):
        x = F.col(a).cast("double")
        aggs += [F.count(x).alias(f"n_{i}_{i}"),
                 F.when(F.regr_sxx(x, x) > 0, F.lit(1.0)).alias(f"r_{i}_{i}")]
    for (i, a), (j, b) in combinations(enumerate(cols), 2):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n_{i}_{j}"), pearson(x, y).alias(f"r_{i}_{j}")]
    wide = df.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            rows.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                                 F.col(f"n_{lo}_{hi}").alias("n"), F.col(f"r_{lo}_{hi}").alias("r")))
    return wide.select(F.inline(F.array(*rows)))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                    buckets: int = 64) -> DataFrame:
    """Exact quantiles of ``value`` per group over its non-null values, with
    the linear interpolation of Spark's ``percentile``: at position
    (n - 1) * p between the values ranked floor and ceil of it.

    No group's values meet in one task.  Values are first counted per
    (group, value).  Approximate per-group edges cut each group's range into
    ``buckets`` ranges; range counts and a window over at most ``buckets``
    rows per group give each range's first rank.  Only the ranges holding a
    wanted rank are then ordered, each range in its own window partition, so
    a group with a third of all rows is still spread over many tasks.  What is
    known of a group is broadcast to its values, so groups should number
    thousands, not millions.
    Returns keys, ``n`` and one column per entry of ``probs``."""
    if not keys:
        whole = exact_quantiles(df.withColumn("__all", F.lit(0)), ["__all"], value, probs, buckets)
        return whole.drop("__all")
    v = F.col(value).cast("double")
    src = df.select(*keys, v.alias("__v")).where(F.col("__v").isNotNull())
    counts = src.groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__c"))
    cuts = [i / buckets for i in range(1, buckets)]
    edges = src.groupBy(*keys).agg(F.percentile_approx("__v", cuts, 10000).alias("__e"))
    binned = null_safe_join(counts, F.broadcast(edges), keys, "inner") \
        .withColumn("__b", F.size(F.filter("__e", lambda e: e < F.col("__v")))).drop("__e")
    ranges = binned.groupBy(*keys, "__b").agg(F.sum("__c").alias("__bc"))
    by_group = Window.partitionBy(*keys).orderBy("__b")
    ranges = ranges.withColumn("__start", F.sum("__bc").over(by_group)
                               - F.col("__bc"))
    totals = ranges.groupBy(*keys).agg(F.sum("__bc").alias("n"))
    wanted = totals.select(*keys, "n", F.inline(F.array(*[
        F.struct(F.lit(name).alias("__q"), ((F.col("n") - 1) * F.lit(float(p))).alias("__pos"))
        for name, p in probs.items()])))
    ends = wanted.select(*keys, "__q", "__pos", F.explode(F.array_distinct(F.array(
        F.floor("__pos"), F.ceil("__pos")))).alias("__r"))
    placed = null_safe_join(ends, ranges, keys, "inner") \
        .where((F.col("__r") >= F.col("__start")) & (F.col("__r") < F.col("__start") + F.col("__bc"))) \
        .select(*keys, "__b", "__start", "__q", "__pos", "__r")
    needed = null_safe_join(binned, F.broadcast(placed.select(*keys, "__b").distinct()), keys + ["__b"], "inner")
    ordered = needed.withColumn("__cum", F.sum("__c").over(Window.partitionBy(*keys, "__b").orderBy("__v")))
    hits = null_safe_join(ordered, F.broadcast(placed), keys + ["__b"], "inner").where(
        (F.col("__r") >= F.col("__start") + F.col("__cum") - F.col("__c"))
        & (F.col("__r") < F.col("__start") + F.col("__cum")))
    lo, hi = F.floor("__pos"), F.ceil("__pos")
    at = hits.groupBy(*keys, "__q", "__pos").agg(
        F.max(F.when(F.col("__r") == lo, F.col("__v"))).alias("__lo"),
        F.max(F.when(F.col("__r") == hi, F.col("__v"))).alias("__hi"))
    q = F.when(lo == hi, F.col("__lo")).otherwise(
        (hi - F.col("__pos")) * F.col("__lo") + (F.col("__pos") - lo) * F.col("__hi"))
    wide = at.groupBy(*keys).pivot("__q", list(probs)).agg(F.first(q))
    return null_safe_join(totals, wide, keys, "inner").select(*keys, "n", *probs)


def box_summary(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group over non-null values: n, quartiles (interpolated), IQR, the
    whiskers at 1.5 IQR (most extreme values inside) and outlier count.

    The values are stored first, as they are read several times."""
    src = stored(df.where(F.col(value).isNotNull()).select(*keys, value), "box-values")
    q = exact_quantiles(src, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}) \
        .withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    w = src.join(F.broadcast(q), keys, "inner").groupBy(*keys).agg(
        F.min(F.when(v >= lo_fence, v)).alias("whisker_lo"),
        F.max(F.when(v <= hi_fence, v)).alias("whisker_hi"),
    )
    out = q.join(w, keys, "inner")
    counts = src.join(F.broadcast(out.select(*keys, "whisker_lo", "whisker_hi")), keys, "inner").groupBy(*keys).agg(
        F.count_if((v < F.col("whisker_lo")) | (v > F.col("whisker_hi"))).alias("outliers"))
    return out.join(counts, keys, "inner").select(*keys, "n", "q1", "median", "q3", "iqr",
                                                  "whisker_lo", "whisker_hi", "outliers")


def rate_interval(df: DataFrame, keys: list[str], label: str, z: float = 1.96) -> DataFrame:
    """Label mean per group with a normal interval rate +- z * s / sqrt(n)."""
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("rate"),
                              F.stddev_samp(F.col(label).cast("double")).alias("__s"))
    half = F.lit(z) * F.col("__s") / F.sqrt(F.col("n"))
    return g.select(*keys, "n", "rate",
                    F.when(F.col("n") >= 2, F.col("rate") - half).alias("lo"),
                    F.when(F.col("n") >= 2, F.col("rate") + half).alias("hi"))
