"""Classification metrics over any table of labels and predictions.

Each metric is one grouped aggregate; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = 1e-15


def outcome(label: Column, pred: Column) -> Column:
    """'TP', 'TN', 'FP' or 'FN' from (label, prediction); null otherwise."""
    return (F.when((label == 1) & (pred == 1), "TP").when((label == 0) & (pred == 0), "TN")
            .when((label == 0) & (pred == 1), "FP").when((label == 1) & (pred == 0), "FN"))


def accuracy(df: DataFrame, keys: list[str], label: str, pred: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col(label) == F.col(pred)).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("scored"))


def log_loss(df: DataFrame, keys: list[str], label: str, prob: str) -> DataFrame:
    """Mean -ln(q), q the probability given to the true class, clipped; null without probabilities."""
    p = F.col(prob)
    q = F.when(F.col(label) == 1, p).otherwise(F.lit(1.0) - p)
    q = F.when(q.isNotNull(), F.least(F.greatest(q, F.lit(EPS)), F.lit(1.0 - EPS)))  # both skip nulls
    return df.groupBy(*keys).agg(F.count(p).alias("with_prob"), F.avg(-F.log(q)).alias("log_loss"))


def confusion(df: DataFrame, keys: list[str], label: str, pred: str) -> DataFrame:
    """Counts of actual by predicted label, both actual values always present."""
    g = df.groupBy(*keys).agg(*[
        F.count_if((F.col(label) == a) & (F.col(pred) == p)).alias(f"a{a}p{p}")
        for a in (0, 1) for p in (0, 1)])
    rows = F.array(*[F.struct(F.lit(a).alias("actual"), F.col(f"a{a}p0").alias("predicted_0"),
                              F.col(f"a{a}p1").alias("predicted_1")) for a in (0, 1)])
    return g.select(*keys, F.inline(rows))


def outcome_counts(df: DataFrame, keys: list[str], label: str, pred: str) -> DataFrame:
    """TP, TN, FP, FN, correct, wrong, precision and recall."""
    o = outcome(F.col(label), F.col(pred))
    g = df.groupBy(*keys).agg(*[F.count_if(o == k).alias(k.lower()) for k in ("TP", "TN", "FP", "FN")])
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    return g.select(*keys, "tp", "tn", "fp", "fn", (tp + tn).alias("correct"), (fp + fn).alias("wrong"),
                    F.try_divide(tp, tp + fp).alias("precision"), F.try_divide(tp, tp + fn).alias("recall"))


def spread(values: Column) -> list[Column]:
    """Mean and population standard deviation of a column."""
    return [F.avg(values), F.stddev_pop(values)]
