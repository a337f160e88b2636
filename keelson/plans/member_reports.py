"""Reports on the out-of-fold scores of ensemble members.

Scored rows are member scores joined to the distinct training passengers,
whose label is the truth.  Each (PassengerId, model) counts once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators import metrics, profile
from keelson.plans.sql import PASSENGERS_CTE
from keelson.sources.manifests import read_table, train_passengers

ROWS_PER_PART = 500_000


def member_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member score rows, one per (PassengerId, model).

    A passenger's scores are brought together first.  Looking for copies in the files'
    own order would hold every row of a file part in memory and drop almost none.
    The number of parts grows with the rows, so a task's memory doesn't."""
    rows = read_table(spark, data_dir, "member_scores")
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_PART))
    return rows.repartition(parts, "PassengerId").dropDuplicates(["PassengerId", "model"])


def scored_rows(spark: SparkSession, data_dir: str, passenger_cols: tuple = ()) -> DataFrame:
    """Member scores with the training label (inner join on PassengerId)."""
    labels = train_passengers(spark, data_dir).select("PassengerId", "Survived", *passenger_cols)
    return member_scores(spark, data_dir).join(labels, "PassengerId", "inner")


SCORED_CTE = PASSENGERS_CTE + """,
ms AS (SELECT DISTINCT ON (PassengerId, model) * FROM member_scores),
s AS (SELECT ms.*, tr.Survived, tr.Pclass, tr.Sex, tr.Age, tr.Fare FROM ms JOIN tr USING (PassengerId))"""


def member_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold accuracy per model."""
    return metrics.accuracy(scored_rows(spark, data_dir), ["model"], "Survived", "predicted")


MEMBER_ACCURACY_SQL = f"""
WITH {SCORED_CTE}
SELECT model, count(*) AS scored, count(*) FILTER (WHERE predicted = Survived) AS correct,
       count(*) FILTER (WHERE predicted = Survived) / count(*) AS accuracy
FROM s GROUP BY model
"""


def member_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold log loss per model (null for label-only models)."""
    return metrics.log_loss(scored_rows(spark, data_dir), ["model"], "Survived", "prob_survived")


MEMBER_LOG_LOSS_SQL = f"""
WITH {SCORED_CTE}
SELECT model, count(prob_survived) AS with_prob,
       avg(-ln(least(greatest(CASE WHEN Survived = 1 THEN prob_survived ELSE 1 - prob_survived END, 1e-15),
                     1 - 1e-15))) FILTER (WHERE prob_survived IS NOT NULL) AS log_loss
FROM s GROUP BY model
"""


def member_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled actual-by-predicted counts per model."""
    return metrics.confusion(scored_rows(spark, data_dir), ["model"], "Survived", "predicted")


MEMBER_CONFUSION_SQL = f"""
WITH {SCORED_CTE},
a AS (SELECT DISTINCT model, actual FROM s, (VALUES (0), (1)) v(actual))
SELECT a.model, CAST(a.actual AS INT) AS actual,
       count(s.model) FILTER (WHERE s.predicted = 0) AS predicted_0,
       count(s.model) FILTER (WHERE s.predicted = 1) AS predicted_1
FROM a LEFT JOIN s ON s.model = a.model AND s.Survived = a.actual GROUP BY ALL
"""


def member_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """TP, TN, FP, FN, correct, wrong, precision and recall per model."""
    return metrics.outcome_counts(scored_rows(spark, data_dir), ["model"], "Survived", "predicted")


MEMBER_OUTCOME_COUNTS_SQL = f"""
WITH {SCORED_CTE},
c AS (SELECT model, count(*) FILTER (WHERE Survived = 1 AND predicted = 1) AS tp,
             count(*) FILTER (WHERE Survived = 0 AND predicted = 0) AS tn,
             count(*) FILTER (WHERE Survived = 0 AND predicted = 1) AS fp,
             count(*) FILTER (WHERE Survived = 1 AND predicted = 0) AS fn FROM s GROUP BY model)
SELECT model, tp, tn, fp, fn, tp + tn AS correct, fp + fn AS wrong,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
"""


def member_error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored (model, passenger) labelled TP/TN/FP/FN, with passenger columns."""
    df = scored_rows(spark, data_dir, ("Pclass", "Sex", "Age", "Fare"))
    df = df.withColumn("outcome", metrics.outcome(F.col("Survived"), F.col("predicted")))
    return df.where(F.col("outcome").isNotNull()).select(
        "model", "PassengerId", "outcome", "Survived", "predicted", "Pclass", "Sex", "Age", "Fare")


MEMBER_ERROR_SLICES_SQL = f"""
WITH {SCORED_CTE},
o AS (SELECT *, CASE WHEN Survived = 1 AND predicted = 1 THEN 'TP' WHEN Survived = 0 AND predicted = 0 THEN 'TN'
                     WHEN Survived = 0 AND predicted = 1 THEN 'FP' WHEN Survived = 1 AND predicted = 0 THEN 'FN'
                END AS outcome FROM s)
SELECT model, PassengerId, outcome, Survived, predicted, Pclass, Sex, Age, Fare FROM o WHERE outcome IS NOT NULL
"""


def _members(df: DataFrame, members) -> DataFrame:
    return df if members is None else df.where(F.col("model").isin(list(members)))


PROB_DECIMAL = "decimal(30,15)"


def member_soft_vote(spark: SparkSession, data_dir: str, members=None) -> DataFrame:
    """Plain mean of the members' probabilities per passenger; > 0.5 gives 1."""
    df = _members(member_scores(spark, data_dir), members)
    # Averaged in decimal so that a mean of exactly one half is recognised
    # regardless of summation order.
    exact = F.avg(F.col("prob_survived").cast(PROB_DECIMAL))
    g = df.groupBy("PassengerId").agg(F.count("prob_survived").cast("int").alias("members"),
                                      exact.alias("__p"))
    return g.select("PassengerId", "members", F.col("__p").cast("double").alias("prob_survived"),
                    F.when(F.col("__p").isNotNull(), (F.col("__p") > F.lit(0.5)).cast("int")).alias("Survived"))


MEMBER_SOFT_VOTE_SQL = """
WITH ms AS (SELECT DISTINCT ON (PassengerId, model) * FROM member_scores)
SELECT PassengerId, CAST(count(prob_survived) AS INT) AS members,
       CAST(avg(CAST(prob_survived AS DECIMAL(30, 15))) AS DOUBLE) AS prob_survived,
       CAST(avg(CAST(prob_survived AS DECIMAL(30, 15))) > 0.5 AS INT) AS Survived
FROM ms GROUP BY PassengerId
"""


def member_hard_vote(spark: SparkSession, data_dir: str, members=None) -> DataFrame:
    """Majority of the members' labels per passenger; a tie gives 0."""
    df = _members(member_scores(spark, data_dir), members)
    g = df.groupBy("PassengerId").agg(F.count(F.lit(1)).cast("int").alias("members"),
                                      F.count_if(F.col("predicted") == 1).cast("int").alias("votes"))
    return g.withColumn("Survived", (F.col("votes") * 2 > F.col("members")).cast("int"))


MEMBER_HARD_VOTE_SQL = """
WITH ms AS (SELECT DISTINCT ON (PassengerId, model) * FROM member_scores)
SELECT PassengerId, CAST(count(*) AS INT) AS members, CAST(count(*) FILTER (WHERE predicted = 1) AS INT) AS votes,
       CAST(count(*) FILTER (WHERE predicted = 1) * 2 > count(*) AS INT) AS Survived
FROM ms GROUP BY PassengerId
"""


def fold_accuracies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per (model, fold) of the scored rows."""
    s = scored_rows(spark, data_dir)
    return s.groupBy("model", "fold").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col("predicted") == F.col("Survived")) / F.count(F.lit(1))).alias("accuracy"))


def member_fold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (model, fold) accuracy with the model's mean and population std."""
    f = fold_accuracies(spark, data_dir)
    w = Window.partitionBy("model")
    return f.select("model", "fold", "rows", "accuracy", F.avg("accuracy").over(w).alias("mean_accuracy"),
                    F.stddev_pop("accuracy").over(w).alias("std_accuracy"))


_FOLD_CTE = SCORED_CTE + """,
f AS (SELECT model, fold, count(*) AS rows, count(*) FILTER (WHERE predicted = Survived) / count(*) AS accuracy
      FROM s GROUP BY ALL)"""

MEMBER_FOLD_ACCURACY_SQL = f"""
WITH {_FOLD_CTE}
SELECT model, fold, rows, accuracy, avg(accuracy) OVER (PARTITION BY model) AS mean_accuracy,
       stddev_pop(accuracy) OVER (PARTITION BY model) AS std_accuracy
FROM f
"""


def member_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by median fold accuracy (then mean, then name)."""
    f = fold_accuracies(spark, data_dir)
    g = f.groupBy("model").agg(F.count(F.lit(1)).alias("folds"), F.median("accuracy").alias("median_accuracy"),
                               F.avg("accuracy").alias("mean_accuracy"),
                               F.stddev_pop("accuracy").alias("std_accuracy"))
    rank = F.row_number().over(Window.orderBy(F.desc("median_accuracy"), F.desc("mean_accuracy"), F.asc("model")))
    return g.withColumn("rank", rank.cast("int"))


MEMBER_RANKING_SQL = f"""
WITH {_FOLD_CTE},
g AS (SELECT model, count(*) AS folds, median(accuracy) AS median_accuracy, avg(accuracy) AS mean_accuracy,
             stddev_pop(accuracy) AS std_accuracy FROM f GROUP BY model)
SELECT *, CAST(row_number() OVER (ORDER BY median_accuracy DESC, mean_accuracy DESC, model) AS INT) AS rank FROM g
"""


def member_fold_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of each model's fold accuracies."""
    out = profile.box_summary(fold_accuracies(spark, data_dir), ["model"], "accuracy")
    return out.select("model", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers")


MEMBER_FOLD_BOX_SUMMARY_SQL = f"""
WITH {_FOLD_CTE},
q AS (SELECT model, count(*) AS n, quantile_cont(accuracy, 0.25) AS q1, quantile_cont(accuracy, 0.5) AS median,
             quantile_cont(accuracy, 0.75) AS q3 FROM f GROUP BY model),
w AS (SELECT q.*, (SELECT min(accuracy) FROM f WHERE f.model = q.model AND accuracy >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
             (SELECT max(accuracy) FROM f WHERE f.model = q.model AND accuracy <= q3 + 1.5 * (q3 - q1)) AS whisker_hi
      FROM q)
SELECT model, n, q1, median, q3, whisker_lo, whisker_hi,
       (SELECT count(*) FROM f WHERE f.model = w.model AND (accuracy < whisker_lo OR accuracy > whisker_hi)) AS outliers
FROM w
"""
