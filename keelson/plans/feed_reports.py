"""Reports across both passenger feeds: drift of the scoring feed, and who travelled together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.components import connected_components
from keelson.session import checkpoint_dir
from keelson.sources.manifests import all_passengers

CATEGORIES = ["Pclass", "Sex", "Embarked"]
NUMBERS = ["Age", "SibSp", "Parch", "Fare"]


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column of the scoring feed has moved from the training feed.

    ``distance`` is the largest gap between the cumulative shares of a number
    (Kolmogorov-Smirnov), and half the summed gaps between the shares of a
    category's values (total variation); null if a feed has no known value.
    """
    checkpoint_dir(spark)
    cells = [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"),
                      F.col(c).cast("string").alias("category")) for c in CATEGORIES]
    cells += [F.struct(F.lit(c).alias("feature"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("number"),
                       F.lit(None).cast("string").alias("category")) for c in NUMBERS]
    in_train = F.col("split") == "train"
    counts = (all_passengers(spark, data_dir).select("split", F.inline(F.array(*cells)))
              .where("number IS NOT NULL OR category IS NOT NULL").groupBy("feature", "number", "category")
              .agg(F.count_if(in_train).alias("train"), F.count_if(~in_train).alias("test")))
    # Running counts: each range of values is summed in its own task, on top of the totals of the ranges before it.
    ranges = (counts.repartitionByRange("feature", "number", "category")
              .withColumn("range", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    totals = ranges.groupBy("feature", "range").agg(F.sum("train").alias("train"), F.sum("test").alias("test")).select(
        "feature", "range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("train", "test")),
        *(F.sum(c).over(whole).alias(f"{c}_known") for c in ("train", "test")))
    upto = Window.partitionBy("feature", "range").orderBy("number", "category").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    shares = ranges.withColumns({f"{c}_upto": F.sum(c).over(upto) for c in ("train", "test")}).join(
        totals, ["feature", "range"])

    def gap(train: str, test: str):
        return F.abs(F.try_divide(F.expr(train), F.col("train_known")) - F.try_divide(F.expr(test), F.col("test_known")))

    measured = shares.groupBy("feature").agg(
        F.sum("train").alias("train_known"), F.sum("test").alias("test_known"),
        F.sum(F.when(F.col("train") == 0, F.col("test")).otherwise(0)).alias("unseen"),
        F.max(gap("train_before + train_upto", "test_before + test_upto")).alias("largest"),
        (F.sum(gap("train", "test")) / 2).alias("half_sum"))
    features = spark.createDataFrame([(c,) for c in CATEGORIES + NUMBERS], "feature string")
    return features.join(measured, "feature", "left").select(
        "feature", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("train_known", "test_known", "unseen")),
        F.when(F.col("feature").isin(CATEGORIES), F.col("half_sum")).otherwise(F.col("largest")).alias("distance"))


FEED_DRIFT_REPORT_SQL = """
WITH passengers AS (
    SELECT DISTINCT 1 AS train, 0 AS test, * EXCLUDE (Survived) FROM passenger_train
    UNION ALL SELECT DISTINCT 0, 1, * FROM passenger_test
), cells AS (
    SELECT 'Pclass' AS feature, train, test, NULL::DOUBLE AS number, Pclass::VARCHAR AS category FROM passengers
    UNION ALL SELECT 'Sex', train, test, NULL, Sex FROM passengers
    UNION ALL SELECT 'Embarked', train, test, NULL, Embarked FROM passengers
    UNION ALL SELECT 'Age', train, test, CASE WHEN NOT isnan(Age) THEN Age END, NULL FROM passengers
    UNION ALL SELECT 'SibSp', train, test, SibSp, NULL FROM passengers
    UNION ALL SELECT 'Parch', train, test, Parch, NULL FROM passengers
    UNION ALL SELECT 'Fare', train, test, CASE WHEN NOT isnan(Fare) THEN Fare END, NULL FROM passengers
), counts AS (
    SELECT feature, number, category, sum(train) AS train, sum(test) AS test FROM cells
    WHERE number IS NOT NULL OR category IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, train / sum(train) OVER f AS a, test / sum(test) OVER f AS b,
        sum(train) OVER upto / sum(train) OVER f AS x, sum(test) OVER upto / sum(test) OVER f AS y
    FROM counts WINDOW f AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY number, category)
)
SELECT feature, sum(train)::BIGINT AS train_known, sum(test)::BIGINT AS test_known,
    sum(CASE WHEN train = 0 THEN test ELSE 0 END)::BIGINT AS unseen,
    CASE WHEN feature IN ('Pclass', 'Sex', 'Embarked') THEN sum(abs(a - b)) / 2 ELSE max(abs(x - y)) END AS distance
FROM shares GROUP BY feature
"""


def travel_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger's party and the known survival of their companions.

    Passengers with the same ticket or a common cabin code travel together, and
    so does everyone linked to them.  A code is a piece of ``Cabin`` of more than
    one character.  A passenger's own outcome never counts in their own row.
    """
    checkpoint_dir(spark)
    passengers = all_passengers(spark, data_dir).select("PassengerId", "Survived", "split", "Ticket", "Cabin")
    cabins = F.transform(F.filter(F.split("Cabin", " "), lambda code: F.length(code) > 1),
                         lambda code: F.concat(F.lit("cabin "), code))
    links = F.concat(F.array(F.concat(F.lit("ticket "), "Ticket")), F.coalesce(cabins, F.array().cast("array<string>")))
    shared = (passengers.select("PassengerId", F.explode(F.array_distinct(links)).alias("link"))
              .where("link IS NOT NULL"))
    # The smallest id stands for a link, so a link makes as many edges as it has passengers.
    firsts = shared.groupBy("link").agg(F.min("PassengerId").alias("first"))
    edges = shared.join(firsts, "link").select("PassengerId", "first").distinct().checkpoint()
    parties = connected_components(edges, "PassengerId", "first")
    known = (F.col("split") == "train").cast("long")
    members = (passengers.join(parties, F.col("PassengerId") == F.col("node"), "left")
               .select("PassengerId", F.coalesce("component", "PassengerId").alias("party_id"), known.alias("known"),
                       F.coalesce(F.col("Survived").cast("long"), F.lit(0)).alias("survived")))
    sums = members.groupBy("party_id").agg(F.count("*").alias("party_size"), F.sum("known").alias("party_known"),
                                           F.sum("survived").alias("party_survived"))
    return (members.join(sums, "party_id")
            .select("PassengerId", "party_id", "party_size",
                    (F.col("party_known") - F.col("known")).alias("known_companions"),
                    (F.col("party_survived") - F.col("survived")).alias("companions_survived"))
            .withColumn("companion_rate", F.try_divide("companions_survived", "known_companions")))
