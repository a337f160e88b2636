"""Batch ingestion of the manifest feeds into one passenger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import scratch_path
from keelson.sources.files import read_exact_csv
from keelson.sources.manifests import PASSENGER_COLUMNS, SCHEMAS, read_table, tag_split
from keelson.sources.validation import invalid_reason


def load_manifests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read both feeds with declared schemas, quarantine invalid records with a
    reason, drop re-delivered copies, report baseline gaps, and write the
    passenger table partitioned by split.  Returns the table as written."""
    out_dir = out_dir or scratch_path(spark, "manifests")
    train = read_table(spark, data_dir, "passenger_train").withColumn("split", F.lit("train")) \
        .withColumn("reason", invalid_reason(True))
    test = read_table(spark, data_dir, "passenger_test").withColumn("split", F.lit("test")) \
        .withColumn("Survived", F.lit(None).cast("int")).withColumn("reason", invalid_reason(False))
    both = train.select(*PASSENGER_COLUMNS, "reason").unionByName(test.select(*PASSENGER_COLUMNS, "reason"))
    # An id delivered in both feeds cannot be placed in either.
    clash = both.where(F.col("PassengerId").isNotNull()).groupBy("PassengerId") \
        .agg(F.count_distinct("split").alias("__splits")).where(F.col("__splits") > 1).select("PassengerId")
    both = both.join(clash.withColumn("__clash", F.lit(True)), "PassengerId", "left") \
        .withColumn("reason", F.coalesce(F.col("reason"),
                                         F.when(F.col("__clash"), F.lit("PassengerId in both feeds")))) \
        .drop("__clash")
    both.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    valid = both.where(F.col("reason").isNull()).drop("reason").distinct()
    valid.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/passengers")
    written = spark.read.parquet(f"{out_dir}/passengers")
    base = read_table(spark, data_dir, "baseline_predictions").groupBy("PassengerId") \
        .agg(F.count(F.lit(1)).alias("baseline_rows"))
    tests = written.where(F.col("split") == "test").select("PassengerId")
    gaps = tests.join(base, "PassengerId", "full").withColumn("baseline_rows", F.coalesce("baseline_rows", F.lit(0))) \
        .where(F.col("baseline_rows") != 1)
    gaps.write.mode("overwrite").parquet(f"{out_dir}/baseline_gaps")
    return written.select(*PASSENGER_COLUMNS)


def load_csv_manifests(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Every record of both passenger feeds, and the baseline predictions, from
    ``<feed>.csv`` (a file or a folder of files) in ``folder``."""
    train, test, baseline = (read_exact_csv(spark, f"{folder}/{feed}.csv", SCHEMAS[feed])
                             for feed in ("passenger_train", "passenger_test", "baseline_predictions"))
    return tag_split(train, test).select("split", *(c for c in PASSENGER_COLUMNS if c != "split")), baseline


def drop_named_columns(spark: SparkSession, data_dir: str,
                       names: tuple[str, ...] = ("Ticket", "SibSp", "Parch")) -> DataFrame:
    """Both feeds, every record kept, without the named columns.

    A name must be a column of both feeds, in the same case, and stand once in
    ``names``; else a ``ValueError`` says which one is wrong.
    """
    feeds = [read_table(spark, data_dir, feed) for feed in ("passenger_train", "passenger_test")]
    for i, name in enumerate(names):
        if name in names[:i]:
            raise ValueError(f"column {name!r} is named twice")
        if not all(name in feed.columns for feed in feeds):
            raise ValueError(f"no column {name!r} in both feeds")
    return tag_split(*(feed.drop(*names) for feed in feeds)).select(
        "split", *(c for c in PASSENGER_COLUMNS if c != "split" and c not in names))


DROP_NAMED_COLUMNS_SQL = """
SELECT 'train' AS split, PassengerId, Survived, Pclass, Name, Sex, Age, Fare, Cabin, Embarked, recorded_at
FROM passenger_train
UNION ALL
SELECT 'test', PassengerId, NULL, Pclass, Name, Sex, Age, Fare, Cabin, Embarked, recorded_at
FROM passenger_test
"""
