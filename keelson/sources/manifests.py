"""Declared schemas and readers for the manifest feeds.

Feeds are read with explicit schemas (no inference).  Re-delivered copies of a
record share its ``PassengerId``; ``distinct_passengers`` keeps one row per id
with a single shuffle on the id, which is uniformly spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSENGER_FIELDS = [
    T.StructField("PassengerId", T.LongType()),
    T.StructField("Survived", T.IntegerType()),
    T.StructField("Pclass", T.IntegerType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Sex", T.StringType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("SibSp", T.IntegerType()),
    T.StructField("Parch", T.IntegerType()),
    T.StructField("Ticket", T.StringType()),
    T.StructField("Fare", T.DoubleType()),
    T.StructField("Cabin", T.StringType()),
    T.StructField("Embarked", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
]

TRAIN_SCHEMA = T.StructType(PASSENGER_FIELDS)
TEST_SCHEMA = T.StructType([f for f in PASSENGER_FIELDS if f.name != "Survived"])
BASELINE_SCHEMA = T.StructType([
    T.StructField("PassengerId", T.LongType()),
    T.StructField("Survived", T.IntegerType()),
])
MEMBER_SCORES_SCHEMA = T.StructType([
    T.StructField("PassengerId", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("prob_survived", T.DoubleType()),
    T.StructField("predicted", T.IntegerType()),
])
FOREST_GRID_SCHEMA = T.StructType([
    T.StructField("candidate_id", T.LongType()),
    T.StructField("criterion", T.StringType()),
    T.StructField("min_samples_leaf", T.IntegerType()),
    T.StructField("min_samples_split", T.IntegerType()),
    T.StructField("n_estimators", T.IntegerType()),
])

SCHEMAS = {
    "passenger_train": TRAIN_SCHEMA,
    "passenger_test": TEST_SCHEMA,
    "baseline_predictions": BASELINE_SCHEMA,
    "member_scores": MEMBER_SCORES_SCHEMA,
    "forest_grid": FOREST_GRID_SCHEMA,
}

# Output column order of the unified passenger table.
PASSENGER_COLUMNS = ["PassengerId", "split", "Survived", "Pclass", "Name", "Sex", "Age",
                     "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked", "recorded_at"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one feed with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def distinct_passengers(df: DataFrame) -> DataFrame:
    """One row per key; rows sharing a key are exact re-deliveries."""
    # Copies of a record are exact, so a whole-row distinct keeps one per key
    # and runs as a hash aggregate with map-side reduction.
    return df.distinct()


def train_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training passengers."""
    return distinct_passengers(read_table(spark, data_dir, "passenger_train"))


def test_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct passengers to score."""
    return distinct_passengers(read_table(spark, data_dir, "passenger_test"))


def tag_split(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both feeds by name with a ``split`` column; test has no label."""
    tr = train.withColumn("split", F.lit("train"))
    te = test.withColumn("split", F.lit("test")).withColumn("Survived", F.lit(None).cast("int"))
    cols = [c for c in PASSENGER_COLUMNS if c in tr.columns and c in te.columns]
    return tr.select(cols).unionByName(te.select(cols))


def all_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct passengers of both feeds, tagged by split."""
    return tag_split(train_passengers(spark, data_dir), test_passengers(spark, data_dir))


def is_train(split: Column | str = "split") -> Column:
    return F.col(split) == F.lit("train") if isinstance(split, str) else split == F.lit("train")
