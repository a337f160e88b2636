"""Model input: the ordinal passenger table, filled, optionally standardised,
and assembled into a vector column."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.scale import fitted_row, standard_stats, standardized
from keelson.plans.passenger_encoding import ORDINAL_FEATURES, coded_fills, coded_passengers, filled_ordinal
from keelson.session import stored
from keelson.sources.manifests import read_table


def _train():
    return F.col("split") == F.lit("train")


def ordinal_frame(spark: SparkSession, data_dir: str, features=ORDINAL_FEATURES) -> DataFrame:
    """Ordinal features for every distinct passenger; any value still missing
    (an unknown code) takes the training mean, so every row can be scored.

    The codes are stored, as fitting and scoring read them many times."""
    coded = stored(coded_passengers(spark, data_dir), "coded-passengers")
    df = filled_ordinal(coded, fitted_row(coded_fills(coded.where(_train()))))
    s = fitted_row(df.where(_train()).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in features]))
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), s[c]) for c in features})


def standardize(df: DataFrame, features: list[str], fit: DataFrame | None = None) -> DataFrame:
    """Replace features by (x - mean) / population std of ``fit`` (default:
    training rows); constant features become 0."""
    fit = df.where(_train()) if fit is None else fit
    s = standard_stats(fit, features)
    return df.withColumns({c: standardized(c, s) for c in features})


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def train_rows(df: DataFrame) -> DataFrame:
    return df.where(_train()).withColumn("label", F.col("Survived").cast("double"))


def test_rows(df: DataFrame) -> DataFrame:
    return df.where(~_train())


def baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "baseline_predictions")
