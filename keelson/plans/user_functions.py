"""User-function jobs over the passenger feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keelson.operators.udf import apply_row, apply_value
from keelson.sources.manifests import all_passengers


def _name_length(name: str) -> int:
    return len(name)


def _family_size(row: dict) -> int:
    return int(row["SibSp"]) + int(row["Parch"]) + 1


def apply_value_function(spark: SparkSession, data_dir: str, column: str = "Name",
                         func: Callable = _name_length, return_type: str = "int") -> DataFrame:
    """A user function of one column, per passenger (default: name length)."""
    df = all_passengers(spark, data_dir)
    return df.select("PassengerId", "split", df[column].alias("value"),
                     apply_value(column, func, return_type).alias("result"))


def apply_row_function(spark: SparkSession, data_dir: str, columns: tuple = ("SibSp", "Parch"),
                       func: Callable = _family_size, return_type: str = "int") -> DataFrame:
    """A user function of whole rows, per passenger (default: family size)."""
    df = all_passengers(spark, data_dir)
    return df.select("PassengerId", "split", apply_row(list(columns), func, return_type).alias("result"))
