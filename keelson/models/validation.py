"""Cross-validation on precomputed stratified folds.

Folds are a column, so every candidate and model sees the same split.  Fits
of different folds are independent Spark jobs and run concurrently from a
small driver thread pool; each fit itself is distributed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.folds import stratified_fold


def with_folds(train: DataFrame, k: int, label: str = "Survived", key: str = "PassengerId",
               name: str = "fold") -> DataFrame:
    return stratified_fold(train, label, key, k, name)
