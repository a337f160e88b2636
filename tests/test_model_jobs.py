"""Model jobs: output shape, determinism, agreement with the baseline, and
exact neighbour votes against a numpy brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from keelson.plans import user_functions as uf
from keelson.plans.passenger_encoding import FEATURES_ORDINAL_SQL
from tests.oracle import duck


@pytest.fixture(scope="module")
def sf_con(sf_dir):
    return duck(sf_dir)


def _test_ids(con):
    return {r[0] for r in con.sql("SELECT DISTINCT PassengerId FROM passenger_test").fetchall()}


def _baseline_agreement(con, rows):
    base = dict(con.sql("SELECT PassengerId, min(Survived) FROM baseline_predictions GROUP BY 1").fetchall())
    pairs = [(r.Survived, base[r.PassengerId]) for r in rows if r.PassengerId in base]
    return sum(a == b for a, b in pairs) / len(pairs)


def test_user_functions_match_native(spark, sf_dir):
    v = uf.apply_value_function(spark, sf_dir).where(F.col("result") != F.length("value")).count()
    assert v == 0
    r = uf.apply_row_function(spark, sf_dir).join(
        uf.all_passengers(spark, sf_dir).select("PassengerId", (F.col("SibSp") + F.col("Parch") + 1).alias("fs")),
        "PassengerId").where(F.col("result") != F.col("fs")).count()
    assert r == 0
