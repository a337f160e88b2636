"""Distributed exact quantiles against a brute-force numpy answer."""

import numpy as np
import pytest

from keelson.operators.profile import exact_quantiles

PROBS = {"p0": 0.0, "q1": 0.25, "median": 0.5, "p7": 0.7, "q3": 0.75, "p1": 1.0}


def _rows(seed):
    """Made-up groups for the test: a hot group holding most rows with many
    tied values, a null key, a single-row group, an all-null group and nulls."""
    rng = np.random.default_rng(seed)
    rows = [("hot", float(v)) for v in rng.integers(0, 40, 3000)]
    rows += [("hot", None)] * 50
    rows += [("wide", float(v)) for v in rng.normal(0, 1e6, 500)]
    rows += [(None, float(v)) for v in rng.integers(-5, 5, 30)]
    rows += [("one", 7.5), ("empty", None), ("empty", None)]
    return rows


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_exact_quantiles_match_numpy(spark, buckets):
    rows = _rows(buckets)
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", PROBS, buckets=buckets).collect()}
    keys = {g for g, v in rows if v is not None}
    assert set(got) == keys
    for g in keys:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(vals)
        for name, p in PROBS.items():
            assert got[g][name] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-9)


def test_exact_quantiles_without_keys(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "g string, v double")
    [r] = exact_quantiles(df, [], "v", {"median": 0.5}).collect()
    vals = np.array([v for _, v in rows if v is not None])
    assert r["n"] == len(vals) and r["median"] == pytest.approx(np.median(vals))
