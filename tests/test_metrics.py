"""Metrics with expected values written by hand."""

import math

import pytest

from keelson.operators import metrics


def test_log_loss_skips_rows_without_probability(spark):
    rows = [("a", 1, 0.5), ("a", 0, 0.75), ("a", 1, None), ("labels", 1, None), ("sure", 0, 1.0)]
    scored = spark.createDataFrame(rows, "model string, y int, p double")
    got = {r.model: (r.with_prob, r.log_loss) for r in metrics.log_loss(scored, ["model"], "y", "p").collect()}
    assert got["a"] == (2, pytest.approx((math.log(2) + math.log(4)) / 2))
    assert got["labels"] == (0, None)
    assert got["sure"] == (1, pytest.approx(-math.log(1e-15)))
