"""Groups that hold most rows don't send them to one task."""

from pyspark.sql import functions as F

from keelson.operators.profile import box_summary
from keelson.plans.member_reports import member_hard_vote


def plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].splitlines()


def test_box_values_are_not_dealt_out_by_group(spark):
    rows = spark.range(1000).select(F.lit(3).alias("k"), F.col("id").cast("double").alias("v"))
    summary = box_summary(rows, ["k"], "v")
    lines = plan(summary)
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(k#" in line:
            below = next(x for x in lines[i:] if "Aggregate" in x or "FileScan" in x)
            assert "Aggregate" in below
    assert summary.first().asDict() == {"k": 3, "n": 1000, "q1": 249.75, "median": 499.5, "q3": 749.25, "iqr": 499.5,
                                        "whisker_lo": 0.0, "whisker_hi": 999.0, "outliers": 0}


def test_votes_bring_scores_together_once(spark, sf_dir):
    exchanges = [line for line in plan(member_hard_vote(spark, sf_dir)) if "Exchange" in line]
    assert len(exchanges) == 1
