"""Record validation rules for the manifest feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REQUIRED = ["PassengerId", "Pclass", "Name", "Sex", "SibSp", "Parch", "Ticket"]


def invalid_reason(with_label: bool) -> Column:
    """The first rule a record breaks, or null for a valid record."""
    checks = [(F.col(c).isNull(), f"missing {c}") for c in REQUIRED]
    checks += [
        (~F.col("Pclass").isin(1, 2, 3), "Pclass not 1, 2 or 3"),
        (~F.col("Sex").isin("male", "female"), "Sex not male or female"),
        (F.col("SibSp") < 0, "negative SibSp"),
        (F.col("Parch") < 0, "negative Parch"),
        (F.col("Fare") < 0, "negative Fare"),
    ]
    if with_label:
        checks.append((F.col("Survived").isNull() | ~F.col("Survived").isin(0, 1), "Survived not 0 or 1"))
    out = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(out)
    return out
