"""Missing-value fills: constants, fitted means and medians, group statistics.

Group statistics are aggregated first and joined back (null keys match each
other), never computed by a per-row scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.groups import null_safe_join
from keelson.operators.scale import fitted_row


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls column by column; empty strings are values, not nulls."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def fill_mean(df: DataFrame, fit: DataFrame, cols: list[str]) -> DataFrame:
    """Replace nulls with the mean of the non-null values of ``fit``."""
    s = fitted_row(fit.agg(*[F.avg(c).alias(c) for c in cols]))
    return df.withColumns({c: F.coalesce(F.col(c), s[c]) for c in cols})


def fill_median(df: DataFrame, fit: DataFrame, cols: list[str]) -> DataFrame:
    """Replace nulls with the exact (interpolated) median of ``fit``."""
    s = fitted_row(fit.agg(*[F.median(c).alias(c) for c in cols]))
    return df.withColumns({c: F.coalesce(F.col(c), s[c]) for c in cols})


def group_statistic(fit: DataFrame, keys: list[str], value: str, agg: str, name: str) -> DataFrame:
    """Per-group ``avg`` or exact ``median`` of the known values; null keys form a group."""
    fn = {"avg": F.avg, "median": F.median}[agg]
    return fit.groupBy(*keys).agg(fn(value).alias(name))


def fill_from_groups(df: DataFrame, stats: DataFrame, keys: list[str], value: str,
                     stat: str, transform: Column | None = None) -> DataFrame:
    """coalesce(value, group statistic) with an optional transform of the statistic."""
    joined = null_safe_join(df, stats, keys, "left")
    filler = F.col(stat) if transform is None else transform
    return joined.withColumn(value, F.coalesce(F.col(value), filler)).drop(stat)
