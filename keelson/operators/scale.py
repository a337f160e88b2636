"""Standard and min-max scaling with statistics fitted on a chosen row set.

Fitting runs one aggregate and brings back its single row (a few numbers per
column); applying it is column arithmetic with those values as literals.  A
constant column maps to 0 and null stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Fitted:
    """Values of a one-row aggregate, handed out as typed literal Columns."""

    def __init__(self, stats: DataFrame):
        row = stats.first()
        self.types = {f.name: f.dataType for f in stats.schema.fields}
        self.values = row.asDict() if row is not None else {c: None for c in self.types}

    def __getitem__(self, name: str) -> Column:
        return literal(self.values[name], self.types[name])

    def value(self, name: str):
        return self.values[name]


def literal(value, data_type) -> Column:
    """A literal of the given type; lists become array literals."""
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(value, (list, tuple)):
        return F.array(*[F.lit(v) for v in value]).cast(data_type) if value else F.array().cast(data_type)
    return F.lit(value).cast(data_type)


def fitted_row(stats: DataFrame) -> Fitted:
    """Fit: evaluate a one-row aggregate once and keep its values."""
    return Fitted(stats)


def fitted_value(stats: DataFrame) -> Column:
    """The single value of a one-row, one-column aggregate, as a literal."""
    return fitted_row(stats)[stats.columns[0]]


def standard_stats(fit: DataFrame, cols: list[str]) -> Fitted:
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mu"), F.stddev_pop(c).alias(f"{c}__sd")]
    return fitted_row(fit.agg(*aggs))


def standardized(c: str, s: Fitted) -> Column:
    mu, sd = s[f"{c}__mu"], s[f"{c}__sd"]
    return F.when(sd == 0, F.when(F.col(c).isNotNull(), F.lit(0.0))).otherwise((F.col(c) - mu) / sd)


def standard_scale(df: DataFrame, fit: DataFrame, cols: list[str], suffix: str = "_std") -> DataFrame:
    """(x - mean) / population std of ``fit``; 0 when that std is 0."""
    s = standard_stats(fit, cols)
    return df.withColumns({f"{c}{suffix}": standardized(c, s) for c in cols})


def min_max_scale(df: DataFrame, fit: DataFrame, cols: list[str], suffix: str = "_mm") -> DataFrame:
    """(x - min) / (max - min) of ``fit``; 0 when max = min."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    s = fitted_row(fit.agg(*aggs))
    out = {}
    for c in cols:
        lo, hi = s[f"{c}__lo"], s[f"{c}__hi"]
        out[f"{c}{suffix}"] = F.when(hi == lo, F.when(F.col(c).isNotNull(), F.lit(0.0))) \
            .otherwise((F.col(c) - lo) / (hi - lo))
    return df.withColumns(out)
