"""Escape hatches for user functions without a built-in rule.

Both run as Arrow-batched pandas UDFs: a batch of values (or rows) crosses
to Python at once, never one row per call.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def apply_value(c: Column | str, func: Callable, return_type: str) -> Column:
    """``func`` applied to each value of a column; nulls stay null."""
    @F.pandas_udf(return_type)
    def run(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else func(v))
    return run(F.col(c) if isinstance(c, str) else c)


def apply_row(columns: list[str], func: Callable[[dict], object], return_type: str) -> Column:
    """``func`` applied to each row, given as a dict of the named columns."""
    @F.pandas_udf(return_type)
    def run(batch: pd.DataFrame) -> pd.Series:
        records = batch.astype(object).where(batch.notna(), None).to_dict("records")
        return pd.Series([func(r) for r in records])
    return run(F.struct(*[F.col(c) for c in columns]))
