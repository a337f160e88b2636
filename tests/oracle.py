"""Compare a Spark result with reference SQL run in DuckDB over the same files."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

FEEDS = ["passenger_train", "passenger_test", "baseline_predictions", "member_scores", "forest_grid"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return [tuple(_norm(r[c]) for c in cols) for _, r in pdf.iterrows()]


def assert_same(spark_df, con, sql: str, key: list[str] | None = None, ordered: bool = False,
                float_tol: float = 1e-6):
    got_pdf = spark_df.toPandas()
    want_pdf = con.sql(sql).df()
    cols = list(got_pdf.columns)
    assert cols == list(want_pdf.columns), (cols, list(want_pdf.columns))
    got, want = rows_of(got_pdf, cols), rows_of(want_pdf, cols)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        sort_key = (lambda r: tuple((x is None, str(x)) for x in r))
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    bad = []
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                if not math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol):
                    bad.append((c, g, w))
            elif a != b:
                bad.append((c, g, w))
        if len(bad) > 5:
            break
    assert not bad, bad[:5]
