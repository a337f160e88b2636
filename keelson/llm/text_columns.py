"""Columns computed from a text column by an Arrow function, batch by batch."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def with_text_columns(df: DataFrame, inputs: list[str], fields: str,
                      compute: Callable[..., list[pa.Array]], drop: Iterable[str] = (),
                      piece_bytes: int | None = None) -> DataFrame:
    """``df`` with the columns of the DDL string ``fields`` added.

    ``compute`` gets one Arrow array per name in ``inputs`` and returns one
    array per field.  Columns of ``df`` that bear a new column's name (in any
    case) or stand in ``drop`` are left out of the result.  With ``piece_bytes``,
    a larger batch is worked off in pieces of about that size, so that a worker
    never holds the results of a whole batch.
    """
    added = StructType.fromDDL(fields)
    gone = {f.name.lower() for f in added} | {c.lower() for c in drop}
    kept = [f for f in df.schema if f.name.lower() not in gone]
    places = [df.columns.index(c) for c in inputs]
    keep = [i for i, f in enumerate(df.schema) if f.name.lower() not in gone]
    schema = StructType([*(StructField(f.name, f.dataType) for f in kept), *added])
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if piece_bytes:
                rows = math.ceil(rows / math.ceil((batch.nbytes + 1) / piece_bytes))
            for first in range(0, batch.num_rows, rows or 1):
                piece = batch.slice(first, rows)
                new = compute(*(piece.column(i) for i in places))
                yield pa.RecordBatch.from_arrays([*(piece.column(i) for i in keep), *new], names)

    return df.mapInArrow(run, schema)


def boxed(df: DataFrame, text: str) -> DataFrame:
    """(row, body): every row as one value beside its text, so that no column of
    ``df`` clashes with those that an operator adds; ``row.*`` gives it back."""
    return df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"), F.col(text).alias("body"))
