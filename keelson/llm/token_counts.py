"""Token counts of the sections of a document, from one encoding of the whole.

Counting each section alone gives other numbers than the model sees, since
tokens can cross a boundary.  Here a document is encoded once, the byte span
of each token is matched with the byte spans of the sections, and a token that
crosses a boundary goes by ``rule``:

* ``first``: to the section that holds its first byte,
* ``last``: to the section that holds its last byte,
* ``share``: to each section by its share of the token's bytes.

A section is a line of the text with its line feed.  A null or empty text is
one empty section with no tokens.  The counts add up to the document's tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.text_columns import with_text_columns
from keelson.llm.tokenizer import load_tokenizer, vocabulary_path

SECTIONS = "array<struct<section:int,first_byte:long,n_bytes:long,n_tokens:double>>"


def attribute_tokens(bounds: np.ndarray, token_sizes: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; ``bounds`` holds the sections' starts and the end."""
    ends = np.cumsum(token_sizes)
    n = len(bounds) - 1
    if rule == "share":
        # tokens that end before a boundary, plus the part of the one that crosses it
        whole = np.searchsorted(ends, bounds, "right")
        starts = np.append(ends - token_sizes, ends[-1:])
        sizes = np.append(token_sizes, 1)
        passed = whole + (bounds - starts[whole]) / sizes[whole] if len(ends) else whole.astype(float)
        return np.diff(passed)
    at = ends - (token_sizes if rule == "first" else 1)
    return np.bincount(np.searchsorted(bounds, at, "right") - 1, minlength=n)[:n].astype(float)


def _count(path: str, rule: str):
    def compute(texts: pa.Array) -> list[pa.Array]:
        tokenizer = load_tokenizer(path)
        sizes, columns = [], []
        for text in texts:
            text = text.as_py() or ""
            data = np.frombuffer(text.encode(), np.uint8)
            bounds = np.concatenate([[0], np.flatnonzero(data[:-1] == 10) + 1, [len(data)]])
            tokens = attribute_tokens(bounds, tokenizer.sizes[tokenizer.encode(text)], rule)
            sizes.append(len(tokens))
            columns.append((np.arange(len(tokens)), bounds[:-1], np.diff(bounds), tokens))
        section, first, n_bytes, n_tokens = (np.concatenate(c) for c in zip(*columns))
        rows = pa.StructArray.from_arrays(
            [pa.array(section).cast(pa.int32()), pa.array(first), pa.array(n_bytes), pa.array(n_tokens)],
            ["section", "first_byte", "n_bytes", "n_tokens"])
        return [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes))).cast(pa.int32()), rows)]

    return compute


def section_tokens(documents: DataFrame, text: str = "text", rule: str = "first",
                   vocabulary: str | None = None) -> DataFrame:
    """One row per section: the columns of ``documents`` but the text, then
    ``section``, ``first_byte``, ``n_bytes`` and ``n_tokens``."""
    if rule not in ("first", "last", "share"):
        raise ValueError(f"unknown rule {rule!r}")
    counted = with_text_columns(documents, [text], f"sections {SECTIONS}",
                                _count(vocabulary_path(vocabulary), rule), drop=[text])
    new = ("section", "first_byte", "n_bytes", "n_tokens")
    kept = [c for c in counted.columns if c != "sections" and c.lower() not in new]
    return counted.select(*kept, F.inline("sections"))


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that each line of each document adds to it."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return section_tokens(documents.select("doc_id", "source", "text"))
