"""Find and remove passages of evaluation benchmarks in training documents.

The normalised word windows of the benchmark form a hash table that is
broadcast to all tasks.  One scan over the documents looks every word window
up, checks each hit word by word, and reports the covered words.  A benchmark
whose table would pass ``max_windows`` is split into several tables, and the
scan takes one after the other; the result is the same.

Words are maximal runs of ASCII digits and letters (lower-cased) and non-ASCII
characters.  An item of fewer words than a window is one window; an item or
document without words (null or empty text too) matches nothing.  Repeated
items count once; an item without an id marks words but is not listed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.text_bytes import find_words, text_slices, window_hashes, window_rows
from keelson.llm.text_columns import boxed, with_text_columns

WINDOW_WORDS = 10
MAX_WINDOWS = 2_000_000
HITS = "array<struct<first:int,end:int,first_byte:long,end_byte:long>>"


def _phrase(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(data[s:e].tobytes().lower() for s, e in zip(starts, ends))


def _windows(size: int):
    """Arrow function: the distinct windows of each text as (words, hash, phrase)."""
    kind = pa.list_(pa.struct([("words", pa.int32()), ("hash", pa.int64()), ("phrase", pa.binary())]))

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = []
        for first, end, data, offsets in text_slices(texts):
            starts, ends, words, at = find_words(data, offsets)
            for i in range(end - first):
                own = slice(at[i], at[i + 1])
                n = min(size, own.stop - own.start)
                found = {}
                for k, key in enumerate(window_hashes(words[own], n).view(np.int64).tolist() if n else ()):
                    k += own.start
                    found[_phrase(data, starts[k:k + n], ends[k:k + n])] = key
                rows.append([{"words": n, "hash": key, "phrase": p} for p, key in found.items()])
        return [pa.array(rows, kind)]

    return compute


class _Scan:
    """Looks the windows of documents up in one broadcast table."""

    def __init__(self, table):
        self.table = table
        self.ready = None

    def __getstate__(self):
        return {"table": self.table, "ready": None}

    def _tables(self):
        if self.ready is None:
            self.ready = {}
            for words, key, phrase, item in self.table.value:
                phrases = self.ready.setdefault(words, {}).setdefault(key, {})
                phrases.setdefault(phrase, set()).add(item)
            self.ready = {n: (np.sort(np.fromiter(t, np.int64, len(t)).view(np.uint64)), t)
                          for n, t in self.ready.items()}
        return self.ready

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        n_words = np.zeros(len(texts), np.int64)
        hits: list[list] = [[] for _ in range(len(texts))]
        items: list[set] = [set() for _ in range(len(texts))]
        for first, _, data, offsets in text_slices(texts):
            starts, ends, words, at = find_words(data, offsets)
            n_words[first:first + len(at) - 1] = np.diff(at)
            for size, (keys, phrases) in self._tables().items():
                hashes = window_hashes(words, size)
                places = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                at_words = np.flatnonzero(keys[places] == hashes)
                docs = np.searchsorted(at, at_words, "right") - 1
                for k, doc in zip(at_words.tolist(), docs.tolist()):
                    if k + size > at[doc + 1]:
                        continue  # runs into the next document
                    known = phrases[int(hashes[k:k + 1].view(np.int64)[0])]
                    found = known.get(_phrase(data, starts[k:k + size], ends[k:k + size]))
                    if found:
                        items[first + doc] |= found
                        own = hits[first + doc]
                        w = k - int(at[doc])
                        end = (w + size, int(ends[k + size - 1] - offsets[doc]))
                        if own and own[-1][0] <= w <= own[-1][1]:
                            own[-1][1], own[-1][3] = max(own[-1][1], end[0]), max(own[-1][3], end[1])
                        else:
                            own.append([w, end[0], int(starts[k] - offsets[doc]), end[1]])
        kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32()),
                                   ("first_byte", pa.int64()), ("end_byte", pa.int64())]))
        spans = [[dict(zip(("first", "end", "first_byte", "end_byte"), h)) for h in own] for own in hits]
        return [pa.array(n_words), pa.array(spans, kind),
                pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))]


def find_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", size: int = WINDOW_WORDS,
                       max_windows: int = MAX_WINDOWS, keep_text: bool = True) -> DataFrame:
    """``documents`` with ``n_words``, ``hits`` (ranges of words and bytes) and ``items``."""
    spark = documents.sparkSession
    own = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("body"))
    windows = (with_text_columns(own, ["body"],
                                 "windows array<struct<words:int,hash:long,phrase:binary>>", _windows(size),
                                 drop=["body"])
               .select("item", F.inline("windows")).distinct())
    tables = max(1, -(-windows.count() // max_windows))
    result = documents
    for i in range(tables):
        # each table holds about max_windows rows, however large the benchmark is
        part = windows.where(F.pmod("hash", F.lit(tables)) == i).select("words", "hash", "phrase", "item")
        rows = [(r[0], r[1], bytes(r[2]), r[3]) for r in part.collect()]
        scan = _Scan(spark.sparkContext.broadcast(rows))
        last = i == tables - 1
        result = with_text_columns(result, [text], f"n_words long, hits_{i} {HITS}, items_{i} array<string>",
                                   scan, drop=[] if keep_text or not last else [text])
    parts = [f"{kind}_{i}" for kind in ("hits", "items") for i in range(tables)]
    return result.withColumns({
        "hits": F.array_sort(F.concat(*parts[:tables])),
        "items": F.array_sort(F.array_distinct(F.concat(*parts[tables:]))),
    }).drop(*parts)


def hit_words(hits: Column) -> Column:
    """Number of words in the union of the sorted hit ranges."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))

    def add(done: Column, x: Column) -> Column:
        more = F.greatest(x["end"] - F.greatest(done["end"], x["first"]), F.lit(0))
        return F.struct(F.greatest(done["end"], x["end"]).alias("end"), (done["total"] + more).alias("total"))

    return F.aggregate(hits, start, add, lambda done: done["total"])


def _without_hits(texts: pa.Array, hits: pa.Array) -> list[pa.Array]:
    kept = []
    for text, spans in zip(texts.to_pylist(), hits.to_pylist()):
        if text is not None and spans:
            data, parts, at = text.encode(), [], 0
            for span in spans:
                parts.append(data[at:span["first_byte"]])
                at = max(at, span["end_byte"])
            text = b"".join([*parts, data[at:]]).decode()
        kept.append(text)
    return [pa.array(kept, pa.string())]


def remove_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                         whole_documents: bool = True, **options) -> DataFrame:
    """``documents`` without the benchmark's passages.

    Either whole documents that hold a hit go, or only the hit words and what
    stands between them; all columns and other rows stay as they are.
    """
    found = find_contamination(boxed(documents, text), benchmark, "body", keep_text=not whole_documents, **options)
    if whole_documents:
        return found.where(F.size("hits") == 0).select("row.*")
    cut = with_text_columns(found, ["body", "hits"], "body string", _without_hits)
    return cut.select("row.*", F.col("body").alias("__body")).withColumn(text, F.col("__body")).drop("__body")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document occur in benchmark passages, and in which items."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = find_contamination(documents, benchmark, keep_text=False)
    hit = hit_words(F.col("hits"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))
