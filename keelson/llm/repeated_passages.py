"""Remove byte passages that occur earlier in the corpus.

The texts are cut by prefix-free parsing: the smallest rolling hash of a seed
among the seeds of a ``length``-byte string triggers a phrase, and the string
belongs to that phrase.  Phrases overlap by ``length - 1`` bytes, so each
string lies whole in one phrase, and equal strings have the same trigger.

* A phrase that occurs again is a repeat as a whole.
* First occurrences of different phrases with the same trigger are the only
  places where equal strings can hide in unequal phrases.  They are cut into
  short stretches of strings, keyed by the bytes that all strings of a stretch
  share, and compared in the same way.
* The strings of stretches still open after that are compared one by one.

Suffixes are ordered by the hash of their first ``length`` bytes: strings that
are equal so far stand side by side, as in a suffix array, which decides every
repeat of that length.  Equality is that of 64-bit hashes.

A row delivered twice is one document and gives one row.  Different texts under
one id are documents of their own, in the order of a hash.

Matches never cross documents.  The earliest occurrence (smallest document id,
then position) stays.  Null and short texts keep all their bytes.  Working
memory is some fifty times the longest text; all else is sorted by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.text_bytes import BYTE_CODES, mix, powers, BASE, prefix_hashes, span_hashes, text_slices
from keelson.llm.text_columns import with_text_columns
from keelson.session import checkpoint_dir, stored

LENGTH = 100
SEED_BYTES = 32
STRETCH = 17
FOUND = "trigger long, phrase long, doc long, first int, last int, repeated boolean"
NAMES = ["trigger", "phrase", "doc", "first", "last", "repeated"]


def _seeds(sums: np.ndarray, size: int) -> np.ndarray:
    n = len(sums) - size
    return mix((sums[size:] - sums[:n]) * powers(pow(BASE, -1, 1 << 64), n))


def _phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Trigger hash, phrase hash, text, first and last string start of each phrase."""
    n = len(data) - length + 1
    empty = np.empty(0, np.int64)
    if n <= 0:
        return empty, empty, empty, empty, empty
    sums = prefix_hashes(BYTE_CODES[data])
    seeds = _seeds(sums, SEED_BYTES)
    best = (seeds & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(seeds), dtype=np.uint64)
    width, size = length - SEED_BYTES + 1, 1
    while size * 2 <= width:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    best = np.minimum(best[:n], best[width - size:width - size + n])
    trigger = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # the strings of each text, and where the trigger changes among them
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    texts = np.flatnonzero(sizes)
    changes = np.flatnonzero(trigger[1:] != trigger[:-1]) + 1
    begins = offsets[:-1][texts]
    stops = begins + sizes[texts]
    firsts = np.union1d(changes, begins)
    text = np.searchsorted(begins, firsts, "right") - 1
    inside = text >= 0
    firsts, text = firsts[inside], text[inside]
    inside = firsts < stops[text]
    firsts, text = firsts[inside], text[inside]
    lasts = np.minimum(np.append(firsts[1:], n), stops[text]) - 1
    phrase = span_hashes(sums, firsts, lasts + length)
    own = begins[text]
    return (seeds[trigger[firsts]].view(np.int64), phrase.view(np.int64), texts[text], firsts - own, lasts - own)


def _joined(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Neighbouring ranges of repeats in one text become one row."""
    doc, first, last = columns
    if not len(doc):
        return columns
    order = np.lexsort((first, doc))
    doc, first, last = doc[order], first[order], last[order]
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (first[1:] != last[:-1] + 1)))
    return [doc[new], first[new], last[np.append(new[1:], len(doc)) - 1]]


def _combined(trigger, phrase, doc, first, last) -> pa.RecordBatch:
    """Leave one candidate per phrase of a batch: the other occurrences are known repeats."""
    order = np.lexsort((first, doc, phrase, trigger))
    again = np.zeros(len(order), bool)  # in the order of the texts, which compresses best
    again[order[1:]] = (trigger[order[1:]] == trigger[order[:-1]]) & (phrase[order[1:]] == phrase[order[:-1]])
    known = _joined([doc[again], first[again], last[again]])
    new = ~again
    spread = mix(known[0].view(np.uint64)).view(np.int64)  # repeats need no partner: any task will do
    columns = [np.append(trigger[new], spread), np.append(phrase[new], spread),
               *(np.append(a[new], b) for a, b in zip((doc, first, last), known)),
               np.append(np.zeros(new.sum(), bool), np.ones(len(known[0]), bool))]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_())
    return pa.RecordBatch.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, kinds)], NAMES)


def _parse(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            parts = []
            for begin, _, data, offsets in text_slices(batch.column(1)):
                trigger, phrase, text, first, last = _phrases(data, offsets, length)
                parts.append((trigger, phrase, ids[begin + text], first, last))
            if parts:
                yield _combined(*(np.concatenate(c) for c in zip(*parts)))

    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle rows sorted by trigger, phrase, document and position.

    A later row of a phrase is a repeat.  The first row of a phrase stays open
    if its trigger has other phrases, and is dropped as unique if not.
    """
    held = None  # first row of the current trigger while it has one phrase only
    before = None  # trigger and phrase of the row before
    for batch in batches:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(6)]
        known = columns[5]
        done = [c[known] for c in columns[2:5]]
        trigger, phrase, doc, first, last, _ = (c[~known] for c in columns)
        opened = [np.empty(0, c.dtype) for c in done]
        if len(trigger):
            previous = before or (~trigger[0], phrase[0])
            same = trigger == np.append(previous[0], trigger[:-1])
            again = same & (phrase == np.append(previous[1], phrase[:-1]))
            other = same & ~again  # a further phrase of the trigger
            heads = np.flatnonzero(~same)
            group = np.cumsum(~same)
            branching = np.zeros(group[-1] + 1, bool)
            branching[group[other]] = True
            opens = other.copy()
            opens[heads] = branching[group[heads]]
            opened = [c[opens] for c in (doc, first, last)]
            if held and branching[0]:
                opened = [np.append(c, x) for c, x in zip(opened, held)]
                held = None
            if len(heads):
                k = heads[-1]
                held = None if branching[group[k]] else (doc[k], first[k], last[k])
            before = (trigger[-1], phrase[-1])
            done = [np.append(a, c[again]) for a, c in zip(done, (doc, first, last))]
        done = _joined(done)
        flags = np.append(np.ones(len(done[0]), bool), np.zeros(len(opened[0]), bool))
        rows = [np.append(a, b) for a, b in zip(done, opened)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows[0], pa.int64()), pa.array(rows[1]).cast(pa.int32()), pa.array(rows[2]).cast(pa.int32()),
             pa.array(flags)], NAMES[2:])


def _open_spans(spans: pa.Array, begin: int, end: int, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, and first and last byte place in the slice, of the open ranges of some texts."""
    lists, ranges = spans.offsets.to_numpy(), spans.values
    own = slice(lists[begin], lists[end])
    text = np.repeat(np.arange(end - begin), np.diff(lists[begin:end + 1]))
    first, last = (ranges.field(k).to_numpy()[own].astype(np.int64) + offsets[text] for k in ("first", "last"))
    return text, first, last


def _repeated_ranges(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, size[i] rows: i and a running number from 0."""
    owner = np.repeat(np.arange(len(size)), size)
    return owner, np.arange(len(owner)) - (np.cumsum(size) - size)[owner]


def _stretches(data: np.ndarray, text: np.ndarray, first: np.ndarray, last: np.ndarray,
               length: int) -> tuple[np.ndarray, ...]:
    """Cut phrases into stretches at fixed distances from their trigger."""
    sums = prefix_hashes(BYTE_CODES[data])
    seeds = _seeds(sums, SEED_BYTES) >> np.uint64(32)
    trigger = np.empty(len(first), np.int64)
    width = np.arange(length - SEED_BYTES + 1)
    for i in range(0, len(first), 10_000):
        trigger[i:i + 10_000] = first[i:i + 10_000] + seeds[first[i:i + 10_000][:, None] + width].argmin(1)
    near, far = (trigger - last) // STRETCH, (trigger - first) // STRETCH
    phrase, k = _repeated_ranges(far - near + 1)
    start = trigger[phrase] - (near[phrase] + k) * STRETCH  # the last string of the whole stretch
    core = span_hashes(sums, start, start - STRETCH + 1 + length)
    first, last = np.maximum(first[phrase], start - STRETCH + 1), np.minimum(last[phrase], start)
    return core.view(np.int64), span_hashes(sums, first, last + length).view(np.int64), text[phrase], first, last


def _strings(data: np.ndarray, text: np.ndarray, first: np.ndarray, last: np.ndarray,
             length: int) -> tuple[np.ndarray, ...]:
    """The single strings of the open stretches."""
    span, k = _repeated_ranges(last - first + 1)
    at = first[span] + k
    key = span_hashes(prefix_hashes(BYTE_CODES[data]), at, at + length).view(np.int64)
    return key, np.zeros_like(key), text[span], at, at


def _cut_spans(cut, length: int):
    """Arrow function over (doc, text, open ranges): the parts that ``cut`` makes of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            parts = []
            for begin, end, data, offsets in text_slices(batch.column(1)):
                spans = _open_spans(batch.column(2), begin, end, offsets)
                key, phrase, text, first, last = cut(data, *spans, length)
                parts.append((key, phrase, ids[begin + text], first - offsets[text], last - offsets[text]))
            if parts:
                yield _combined(*(np.concatenate(c) for c in zip(*parts)))

    return run


def _settled(found: DataFrame) -> DataFrame:
    return (found.repartition("trigger").sortWithinPartitions("trigger", "phrase", "doc", "first")
            .mapInArrow(_compare, "doc long, first int, last int, repeated boolean"))


def _texts(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Always the same plan, so that one shuffle of the texts serves all joins."""
    return documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("body")).where("doc IS NOT NULL")


def _numbered(texts: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``texts`` with one row per document and number, and the ids (doc, id) that
    the numbers stand for; both unchanged and None where no id repeats."""
    if texts.groupBy("doc").count().where("count > 1").isEmpty():
        return texts, None
    version = F.xxhash64("body").alias("version")
    numbers = stored(texts.select(F.col("doc").alias("id"), version).distinct()
                     .repartitionByRange("id", "version").sortWithinPartitions("id", "version")
                     .withColumn("doc", F.monotonically_increasing_id()), "document-numbers")
    once = texts.select(F.col("doc").alias("id"), version, "body").dropDuplicates(["id", "version"])
    return stored(once.join(numbers, ["id", "version"]).select("doc", "body"), "documents"), numbers.select("doc", "id")


def find_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 length: int = LENGTH) -> DataFrame:
    """Ranges (doc, first, last) of starts of strings that also start earlier; no id may repeat."""
    checkpoint_dir(documents.sparkSession)
    texts = _texts(documents, doc_id, text)
    settled = _settled(texts.mapInArrow(_parse(length), FOUND)).checkpoint()
    repeats = []
    for cut in (_stretches, _strings):
        repeats.append(settled.where("repeated"))
        spans = (settled.where(~F.col("repeated")).groupBy("doc")
                 .agg(F.collect_list(F.struct("first", "last")).alias("spans")))
        settled = _settled(texts.join(spans, "doc").mapInArrow(_cut_spans(cut, length), FOUND))
    return reduce(DataFrame.union, [*repeats, settled.where("repeated")]).select("doc", "first", "last")


def _cut(length: int):
    def compute(texts: pa.Array, ranges: pa.Array) -> list[pa.Array]:
        kept, spans = [], []
        for body, found in zip(texts.cast(pa.large_string()), ranges):
            data = body.as_buffer().to_pybytes() if body.is_valid else b""
            runs: list[list[int]] = []
            if found.is_valid:
                first = found.values.field("first").to_numpy()
                order = np.argsort(first, kind="stable")
                begin = first[order].astype(np.int64)
                end = np.maximum.accumulate(found.values.field("last").to_numpy()[order].astype(np.int64) + length)
                new = np.flatnonzero(np.append(True, begin[1:] > end[:-1]))
                runs = np.stack([begin[new], end[np.append(new[1:], len(end)) - 1]], 1).tolist()
            at, parts = 0, []
            for begin, end in runs:
                parts.append(data[at:begin])
                at = end
            kept.append(b"".join([*parts, data[at:]]))
            spans.append([{"start": a, "end": b} for a, b in runs])
        return [pa.array(kept, pa.binary()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]

    return compute


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """Per document its id, the bytes left (``kept``) and the removed byte ranges (``removed``).

    Documents without an id are left out: neither order nor result could name them.
    """
    texts, names = _numbered(_texts(documents, doc_id, text))
    repeats = (find_repeats(texts, "doc", "body", length)
               .groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    texts = _texts(texts, "doc", "body")
    cut = with_text_columns(texts.join(repeats, "doc", "left"), ["body", "ranges"],
                            "kept binary, removed array<struct<start:long,end:long>>", _cut(length),
                            drop=["body", "ranges"])
    if names is None:
        return cut.withColumnRenamed("doc", doc_id)
    return names.join(cut, "doc").drop("doc").withColumnRenamed("id", doc_id)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte passages that occur earlier."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    cut = remove_repeats(documents)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return cut.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
