"""Pack documents into training sequences along a space-filling curve.

Every document's hashed word vector is projected to four dimensions; its place
on a Hilbert curve through them is the sort key.  Spark range-sorts the
documents by key, so neighbours on the curve, which share words, land in the
same sequences.  Each task packs its own stretch of the curve: documents are
tokenised, ended by a separator id and cut wherever a sequence is full.  The
rest of a stretch fills sequences whose lengths are powers of two, so no
padding is needed.

A null or empty text is a document of the separator alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.text_bytes import find_words, text_slices
from keelson.llm.tokenizer import load_tokenizer, vocabulary_path

SEQUENCE_TOKENS = 1024
SEPARATOR = 0
DIMENSIONS, BITS = 4, 8
PIECES = ("doc long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def hilbert_key(axes: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of integer coordinates."""
    x = [axes[:, i].astype(np.int64) for i in range(axes.shape[1])]
    for level in range(bits - 1, 0, -1):  # undo the rotations, from the coarsest cell down
        low = (1 << level) - 1
        for i, axis in enumerate(x):
            turned = (axis >> level & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] = x[0] ^ np.where(turned, low, swap)
            if i:
                x[i] = axis ^ swap
    for i in range(1, len(x)):  # Gray code
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis ^ flip) >> level & 1
    return key


def curve_keys(texts: pa.Array) -> pa.Array:
    """Hilbert key of each text: the mean of random signs of its hashed words."""
    keys = np.zeros(len(texts), np.int64)
    for first, end, data, offsets in text_slices(texts):
        _, _, words, at = find_words(data, offsets)
        counts = np.maximum(np.diff(at), 1)
        axes = np.empty((end - first, DIMENSIONS), np.int64)
        for i in range(DIMENSIONS):
            ones = np.append(0, np.cumsum(words >> np.uint64(i) & np.uint64(1), dtype=np.int64))
            mean = 2 * (ones[at[1:]] - ones[at[:-1]]) / counts - 1
            axes[:, i] = (mean / (0.1 + np.abs(mean)) + 1) * 0.499 * (1 << BITS)
        keys[first:end] = hilbert_key(axes)
    return pa.array(keys)


def _pack(path: str, size: int, separator: int):
    def flush(pieces: list[tuple], sequence: int, lengths: list[int]) -> Iterator[tuple]:
        """Lay waiting pieces out in sequences of the given lengths."""
        pieces = pieces[::-1]
        for length in lengths:
            offset = 0
            while offset < length:
                doc, start, total, ids = pieces.pop()
                part = ids[:length - offset]
                yield doc, start, len(part), total, sequence, offset, part.tobytes()
                offset += len(part)
                if len(part) < len(ids):
                    pieces.append((doc, start + len(part), total, ids[len(part):]))
            sequence += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path)
        schema = pa.schema([*((n, pa.int64()) for n in ("doc", "start", "length", "doc_tokens", "sequence_id",
                                                        "offset")), ("ids", pa.binary())])
        sequence = TaskContext.get().partitionId() << 40
        waiting, held = [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            rows, weight = [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokenizer.encode(text.as_py() or ""), separator).astype("<u4")
                waiting.append((doc, 0, len(ids), ids))
                held += len(ids)
                if held >= size:
                    full = held // size
                    done = list(flush(waiting, sequence, [size] * full))
                    rows += done
                    rest = held - full * size
                    waiting = _tail(waiting, rest)
                    held, sequence, weight = rest, sequence + full, weight + full * size
                if weight >= 1 << 20:
                    yield batch_of(rows)
                    rows, weight = [], 0
            if rows:
                yield batch_of(rows)
        if held:
            powers = [1 << k for k in range(held.bit_length() - 1, -1, -1) if held >> k & 1]
            yield batch_of(list(flush(waiting, sequence, powers)))

    return run


def _tail(pieces: list[tuple], n: int) -> list[tuple]:
    """The last ``n`` tokens of the pieces."""
    kept = []
    for doc, start, total, ids in reversed(pieces):
        if not n:
            break
        part = ids[max(len(ids) - n, 0):]
        kept.append((doc, start + len(ids) - len(part), total, part))
        n -= len(part)
    return kept[::-1]


def pack_sequences(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE_TOKENS, separator: int = SEPARATOR,
                   vocabulary: str | None = None) -> DataFrame:
    """The pieces of all sequences, with their token ids as little-endian 32-bit integers.

    ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's.  ``doc_tokens`` includes the separator.
    """
    key = F.arrow_udf(curve_keys, "long")
    ordered = (documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("body"))
               .withColumn("place", key("body"))
               .repartitionByRange("place", "doc").sortWithinPartitions("place", "doc"))
    packed = ordered.select("doc", "body").mapInArrow(_pack(vocabulary_path(vocabulary), size, separator), PIECES)
    return packed.withColumnRenamed("doc", doc_id)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in sequences of 1024, with a checksum per piece."""
    packed = pack_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
