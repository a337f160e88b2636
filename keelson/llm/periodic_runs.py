"""Find and collapse stretches of words that repeat with a fixed period.

Scraped and generated texts get stuck: the same words over and over.  A run is
a stretch of words with smallest period q (words q apart are equal), at least
four periods long, that no neighbouring word extends.

Words are read from left to right.  For each power of two b, every pair of
completed blocks of b/2 words becomes a catcher, which waits for its words to
come again more than b/2 and at most b words later.  So each word that is
appended has one catcher per b to be compared with, and a text of n words
takes n log n comparisons, however repetitive it is.  What is caught is a
square; squares of one period that overlap merge into a run, and since the
catchers beside them caught nothing, either end lies less than b/2 words on.
Squares inside a run of a smaller period are multiples of it and go.

A run of four periods holds a catcher and its repeat at the size b that is at
least its period and less than twice that, so none is missed.

Words are compared by 64-bit hashes within one text.  A null or empty text has
no words and no runs.  Texts are handled in slices of about a megabyte, longer
ones alone; memory is some hundred times the slice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.text_bytes import BASE, BYTE_CODES, find_words, text_slices
from keelson.llm.text_columns import with_text_columns

PERIODS = 4
LEAST_WORDS = 6
SPACES = [0x20, *range(0x09, 0x0E)]
RUNS = "array<struct<start:long,length:long,period:long>>"


def _codes() -> np.ndarray:
    codes = BYTE_CODES.copy()
    codes[SPACES] = 0
    return codes


WORDS = _codes()


def _matching(words: np.ndarray, text: np.ndarray, at: np.ndarray, period: np.ndarray,
              step: int, most: int) -> np.ndarray:
    """How many words from ``at`` on, going by ``step`` and at most ``most``,
    equal the word one period later in the same text."""
    places = at[:, None] + step * np.arange(most)
    later = places + period[:, None]
    inside = (places >= 0) & (later < len(words))
    places, later = np.where(inside, places, 0), np.where(inside, later, 0)
    equal = inside & (words[places] == words[later]) & (text[places] == text[later])
    return np.where(equal.all(axis=1), most, np.argmin(equal, axis=1)) if most else np.zeros(len(at), np.int64)


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and period of every run, ordered by first word and period.

    ``words`` holds the word hashes of several texts, ``text`` the text of each.
    """
    n = len(words)
    longest = int(np.bincount(text).max()) if n else 0
    found = [np.empty((3, 0), np.int64)]
    reach = np.zeros(n, np.int64)  # the furthest end of the runs that start up to each word
    block, size = words, 1
    while PERIODS * (size // 2 + 1) <= longest:
        half = max(size // 2, 1)
        newest = np.arange(len(block))  # first word of the latest ``size`` words
        catcher = newest - 1 if size == 1 else (-(-newest // half) - 2) * half
        caught = np.flatnonzero((catcher >= 0) & (block == block[catcher]))
        start = catcher[caught]
        period = caught - start
        whole = (text[start] == text[caught + size - 1]) & (reach[start] < caught + size)
        start, period = start[whole], period[whole]
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        apart = np.ones(len(start), bool)
        apart[1:] = (np.diff(period) != 0) | (np.diff(start) != half)
        first = np.flatnonzero(apart)
        last = np.append(first[1:], len(start))[:len(first)] - 1
        begin, end, period = start[first], start[last] + size, period[first]
        begin = begin - _matching(words, text, begin - 1, period, -1, half - 1)
        end = end + _matching(words, text, end, period, 1, half - 1) + period
        runs = np.stack([begin, end, period])[:, end - begin >= PERIODS * period]
        if runs.shape[1]:
            found.append(runs)
            np.maximum.at(reach, runs[0], runs[1])
            reach = np.maximum.accumulate(reach)
        grown = len(block) - size
        if grown <= 0:
            break
        block = block[:grown] * np.uint64(pow(BASE, size, 1 << 64)) + block[size:]
        size *= 2
    begin, end, period = np.concatenate(found, axis=1)
    long = end - begin >= LEAST_WORDS
    order = np.lexsort((period[long], begin[long]))
    return begin[long][order], end[long][order], period[long][order]


def _collapsed(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray,
               keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the kept words, joined by single spaces, and their offset per text."""
    starts, ends, text = starts[keep], ends[keep], text[keep]
    # a word that another one of its text follows has a white-space byte after it
    joined = np.append(text[1:] == text[:-1], False)[:len(text)]
    edges = np.zeros(len(data) + 2, np.int64)
    edges[starts] += 1
    edges[ends + joined] -= 1
    mask = np.cumsum(edges[:-2]) > 0
    spaced = np.where(WORDS[data] == 0, np.uint8(0x20), data)
    return spaced[mask], np.append(0, np.cumsum(mask))[offsets]


def _compute(column: pa.Array) -> list[pa.Array]:
    runs, counts, texts = [np.empty((3, 0), np.int64)], [], []
    for first, last, data, offsets in text_slices(column):
        starts, ends, words, word_offsets = find_words(data, offsets, WORDS)
        text = np.repeat(np.arange(last - first), np.diff(word_offsets))
        begin, end, period = find_runs(words, text)
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, begin + period, 1)
        np.add.at(edges, end, -1)
        body, cuts = _collapsed(data, offsets, starts, ends, text, np.cumsum(edges[:-1]) == 0)
        owner = text[begin]
        runs.append(np.stack([begin - word_offsets[owner], end - begin, period]))
        counts.append(np.bincount(owner, minlength=last - first))
        texts.append(pa.LargeStringArray.from_buffers(last - first, pa.py_buffer(cuts.astype(np.int64)),
                                                      pa.py_buffer(body)).cast(pa.string()))
    start, length, period = np.concatenate(runs, axis=1)
    rows = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)],
                                      ["start", "length", "period"])
    ends = np.append(0, np.cumsum(np.concatenate(counts)))
    return [pa.ListArray.from_arrays(pa.array(ends).cast(pa.int32()), rows), pa.concat_arrays(texts)]


def collapse_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``runs``, the runs of each text in word numbers from 0,
    and ``collapsed``, its words joined by single spaces with one period left
    of each run.  Columns of these names are replaced."""
    return with_text_columns(documents, [text], f"runs {RUNS}, collapsed string", _compute)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one (ties: the first, then
    the smallest period) and digests of all runs and of the collapsed text."""
    found = collapse_runs(documents.select("doc_id", "text"))
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("length"), r.start.alias("start"),
                                                              r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
        (-F.col("best.length")).alias("length"), F.col("best.period").alias("period"),
        F.floor(-1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"))
