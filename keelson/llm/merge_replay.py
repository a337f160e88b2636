"""Byte-level byte-pair encoding of texts, and decoding, by replaying merges.

Encoding word by word searches each word again for its next merge.  Here the
words of many texts are encoded together: an index from each mergeable pair to
the places where it stands is worked off in rank order, and a merge touches
only the pairs beside it.  A word is encoded once, however often it occurs: a
Python worker keeps the words it has met, up to a bound beyond which only the
most used ones stay, so neither the vocabulary of the whole corpus nor the texts
pass through a shuffle, and a lost task is repeated alone.

Token ids are kept as little-endian unsigned 32-bit integers in one binary
value per text.  A null or empty text has no tokens.  Texts are handled in
slices of about a megabyte, longer ones alone.  Special tokens are not looked
for: their names are ordinary text.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.text_bytes import SLICE_BYTES
from keelson.llm.text_columns import with_text_columns
from keelson.llm.tokenizer import vocabulary_path

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KNOWN_WORDS = 300_000  # words that a worker remembers before it forgets the rare ones
PIECE_BYTES = 4 << 20  # of texts or tokens handled before their results are passed on


class MergeTable:
    """The ranks of a vocabulary, with the tokens of all words met so far."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.pieces = [b""] * (max(self.ranks.values()) + 1)
        for piece, rank in self.ranks.items():
            self.pieces[rank] = piece
        single = [bytes([b]) for b in range(256)]
        self.of_byte = np.array([self.ranks[b] for b in single])
        self.of_pair = np.array([[self.ranks.get(a + b, -1) for b in single] for a in single])
        self.places: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)
        self.uses = np.empty(0, np.int64)

    def forget(self) -> None:
        """Keep the most used words, less than half of all, and none used only once."""
        half = len(self.uses) // 2
        kept = self.uses > max(1, np.partition(self.uses, half)[half])
        sizes = np.diff(self.bounds)
        self.places = {word: i for i, word in enumerate(compress(self.places, kept))}
        self.ids = self.ids[np.repeat(kept, sizes)]
        self.bounds = np.append(0, np.cumsum(sizes[kept]))
        self.uses = np.zeros(len(self.places), np.int64)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after another, and the bounds of each."""
        pieces, rank_of = self.pieces, self.ranks.get
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum([0, *map(len, words)])
        pair = np.full(len(data), -1)
        pair[:-1] = self.of_pair[data[:-1], data[1:]]
        pair[starts[1:] - 1] = -1
        order = np.argsort(pair, kind="stable")
        order = order[np.searchsorted(pair[order], 0):]
        ranks, firsts = np.unique(pair[order], return_index=True)
        index = {r: places.tolist() for r, places in zip(ranks.tolist(), np.split(order, firsts[1:]))}
        queue = sorted(index)

        token, pair = self.of_byte[data].tolist(), pair.tolist()
        before, after = list(range(-1, len(data) - 1)), list(range(1, len(data) + 1))
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            before[start] = after[end - 1] = -1
        while queue:
            rank = heapq.heappop(queue)
            places = sorted(index.pop(rank))
            for done, i in enumerate(places, 1):
                if pair[i] != rank:
                    continue  # a neighbour was merged before
                gone = after[i]
                token[i], token[gone], pair[gone] = rank, -1, -1
                after[i] = right = after[gone]
                left, earlier = before[i], False
                if right >= 0:
                    before[right] = i
                for at, a, b in ((left, left, i), (i, i, right)):
                    if a < 0:
                        continue
                    new = rank_of(pieces[token[a]] + pieces[token[b]], -1) if b >= 0 else -1
                    pair[at] = new
                    if new >= 0:
                        if new in index:
                            index[new].append(at)
                        else:
                            index[new] = [at]
                            heapq.heappush(queue, new)
                        earlier |= new < rank
                if earlier and done < len(places):  # a merge of lower rank goes first
                    index[rank] = places[done:]
                    heapq.heappush(queue, rank)
                    break
        token = np.array(token)
        return token[token >= 0].astype(np.uint32), np.append(0, np.cumsum(token >= 0))[starts]

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.places]
        if not new:
            return
        coded = [w.encode() for w in new]
        # a word that is a token itself needs no merges
        whole = [self.ranks.get(w) for w in coded]
        merged, bounds = self.replay([w for w, known in zip(coded, whole) if known is None])
        sizes = np.ones(len(new), np.int64)
        open_words = np.array([known is None for known in whole])
        sizes[open_words] = np.diff(bounds)
        ids = np.empty(sizes.sum(), np.uint32)
        ids[np.repeat(open_words, sizes)] = merged
        ids[np.repeat(~open_words, sizes)] = [known for known in whole if known is not None]
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.ids = np.concatenate([self.ids, ids])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        self.uses = np.append(self.uses, np.zeros(len(new), np.int64))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and the bounds of each."""
        if len(self.places) > KNOWN_WORDS:
            self.forget()
        words = [WORDS.findall(text) for text in texts]
        self.learn(set().union(*words))
        place = np.fromiter((self.places[w] for ws in words for w in ws), np.int64)
        self.uses += np.bincount(place, minlength=len(self.uses))
        sizes = np.diff(self.bounds)[place]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.bounds[place] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.cumsum([0, *map(len, words)])]


@lru_cache(maxsize=2)
def load_table(path: str) -> MergeTable:
    return MergeTable(path)


def _binary(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())


def _encoder(path: str) -> Callable[[pa.Array], list[pa.Array]]:
    def compute(column: pa.Array) -> list[pa.Array]:
        table, coded, waiting, size = load_table(path), [], [], 0
        for i, text in enumerate(column, 1):
            waiting.append(text.as_py() or "")
            size += len(waiting[-1])
            if size >= SLICE_BYTES or i == len(column):
                ids, bounds = table.encode(waiting)
                data, cuts = ids.astype("<u4").tobytes(), (4 * bounds).tolist()
                coded += [data[a:b] for a, b in zip(cuts, cuts[1:])]
                waiting, size = [], 0
        return [_binary(coded)]

    return compute


def _decoder(path: str) -> Callable[[pa.Array], list[pa.Array]]:
    def compute(column: pa.Array) -> list[pa.Array]:
        piece = load_table(path).pieces.__getitem__
        return [_binary([b"".join(map(piece, np.frombuffer(ids.as_py() or b"", "<u4").tolist())) for ids in column])]

    return compute


def encode_texts(documents: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``documents`` with the binary column ``token_ids`` in place of the text.

    ``vocabulary`` is the path of a rank file; by default that of the folder
    in TOKENIZER_DIR.  A column named ``token_ids`` is replaced."""
    return with_text_columns(documents, [text], "token_ids binary", _encoder(vocabulary_path(vocabulary)),
                             drop=[text], piece_bytes=PIECE_BYTES)


def decode_tokens(encoded: DataFrame, token_ids: str = "token_ids", vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with the binary column ``decoded``, the UTF-8 bytes of its
    tokens.  A column named ``decoded`` is replaced."""
    return with_text_columns(encoded, [token_ids], "decoded binary", _decoder(vocabulary_path(vocabulary)),
                             piece_bytes=PIECE_BYTES)


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document and decodes it again: its number of tokens, and
    digests of ids and decoded bytes to compare encodings by."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return decode_tokens(encode_texts(documents)).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
