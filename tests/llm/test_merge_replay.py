"""Tokens by merge replay against an independent tokenizer of the same vocabulary."""

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from keelson.llm import merge_replay
from keelson.llm.merge_replay import decode_tokens, encode_texts
from keelson.llm.text_columns import with_text_columns
from keelson.llm.tokenizer import vocabulary_path
from tests.llm.corpora import ODD, frame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def encoding():
    with open(vocabulary_path(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts(rnd: random.Random) -> list[str]:
    letters = "aaaabcdeEé'ñß漢😀 \n\t\x1c\x85 　.,!=-_0123٣"
    texts = ["".join(rnd.choice(letters) for _ in range(rnd.randrange(300))) for _ in range(300)]
    return texts + ["<|endoftext|> we'll  don't\r\n", "a" * 70_000, " " * 5000, "ab" * 9000, "é‍"]


def test_ids_and_round_trip(spark, encoding, monkeypatch):
    monkeypatch.setattr(merge_replay, "KNOWN_WORDS", 500)
    texts = [*ODD, *odd_texts(random.Random(6))]
    rows = {r.doc_id: r for r in decode_tokens(encode_texts(frame(spark, texts))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == encoding.encode_ordinary(text or ""), text
        assert bytes(rows[i].decoded) == (text or "").encode() and rows[i].keep == "own"
    assert encode_texts(frame(spark, texts).limit(0)).count() == 0


def test_words_are_forgotten_beyond_the_bound(encoding, monkeypatch):
    monkeypatch.setattr(merge_replay, "KNOWN_WORDS", 20)
    table = merge_replay.MergeTable(vocabulary_path())
    for text in odd_texts(random.Random(7))[:100]:
        ids, bounds = table.encode([text, text[::-1]])
        assert ids[:bounds[1]].tolist() == encoding.encode_ordinary(text)
        assert ids[bounds[1]:].tolist() == encoding.encode_ordinary(text[::-1])


def test_frequent_words_outlive_rare_ones(monkeypatch):
    monkeypatch.setattr(merge_replay, "KNOWN_WORDS", 100)
    table = merge_replay.MergeTable(vocabulary_path())
    for i in range(50):
        table.encode([" often again often again" + "".join(f" x{i}y{j}" for j in range(30))])
        assert len(table.places) < 200 and {" often", " again"} <= set(table.places)
    table.forget()
    assert {" often", " again"} <= set(table.places) and " x0y0" not in table.places


def test_large_batches_are_handled_in_pieces(spark):
    texts = frame(spark, ["word " * 200] * 1000).coalesce(1)
    sizes = with_text_columns(texts, ["text"], "n int", lambda c: [pa.array([len(c)] * len(c), pa.int32())],
                              piece_bytes=100_000).collect()
    assert len(sizes) == 1000 and max(r.n for r in sizes) <= 100


def test_merges_follow_rank_where_a_later_token_opens_an_earlier_merge(tmp_path):
    # An invented vocabulary: merging "bc" makes "abc" possible, whose rank is lower.
    pieces = [*(bytes([b]) for b in range(256)), b"abc", b"bc", b"bcd", b"abca", b"cc"]
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(pieces)))
    own = tiktoken.Encoding("tiny", pat_str=PATTERN, mergeable_ranks={p: i for i, p in enumerate(pieces)},
                            special_tokens={})
    table = merge_replay.MergeTable(str(path))
    rnd = random.Random(1)
    for _ in range(300):
        word = "".join(rnd.choice("abcd") for _ in range(rnd.randrange(1, 30)))
        assert table.encode([word])[0].tolist() == own.encode_ordinary(word), word


def test_report_of_the_documents_table(spark, sf_dir, encoding):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = merge_replay.round_trip_digests(spark, sf_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = encoding.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
