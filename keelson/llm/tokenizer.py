"""Byte-pair tokenizer read from a public rank file, one per Python worker."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
# The split pattern of the vocabulary, with possessive quantifiers for speed.
PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
           r"|\s++$|\s+(?!\S)|\s")


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default rank file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class Tokenizer:
    """Token ids of whole texts, and the bytes that each id stands for."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {END_OF_TEXT: len(ranks)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.sizes = np.zeros(len(ranks) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
        self.sizes[len(ranks)] = len(END_OF_TEXT)

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer(path)
