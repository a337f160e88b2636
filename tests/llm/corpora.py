"""Small made-up corpora and plain-Python counterparts of the operators."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, text_length int, keep string, hits string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " ", "\n", "\n\n", "x", "Zoë ÉTÉ", "a b c", "Same line\nÉté\n", "x" * 3000, "漢字 " * 400]


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def sentence(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choice(["ka", "lo", "mé", "ri", "tu", "Sa"]) for _ in range(3)) for _ in range(n))


def frame(spark, texts: list[str | None], first_id: int = 0):
    """Documents with extra columns whose names results use as well."""
    rows = [(first_id + i, t, len(t or ""), "own", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)
