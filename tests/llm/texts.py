"""Made-up texts the corpus tests share, odd ones included."""

from __future__ import annotations

import random

PIECES = ["the", "River", " ", "  ", "\n", "\n\n", "\t", "é", "日本", "😀", "\x1c", "\x85", "don't", "12", "!?", ",", "<|endoftext|>", "ß"]

EDGE_CASES = [None, "", " ", "\n\n", "a", "word " * 3000, "x" * 5000, "same text here", "same text here"]


def odd_texts(count: int, seed: int = 5) -> list[str | None]:
    draw = random.Random(seed)
    return EDGE_CASES + ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 40))) for _ in range(count)]


def documents(spark, texts, **extra):
    """A table of documents with ids from 0 and constant extra columns."""
    names = ["doc_id", "text", *extra]
    kinds = ", ".join(["doc_id long", "text string", *[f"{n} string" for n in extra]])
    return spark.createDataFrame([(i, t, *extra.values()) for i, t in enumerate(texts)], kinds).select(names)
