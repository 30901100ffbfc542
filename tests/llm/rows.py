"""Made-up documents for the operators' tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(1, 9))) for _ in range(n)]


def documents(spark, texts, first_id: int = 0):
    """A table like ``documents`` with one row per text, ids in order."""
    rows = [(first_id + i, t, None, "made-up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
