"""Hard negatives against ranking all pairs with Python's own integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tallyhop.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows: list[tuple]) -> set[tuple]:
    whole = {i: ([math.floor(256 * x) for x in vector], label) for i, vector, label in rows}
    found = set()
    for anchor, (own, label) in whole.items():
        if anchor % 100:
            continue
        scores = {i: sum(a * b for a, b in zip(own, v)) for i, (v, _) in whole.items() if i != anchor}
        in_order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in in_order if whole[i][1] == label][:5]:
            top = scores[positive]
            near = [i for i in in_order if whole[i][1] != label and 80 * top <= 100 * scores[i] <= 100 * top][:5]
            found |= {(anchor, positive, rank, i, top, scores[i]) for rank, i in enumerate(near, 1)}
    return found


def table(n: int, dims: int, seed: int = 4) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dims))
    rows = []
    for i in range(n):
        vector = (centres[rng.integers(6)] + 0.4 * rng.normal(size=dims)) / math.sqrt(dims)
        rows.append((i, np.float32(vector).tolist(), int(rng.integers(3))))
    rows += [(n + k, rows[5][1], k % 3) for k in range(20)]  # many ties
    return rows


@pytest.mark.parametrize("blocks", [8192, 64])
def test_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(hn, "BLOCK_ROWS", blocks)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", blocks // 32)
    rows = table(900, 24)
    expected = brute_force(rows)
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(expected) > 100
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


@pytest.mark.parametrize(("dims", "largest"), [(1, 10**7), (64, 256), (700, 10**6), (9000, 300)])
def test_products_are_exact(dims, largest):
    rng = np.random.default_rng(dims)
    left, right = (rng.integers(-largest, largest + 1, size=(n, dims)) for n in (5, 7))
    left[0], right[0], right[1] = largest, largest, -largest
    assert (hn.exact_products(left.astype(float), right.astype(float)) == left @ right.T).all()


def test_odd_rows_take_no_part(spark):
    rows = [(i, [0.5, i / 100, 0.25], i % 2) for i in range(40)]
    odd = [(None, [1.0, 1.0, 1.0], 1), (101, None, 1), (102, [1.0, None, 1.0], 1), (103, [float("nan"), 1.0, 1.0], 1),
           (104, [float("inf"), 1.0, 1.0], 0), (105, [1.0, 1.0, 1.0], None), (106, [3e38, 0.0, 0.0], 1)]
    docs = spark.createDataFrame(rows + odd + rows[:20], SCHEMA).selectExpr("*", "1 AS anchor_block", "2 AS rank")
    got = {tuple(r) for r in hn.hard_negatives(docs).collect()}
    assert got == brute_force(rows)


def test_few_short_and_empty_vectors(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame([(0, [1.0], 1)], SCHEMA)).count() == 0
    rows = [(0, [1.0, 1.0], 1), (1, [1.0], 1), (2, [0.9], 0), (3, [], 0)]
    got = [tuple(r) for r in hn.hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [(0, 1, 1, 2, 65536, 256 * 230)]
