"""Hard negatives: rows of another label that score almost as high as a positive.

Scores are inner products of integer vectors and must be exact, because
thresholds and ties are decided on them. Matrix products in single precision
are fast but exact only up to 2**24. So both matrices are multiplied modulo a few
small primes, whose products stay below that limit, and the scores follow from
their remainders (Chinese remainder theorem).

Anchors and rows are dealt into blocks, each pair of which is one small product.
A block gives at most a few rows per anchor, from which windows pick the best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhop.settings import materialized

STEPS = 256
ANCHOR_EVERY = 100
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 8192
# Squared lengths from here on would not leave room for a percentage in 64 bits.
MAX_SQUARED_LENGTH = 2.0**55

_EXACT = 1 << 24
_WIDTH = 4096
_ANCHORS_AT_ONCE = 256


def small_primes(width: int) -> Iterator[int]:
    """Primes, largest first, whose centred remainders have exact sums of ``width`` products in single precision."""
    largest = 2 * int((_EXACT // max(width, 1)) ** 0.5)
    for n in range(min(largest, 4096), 2, -1):
        if all(n % d for d in range(2, int(n**0.5) + 1)):
            yield n


def _remainders(matrix: np.ndarray, prime: int) -> np.ndarray:
    rest = np.mod(matrix, prime)
    return np.where(rest > prime // 2, rest - prime, rest).astype(np.float32)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of two matrices of whole numbers, exactly, as 64-bit integers."""
    width = min(left.shape[1], _WIDTH)
    longest = [np.sqrt(np.square(m).sum(axis=1).max(initial=0.0)) for m in (left, right)]
    bound = 2 * int(longest[0] * longest[1] * 1.001 + 1)
    total, modulus = np.zeros((len(left), len(right)), dtype=np.int64), 1
    for prime in small_primes(width):
        a, b = _remainders(left, prime), _remainders(right, prime)
        rest = np.zeros_like(total)
        for start in range(0, left.shape[1], _WIDTH):
            rest += (a[:, start : start + _WIDTH] @ b[:, start : start + _WIDTH].T).astype(np.int64)
        total += (rest - total) % prime * pow(modulus, -1, prime) % prime * modulus
        modulus *= prime
        if modulus > bound:
            break
    return np.where(total > modulus // 2, total - modulus, total)


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Whole numbers from the vectors' components; shorter vectors are filled up with zeros."""
    matrix = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(matrix, vectors, strict=True):
        row[: len(vector)] = vector
    return np.floor(STEPS * matrix)


def _best(scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, the earlier first of equal ones."""
    if len(scores) > most:
        places = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")][:most]


def _scored(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple]:
    """Each anchor with its scores for all rows."""
    left, right = _matrix(anchors["embedding"]), _matrix(rows["embedding"])
    width = max(left.shape[1], right.shape[1])
    left, right = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))
    for start in range(0, len(left), _ANCHORS_AT_ONCE):
        products = exact_products(left[start : start + _ANCHORS_AT_ONCE], right)
        yield from zip(anchors.iloc[start : start + _ANCHORS_AT_ONCE].itertuples(index=False), products, strict=True)


def _block_positives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id")
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    alike = {label: np.flatnonzero(labels == label) for label in anchors["label"].unique()}
    found = []
    for anchor, scores in _scored(anchors, rows):
        others = alike[anchor.label]
        others = others[ids[others] != anchor.vec_id]
        found += [(anchor.vec_id, ids[i], scores[i]) for i in others[_best(scores[others], POSITIVES)]]
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"], dtype="int64")


def _block_negatives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id")
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    unlike = {label: np.flatnonzero(labels != label) for label in anchors["label"].unique()}
    found = []
    for anchor, scores in _scored(anchors, rows):
        others = unlike[anchor.label]
        scores = scores[others]
        for positive in anchor.positives:
            top = positive["positive_score"]
            near = np.flatnonzero((LEAST_PERCENT * top <= 100 * scores) & (scores <= top))
            found += [(anchor.vec_id, positive["positive_id"], ids[others[i]], top, scores[i])
                      for i in near[_best(scores[near], NEGATIVES)]]
    return pd.DataFrame(
        found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"], dtype="int64")


def _against_all(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int,
                 search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``search`` for every pair of a block of anchors and a block of rows."""
    anchor_blocks, row_blocks = -(-n_anchors // BLOCK_ANCHORS) or 1, -(-n_rows // BLOCK_ROWS) or 1

    def dealt(side: DataFrame, own: str, blocks: int, other: str, other_blocks: int) -> DataFrame:
        # Columns under new ids, since both sides come from one table.
        return side.select(
            *(F.col(name).alias(name) for name in side.columns),
            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other),
        ).groupBy("anchor_block", "row_block")

    return dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).cogroup(
        dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)).applyInPandas(search, schema)


def _first(rows: DataFrame, group: list[str], score: str, tie: str, most: int) -> DataFrame:
    """The ``most`` best rows of each group with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels that score nearly as high.

    ``vectors`` has vec_id, embedding and label. Components are multiplied by
    256 and rounded down; a score is the inner product with the anchor. Anchors
    are the rows whose vec_id is divisible by 100, their positives the 5 other
    rows of their label with the highest scores. Negatives score between 80 and
    100 per cent of the positive, so a positive below zero has none. Ties go to
    the smaller vec_id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows without vec_id, label or embedding, with a component that is null or
    not finite, or with components of hundreds of thousands, take no part. Rows
    that repeat a vec_id count as one (the smallest label, then embedding).
    Vectors shorter than others are filled up with zeros. Other columns are
    ignored.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    squared = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null").where(whole).where(
        squared * STEPS**2 < MAX_SQUARED_LENGTH)
    rows = materialized(usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"))
    anchors = rows.where(F.col("vec_id") % ANCHOR_EVERY == 0)
    sizes = anchors.count(), rows.count()
    positives = _first(
        _against_all(anchors, rows, *sizes, _block_positives, "anchor_id long, positive_id long, positive_score long"),
        ["anchor_id"], "positive_score", "positive_id", POSITIVES,
    ).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    negatives = _against_all(
        anchors.join(positives, "vec_id"), rows, *sizes, _block_negatives,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
