"""Draw the documents that look most like a target corpus.

Every run of one to three words falls into a hashed bucket. A bucket's gain is
the logarithm of how much more frequent it is in the target than in the
documents, and a document's weight is the sum of the gains of its runs. With a
random number from its id added to its weight (Gumbel noise), the highest scores
are a sample without replacement in proportion to the weights' exponentials.

The sample's last score is found by quickselect: a few random keys part the
rows that are left, exact counts tell which part holds the k-th key, and only
that part is searched on. So only the drawn rows are ever sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhop.settings import materialized

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 5
SEED = 42
PIVOTS = 16

_AT_ONCE = 1 << 16
_MAX_ID = (1 << 63) - 1
# ASCII letters in lower case and digits stay, and so do all bytes beyond ASCII; the rest parts words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def feature_buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of all runs of one to three words, a part of the text at a time; first the number of words."""
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    yield np.array(len(words))
    for start in range(0, len(words), _AT_ONCE):
        part = words[start : start + _AT_ONCE + 2]
        following = [b" " + word for word in part[1:]]
        # A checksum goes on from that of the run without its last word.
        single = list(map(crc32, part[:_AT_ONCE]))
        double = list(map(crc32, following, single))
        triple = list(map(crc32, following[1:], double))
        yield np.array(single + double + triple, dtype=np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket.

    Each task sums its own texts, so at most a row per bucket leaves it.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                _, *parts = feature_buckets(text)
                for part in parts:
                    total += np.bincount(part, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": seen, "n": total[seen]})

    rows = texts.where("text is not null").select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket: 1000 times the log ratio of its smoothed shares of the target and of the documents, rounded down."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_documents / ((s + 1.0) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def _weighed(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                n_words, *parts = feature_buckets(text)
                rows.append((int(n_words), sum(map(len, parts)), int(sum(shared.value[part].sum() for part in parts))))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return docs.select("doc_id", weigh(F.coalesce("text", F.lit(""))).alias("measures")).select("doc_id", "measures.*")


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _beyond(key: tuple[int, int], or_equal: bool = False) -> Column:
    """True for rows that come after ``key`` in the order of the draw: a lower score, or the same and a larger id."""
    score, doc_id = key
    later = F.col("id") >= doc_id if or_equal else F.col("id") > doc_id
    return (F.col("score") < score) | ((F.col("score") == score) & later)


def kth_key(rows: DataFrame, k: int) -> tuple[int, int]:
    """The score and id of the k-th row (from 1) by falling score, then rising id; ``rows`` must have that many."""
    left, turn = rows, 0
    while True:
        # Of each hashed share of the rows left, one at random.
        drawn = left.groupBy(F.pmod(F.xxhash64("score", "id", F.lit(turn)), F.lit(PIVOTS)).alias("share")).agg(
            F.min_by(F.struct("score", "id"), F.xxhash64("id", "score", F.lit(turn))).alias("key")).collect()
        pivots = sorted({(row["key"]["score"], row["key"]["id"]) for row in drawn}, key=lambda key: (-key[0], key[1]))
        # Two steps past each pivot, one on it: even parts lie between pivots, odd ones are equal to one.
        part = sum((_beyond(key).cast("int") + _beyond(key, or_equal=True).cast("int") for key in pivots), F.lit(0))
        counts = {row["part"]: row["count"] for row in left.groupBy(part.alias("part")).count().collect()}
        for at in range(2 * len(pivots) + 1):
            if k <= counts.get(at, 0):
                break
            k -= counts.get(at, 0)
        if at % 2:
            return pivots[at // 2]
        if at > 0:
            left = left.where(_beyond(pivots[at // 2 - 1]))
        if at < 2 * len(pivots):
            left = left.where(~_beyond(pivots[at // 2], or_equal=True))
        turn += 1


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``rank`` from 1 by falling score, then rising id.

    Rows are parted into ranges and numbered there; the ranges' sizes then tell
    where each begins.
    """
    order = [F.col("score").desc(), F.col("id")]
    numbered = materialized(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()))
    # The upper bits of the number are those of the range.
    numbered = numbered.withColumn("range", F.shiftright("at", 33))
    earlier = Window.partitionBy(F.lit(0)).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begins = numbered.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.join(F.broadcast(begins), "range").withColumn("rank", F.col("before") + place + 1).drop("at", "range", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Score every document and draw ``percent`` of those with at least ``min_words`` words.

    A-Z is lower-cased; words are runs of ASCII letters and digits and of all
    characters beyond ASCII. Returns doc_id, n_features, weight, score, rank
    (from 1 in the order of the draw, null if not drawn) and n_words of every
    row. A null or empty text has no features and weight 0. Rows without doc_id
    come after those of the same score; of rows that repeat a doc_id and score,
    as many are drawn as fit. Other columns are ignored.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    scored = materialized(_weighed(docs, gain).withColumn("score", F.col("weight") + _noise(seed)).withColumn(
        "id", F.coalesce("doc_id", F.lit(_MAX_ID))))
    eligible = F.col("n_words") >= min_words
    n_drawn = percent * scored.where(eligible).count() // 100
    columns = ["doc_id", "n_features", "weight", "score", "rank", "n_words"]
    unranked = F.lit(None).cast("long").alias("rank")
    if not n_drawn:
        return scored.withColumn("rank", unranked).select(*columns)
    is_drawn = eligible & ~_beyond(kth_key(scored.where(eligible).select("score", "id"), n_drawn))
    drawn = ranked(scored.where(is_drawn)).withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    return drawn.select(*columns).union(scored.where(~is_drawn).withColumn("rank", unranked).select(*columns))


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with a twentieth of them drawn by likeness to the benchmark texts."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target)
