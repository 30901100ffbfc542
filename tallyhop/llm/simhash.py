"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles, so texts that differ little have fingerprints that differ in few
bits. Fingerprints are linked if at most two bits differ.

Cut into four blocks, two such fingerprints are equal in at least two of them.
They are therefore joined on every pair of blocks, and their distance is
verified. Many near copies of one text crowd a few of these buckets. Fingerprints
of crowded buckets are not compared with each other but meet at a value that is
at most one bit away from both, which exactly those within two bits have.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhop.llm.components import connected_components
from tallyhop.settings import materialized

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DISTANCE = 2
BLOCK_BITS = 16
# Larger buckets are not compared fingerprint by fingerprint.
CROWDED = 64

_AT_ONCE = 1 << 16


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of the runs of ``size`` words, repeats included.

    A-Z is lower-cased and ASCII white space parts words. A shorter text is one
    run; without words the fingerprint is 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    size = min(size, len(words))
    runs = len(words) - size + 1 if words else 0
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, runs, _AT_ONCE):
        part = words[start : start + _AT_ONCE + size - 1]
        hashes = np.array([xxh64_intdigest(b" ".join(run), HASH_SEED) for run in zip(*(part[k:] for k in range(size)))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<i8")[0])


def _differing_bits(a, b):
    return F.bit_count(a.bitwiseXOR(b))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def close_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprints`` within two bits of each other."""
    blocks = [((1 << BLOCK_BITS) - 1) << start for start in range(0, 64, BLOCK_BITS)]
    own = F.col("fingerprint")
    keys = [F.struct(F.lit(which).alias("which"), own.bitwiseAND(F.lit(_signed(one | other))).alias("bits"))
            for which, (one, other) in enumerate(combinations(blocks, len(blocks) - MAX_DISTANCE))]
    placed = fingerprints.select("fingerprint", F.inline(F.array(*keys)))
    bucket = ["which", "bits"]
    sizes = placed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = materialized(placed.join(sizes, bucket))

    joined = (
        shared.where(F.col("size") <= CROWDED).groupBy(*bucket).agg(F.collect_list("fingerprint").alias("members"))
        .select(F.explode("members").alias("a"), "members")
        .select("a", F.explode(F.filter("members", lambda b: (F.col("a") < b) & (_differing_bits(F.col("a"), b) <= MAX_DISTANCE)))
                .alias("b"))
    )
    one_bit_away = [own.bitwiseXOR(F.lit(_signed(1 << bit))) for bit in range(64)]
    # A value has at most 65 fingerprints within one bit, so these groups are small.
    met = (
        shared.where(F.col("size") > CROWDED).select("fingerprint").distinct()
        .select("fingerprint", F.explode(F.array(own, *one_bit_away)).alias("between"))
        .groupBy("between").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
        .select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a < b")
    )
    return joined.union(met)


def fingerprint_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and near-duplicate group.

    Groups are the connected components of fingerprints within two bits of each
    other; ``component_id`` is the group's smallest doc_id. Null and empty texts
    and those without words have fingerprint 0, which is linked like any other.
    Rows without doc_id belong to groups too, whose component_id is null if no
    row in them has one. Every row gives one row, repeated or not; other columns
    are ignored.
    """
    def marks(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda text: fingerprint(text, shingle_words)).astype("int64")

    marked = materialized(docs.select("doc_id", F.pandas_udf(marks, "long")(F.coalesce("text", F.lit(""))).alias("fingerprint")))
    distinct = materialized(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(close_fingerprints(distinct.select("fingerprint")))
    placed = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    named = placed.join(placed.groupBy("component").agg(F.min("first").alias("component_id")), "component").select(
        "fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents."""
    return fingerprint_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
