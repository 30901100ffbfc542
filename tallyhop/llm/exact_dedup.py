"""Exact document de-duplication by content-defined chunk recipes.

Every text is cut into content-defined chunks. A chunk gets a 64-bit
identifier, verified against its SHA-256: should two different chunks share an
identifier, each gets one of its own. A document is then the ordered list of
its chunks' identifiers (its recipe), and documents are equal when their
recipes are. Only identifiers are shuffled, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhop.llm.hashing import chunk_ends
from tallyhop.settings import materialized

CHUNK_BITS = 11
CHUNK_LEAST, CHUNK_MOST = 512, 16_384

_CHUNKED = "text_sha256 string, ids array<long>, digests array<long>"


def _cut(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for text in batch:
            data = text.encode("utf-8", "surrogatepass").lower()
            ids, digests, start = [], [], 0
            for end in chunk_ends(data, CHUNK_BITS, CHUNK_LEAST, CHUNK_MOST):
                digest = hashlib.sha256(data[start:end]).digest()
                ids.append(int.from_bytes(digest[:8], "big", signed=True))
                digests.append(int.from_bytes(digest[8:16], "big", signed=True))
                start = end
            rows.append((hashlib.sha256(data).hexdigest(), ids, digests))
        yield pd.DataFrame(rows, columns=["text_sha256", "ids", "digests"])


def recipes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_sha256 and its recipe of chunk identifiers."""
    cut = F.pandas_udf(_cut, _CHUNKED)
    chunked = materialized(docs.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id",
        cut(F.coalesce("text", F.lit(""))).alias("cut"),
    ).select("row_id", "doc_id", "cut.*"))
    chunks = chunked.select(
        "row_id", "doc_id", "text_sha256",
        F.posexplode(F.arrays_zip("ids", "digests")).alias("position", "chunk"),
    ).select("row_id", "doc_id", "text_sha256", "position",
             F.col("chunk.ids").alias("id"), F.col("chunk.digests").alias("digest"))
    ambiguous = (
        chunks.groupBy("id").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
        .where("low <> high").select("id", F.lit(True).alias("ambiguous"))
    )
    verified = F.when(F.col("ambiguous"), F.xxhash64("id", "digest")).otherwise(F.col("id"))
    return (
        chunks.join(ambiguous, "id", "left")
        .groupBy("row_id", "doc_id", "text_sha256")
        .agg(F.sort_array(F.collect_list(F.struct("position", verified.alias("id"))))["id"].alias("recipe"))
        .drop("row_id")
    )


def deduplicate(docs: DataFrame) -> DataFrame:
    """Mark the one document that stays of every group of equal texts.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty, and all empty texts are one group. The largest doc_id stays.
    Of rows that repeat a doc_id, each is returned and counted. Other columns
    of ``docs`` are ignored; an empty table gives an empty result. Returns
    doc_id, keep_id, group_size, kept, text_sha256.
    """
    listed = materialized(recipes(docs))
    groups = listed.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return listed.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return deduplicate(spark.read.parquet(f"{data_dir}/documents.parquet"))
