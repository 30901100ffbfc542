"""Packing documents into fixed-length training sequences by cutting stock.

Every document becomes token ids with an end mark and is cut into pieces of at
most one sequence. Only the histogram of piece lengths, whose size is fixed,
reaches the driver; there, column generation finds patterns (how many pieces of
which lengths share a sequence) that leave little padding. The pieces of each
length are ranked in parallel, and ranks are dealt to the patterns.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhop.llm.cutting_stock import plan
from tallyhop.llm.tokens import END_OF_TEXT, ranked_encoding, slices
from tallyhop.settings import materialized

SEQUENCE_TOKENS = 2048
END_ID = 1
RANK_FILE = "byte_bpe_50k.tiktoken"
# Piece lengths are planned in steps of 8 tokens: 256 sizes, and under 4 tokens of padding a piece.
LENGTH_STEP = 8
RANKED_TOGETHER = 100_000


def pieces(docs: DataFrame, rank_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document: doc_id, doc_tokens, start, length, ids_crc32."""

    def cut(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = ranked_encoding(rank_path)
        for batch in texts:
            rows = []
            for text in batch:
                ids = [encoding.encode_to_numpy(part, allowed_special={END_OF_TEXT}) for part in slices(text)]
                ids = np.concatenate([*ids, [END_ID]]).astype("<u4")
                starts = range(0, len(ids), sequence_tokens)
                rows.append((len(ids), [zlib.crc32(ids[s : s + sequence_tokens].tobytes()) for s in starts]))
            yield pd.DataFrame(rows, columns=["doc_tokens", "checksums"])

    encoded = docs.select("doc_id", F.pandas_udf(cut, "doc_tokens long, checksums array<long>")(
        F.coalesce("text", F.lit(""))).alias("cut")).select("doc_id", "cut.*")
    start = F.col("piece") * F.lit(sequence_tokens).cast("long")
    return encoded.select("doc_id", "doc_tokens", F.posexplode("checksums").alias("piece", "ids_crc32")).select(
        "doc_id", start.alias("start"), F.least(F.lit(sequence_tokens), F.col("doc_tokens") - start).alias("length"),
        "ids_crc32", "doc_tokens",
    )


def _seats(patterns: list[tuple[np.ndarray, int]]) -> list[tuple[int, int, int, int, int]]:
    """(size, first rank, last rank, pieces per sequence, first sequence) of each size in each pattern."""
    seats, next_rank, sequence = [], np.zeros(len(patterns[0][0]), dtype=int), 0
    for pattern, times in patterns:
        for at in np.flatnonzero(pattern):
            count = int(pattern[at]) * times
            seats.append((int(at) + 1, int(next_rank[at]), int(next_rank[at]) + count - 1, int(pattern[at]), sequence))
            next_rank[at] += count
        sequence += times
    return seats


def pack(docs: DataFrame, rank_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Returns doc_id, start (the document's ids before the piece), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers),
    doc_tokens, sequence_id and offset (in the sequence, without gaps). A null
    text counts as empty and is its end mark alone; repeated rows are packed
    each; other columns are ignored.
    """
    spark = docs.sparkSession
    cut = materialized(pieces(docs, rank_path, sequence_tokens)).withColumn(
        "size", F.ceil(F.col("length") / LENGTH_STEP).cast("int"))
    counted = cut.groupBy("size").count().collect()
    demand = np.zeros(-(-sequence_tokens // LENGTH_STEP), dtype=int)
    for row in counted:
        demand[row["size"] - 1] = row["count"]
    seats = spark.createDataFrame(
        _seats(plan(demand)) if counted else [],
        "size int, first_rank long, last_rank long, together long, first_sequence long",
    )

    # Ranks within a size: in shards of bounded size, each starting where the one before ends.
    shards = spark.createDataFrame(
        [(r["size"], 1 + r["count"] // RANKED_TOGETHER) for r in counted], "size int, shards long")
    sharded = cut.join(F.broadcast(shards), "size").withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "start"), F.col("shards")))
    before = sharded.groupBy("size", "shard").count().select(
        "size", "shard",
        (F.sum("count").over(Window.partitionBy("size").orderBy("shard")) - F.col("count")).alias("before"))
    in_shard = Window.partitionBy("size", "shard").orderBy("doc_id", "start", "length", "ids_crc32")
    ranked = sharded.withColumn("rank", F.row_number().over(in_shard) - 1).join(before, ["size", "shard"]).withColumn(
        "rank", F.col("rank") + F.col("before"))

    placed = ranked.join(F.broadcast(seats), "size").where("rank between first_rank and last_rank").withColumn(
        "sequence_id", F.col("first_sequence") + F.floor((F.col("rank") - F.col("first_rank")) / F.col("together")))
    in_sequence = Window.partitionBy("sequence_id").orderBy("size", "rank").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        (F.sum("length").over(in_sequence) - F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_stage(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)


def pack_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` packed with the rank file in the folder that TOKENIZER_DIR names."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
