"""Result stores written from micro-batches: console, search index, hash.

For the index and the hash, each micro-batch appends its writes as a Parquet
folder of its own, and reading a store merges them once. Real clients (a search
cluster's bulk API, a key-value server) plug in through ``PartitionWriter`` and
``HashClient``. One is made per partition, on the executor that holds it.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhop.sinks import documents
from tallyhop.sinks.requests import RequestLimits, requests
from tallyhop.sources import topics


def format_row(prefix: str, row: Row) -> str:
    """One console line: the task prefix, then ``name=value`` pairs in column order."""
    return f"{prefix}> " + ", ".join(f"{k}={v}" for k, v in row.asDict().items())


def print_rows(df: DataFrame, order: list[str], label: str, by: list[str] | None = None) -> None:
    """Print every row to the standard output of the executor that holds it.

    Each task sorts its own rows by ``order`` and prints them prefixed with
    the label and its partition number, as a parallel console sink does: no
    row passes through the driver and nothing is sorted globally, so the
    cost stays with the tasks at any volume. With ``by``, rows are first
    hash-partitioned on those columns so that each group (for example one
    window's ranking) prints together and in order.
    """
    if by:
        df = df.repartition(*[F.col(c) for c in by])

    def show(rows):
        prefix = f"{label} [{TaskContext.get().partitionId()}]"
        for row in rows:
            print(format_row(prefix, row))
        sys.stdout.flush()

    df.sortWithinPartitions(*order).foreachPartition(show)


class PartitionWriter(Protocol):
    """A client that takes the rows of one request per call."""

    def __call__(self, rows: Iterable[Row]) -> None: ...


class HashClient(Protocol):
    """A client of a key-value server; the usual Redis clients for Python have this method."""

    def hset(self, name: str, *, mapping: dict[str, str]) -> object: ...


# Limits of a bulk request to the search index.
BULK_LIMITS = RequestLimits(rows=1000, size_bytes=50_000_000, wait_s=3.0)
HASH_LIMITS = RequestLimits(rows=1000, size_bytes=1_000_000, wait_s=3.0)


def write_partitions(
    df: DataFrame, writer_factory: Callable[[], PartitionWriter], limits: RequestLimits = RequestLimits()
) -> None:
    """Send each partition through a client made on the executor, in requests within ``limits``."""

    def send(rows):
        client = writer_factory()
        for request in requests(rows, limits):
            client(request)

    df.foreachPartition(send)


def set_hash_fields(entries: DataFrame, client_factory: Callable[[], HashClient], limits: RequestLimits = HASH_LIMITS) -> None:
    """Set the field of every entry (hash_key, field, value) in its hash on a key-value server.

    Setting a field replaces its value, so entries that are written again change nothing.
    """

    def send(rows):
        client = client_factory()
        for request in requests(rows, limits):
            fields: dict[str, dict[str, str]] = {}
            for row in request:
                fields.setdefault(row["hash_key"], {})[row["field"]] = row["value"]
            for name, mapping in fields.items():
                client.hset(name, mapping=mapping)

    entries.foreachPartition(send)


class BatchWrites:
    """What a streaming job writes to a store, kept until the store is read.

    Each micro-batch appends its own rows as one folder named by its id, so
    its cost does not depend on the store's size and a replay changes nothing.
    Reading merges all writes into the store's earlier content once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.earlier: DataFrame | None = None

    def seed(self, snapshot: DataFrame) -> None:
        """Take ``snapshot`` as the content before the first write."""
        self.earlier = snapshot

    def _append(self, batch_id: int, writes: DataFrame) -> None:
        writes.write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}"))

    def _writes(self, schema: str) -> DataFrame:
        return topics.read_or_empty(self.spark, self.path, f"{schema}, batch_id bigint")


class IndexStore(BatchWrites):
    """Search index stand-in: whole documents replaced by id."""

    WRITES = ("doc_id string, index_name string, doc_type string, doc_time bigint, doc_action string, "
              "doc_count bigint, _writes bigint, _written_at timestamp")

    def upsert(self, batch_id: int, ranked: DataFrame, id_part: str = "request_count") -> None:
        writes = documents.index_writes(ranked, id_part=id_part)
        self._append(batch_id, writes.withColumn("_written_at", F.current_timestamp()))

    def read(self) -> DataFrame:
        writes = self._writes(self.WRITES)
        content = [c for c in writes.columns if c not in ("doc_id", "_writes", "batch_id")]
        last = writes.groupBy("doc_id").agg(
            F.max_by(F.struct(*content), "batch_id").alias("last"), F.sum("_writes").alias("_writes")
        ).select("doc_id", "last.*", "_writes")
        return documents.upsert_index(
            self.earlier if self.earlier is not None else self.spark.createDataFrame([], documents.INDEX_SCHEMA), last)


class HashStore(BatchWrites):
    """Key-value hash stand-in: setting a field replaces its value."""

    ENTRIES = "hash_key string, field string, value string"

    def upsert(self, batch_id: int, ranked: DataFrame) -> None:
        self._append(batch_id, documents.hash_entries(ranked))

    def read(self) -> DataFrame:
        last = self._writes(self.ENTRIES).groupBy("hash_key", "field").agg(F.max_by("value", "batch_id").alias("value"))
        return documents.upsert_hash(
            self.earlier if self.earlier is not None else self.spark.createDataFrame([], self.ENTRIES), last)
