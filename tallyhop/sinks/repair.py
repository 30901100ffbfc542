"""Bring the key-value hash and the search index back in line with the log."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhop.settings import HASH_KEY, INDEX_NAME
from tallyhop.sinks import documents, stores

SET, DELETE = "set", "delete"


def _writes(store: str, wanted: DataFrame, held: DataFrame, windows: DataFrame) -> DataFrame:
    """The writes that turn ``held`` into ``wanted`` within ``windows``.

    ``wanted`` has ``item``, ``content``, ``action`` and ``request_count``;
    ``held`` has ``item``, ``content`` and ``window_end_ms``, its window as text.
    """
    old = held.select("item", F.col("content").alias("_held"), F.col("window_end_ms"), F.lit(True).alias("_is_held"))
    both = wanted.withColumn("_wanted", F.lit(True)).join(old, "item", "full_outer")
    changed = both.where("_wanted and (_is_held is null or not (content <=> _held))").withColumn("operation", F.lit(SET))
    unwanted = both.where("_wanted is null").join(windows, "window_end_ms", "left_semi").withColumn("operation", F.lit(DELETE))
    columns = ["item", "operation", "action", "request_count"]
    return changed.select(*columns).unionByName(unwanted.select(*columns)).select(F.lit(store).alias("store"), *columns)


def store_repairs(ranked: DataFrame, hashes: DataFrame, index: DataFrame) -> DataFrame:
    """The writes still needed for both stores to hold exactly the ranked rows of the windows in ``ranked``.

    Items of other windows, hashes and indexes stay as they are, so repaired
    stores need no write.
    """
    windows = ranked.select(F.col("window_end_ms").cast("string").alias("window_end_ms")).distinct()
    fields = ranked.select(
        F.concat(F.col("window_end_ms").cast("string"), "action").alias("item"),
        F.col("request_count").cast("string").alias("content"), "action", "request_count")
    held_fields = hashes.where(F.col("hash_key") == HASH_KEY).select(
        F.col("field").alias("item"), F.col("value").alias("content"), F.left("field", F.lit(13)).alias("window_end_ms"))
    content = F.struct("doc_time", "doc_action", "doc_count").alias("content")
    docs = documents.index_writes(ranked).select(
        F.col("doc_id").alias("item"), content, F.col("doc_action").alias("action"), F.col("doc_count").alias("request_count"))
    held_docs = index.where(F.col("index_name") == INDEX_NAME).select(
        F.col("doc_id").alias("item"), content, F.col("doc_time").cast("string").alias("window_end_ms"))
    return _writes("hash", fields, held_fields, windows).unionByName(_writes("index", docs, held_docs, windows))


class RepairClient(stores.HashClient, Protocol):
    """A client of a key-value server that can also delete fields."""

    def hdel(self, name: str, *keys: str) -> object: ...


def repair_hash(writes: DataFrame, client_factory: Callable[[], RepairClient]) -> None:
    """Set and delete the hash fields of ``store_repairs`` on a key-value server."""

    def writer():
        client = client_factory()

        def send(request):
            fields = {row["item"]: str(row["request_count"]) for row in request if row["operation"] == SET}
            gone = [row["item"] for row in request if row["operation"] == DELETE]
            if fields:
                client.hset(HASH_KEY, mapping=fields)
            if gone:
                client.hdel(HASH_KEY, *gone)

        return send

    stores.write_partitions(writes.where("store = 'hash'"), writer, stores.HASH_LIMITS)


def index_lines(writes: DataFrame) -> DataFrame:
    """The bulk-request lines (``doc_id``, ``bulk_lines``) of the index writes of ``store_repairs``."""
    of_index = writes.where("store = 'index'").withColumn("doc_id", F.col("item"))
    body = F.to_json(F.struct(
        F.substring_index("item", ":", 1).cast("bigint").alias("time"), F.col("action").alias("id"),
        F.col("request_count").alias("count")))
    named = F.struct(F.lit(INDEX_NAME).alias("_index"), F.col("item").alias("_id"))
    gone = of_index.where(F.col("operation") == DELETE).select(
        "doc_id", F.to_json(F.struct(named.alias("delete"))).alias("bulk_lines"))
    return documents.bulk_actions(of_index.where(F.col("operation") == SET).withColumn("body", body)).unionByName(gone)


def repair_index(writes: DataFrame, client_factory: Callable[[], stores.PartitionWriter]) -> None:
    """Send the index writes of ``store_repairs`` in bulk requests; sending them again changes nothing."""
    stores.write_partitions(index_lines(writes), client_factory, stores.BULK_LIMITS)
