"""Search-index documents and key-value hash entries built from ranked rows.

The encoders are column expressions; the stores are merged with joins, so an
upsert is a distributed full outer join keyed by document id or hash field.
Replaying the same ranked rows leaves the content unchanged (ids and fields
are deterministic), which makes micro-batch replays safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhop.functions import parsing as P
from tallyhop.operators import parse
from tallyhop.operators.ranking import document_id
from tallyhop.settings import HASH_KEY, INDEX_NAME, RECORD_KEY

# The search index that holds single messages.
MESSAGE_INDEX = "api-messages"

INDEX_COLUMNS = [
    "doc_id",
    "index_name",
    "doc_type",
    "doc_time",
    "doc_action",
    "doc_count",
    "doc_version",
    "indexed_at",
]
INDEX_SCHEMA = ("doc_id string, index_name string, doc_type string, doc_time bigint, doc_action string, "
                "doc_count bigint, doc_version bigint, indexed_at timestamp")


def search_documents(ranked: DataFrame, id_part: str = "request_count") -> DataFrame:
    """One document per ranked row: id ``<window_end_ms>:<count>`` and JSON body.

    The body has exactly the members ``time`` (window end, ms), ``id`` (the
    action) and ``count``. The default id omits the action, so tied actions
    of a window share an id (see ``index_key_collisions``);
    ``id_part="action"`` keys documents by window end and action instead.
    """
    body = F.to_json(
        F.struct(
            F.col("window_end_ms").alias("time"),
            F.col("action").alias("id"),
            F.col("request_count").alias("count"),
        )
    )
    return ranked.select("window_end_ms", "action", document_id(part_col=id_part).alias("doc_id"), body.alias("body"))


def message_documents(records: DataFrame) -> DataFrame:
    """One document per well-formed record, under an id that names its place in the topic.

    ``url`` ends before the query and the fragment, where signatures stand.
    """
    good = parse.well_formed(parse.decode_records(records, members={"trace_id": "traceId", "client_ip": "clientIp"}))
    return good.select(
        F.concat_ws(":", *RECORD_KEY).alias("doc_id"), "event_time_ms", "user_id", "action", "exchange_pattern",
        F.regexp_extract("request_url", "^[^?#]*", 0).alias("url"), "trace_id", "client_ip",
        P.integer(F.col("cost_ms_text")).alias("cost_ms"),
    ).distinct()


def bulk_actions(documents: DataFrame, index_name: str = INDEX_NAME) -> DataFrame:
    """Typeless bulk-API lines (action line, then source line) per document.

    Each partition can be sent as one bulk request by a client of the
    caller's choice (``foreachPartition``); whole-document ``index`` actions
    replace a document by id.
    """
    action = F.to_json(F.struct(F.struct(F.lit(index_name).alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    return documents.select("doc_id", F.concat_ws("\n", action, F.col("body")).alias("bulk_lines"))


def index_writes(ranked: DataFrame, index_name: str = INDEX_NAME, id_part: str = "request_count") -> DataFrame:
    """What writing the ranked rows in rank order leaves per document id.

    Among rows sharing an id the last write (largest ``rnk``) wins, and the
    number of writes per id is kept for the document version.
    """
    last = F.max_by(F.struct("window_end_ms", "action", "request_count"), "rnk")
    return (
        ranked.groupBy(document_id(part_col=id_part).alias("doc_id"))
        .agg(last.alias("_last"), F.count(F.lit(1)).alias("_writes"))
        .select(
            "doc_id",
            F.lit(index_name).alias("index_name"),
            F.lit(None).cast("string").alias("doc_type"),
            F.col("_last.window_end_ms").alias("doc_time"),
            F.col("_last.action").alias("doc_action"),
            F.col("_last.request_count").alias("doc_count"),
            "_writes",
        )
    )


def upsert_index(index: DataFrame, writes: DataFrame) -> DataFrame:
    """The index after replacing every written document by id.

    Written documents take the new content, ``doc_version`` grows by the
    number of writes and ``indexed_at`` is the write time (``_written_at`` of
    the writes, if they have it, else now); untouched documents are returned
    unchanged.
    """
    written_at = F.col("_written_at") if "_written_at" in writes.columns else F.current_timestamp()
    cur = index.select(*[F.col(c).alias(f"_cur_{c}") for c in INDEX_COLUMNS])
    joined = cur.join(writes, F.col("_cur_doc_id") == F.col("doc_id"), "full_outer")
    written = F.col("doc_id").isNotNull()

    def pick(name: str, new):
        return F.when(written, new).otherwise(F.col(f"_cur_{name}")).alias(name)

    return joined.select(
        F.coalesce(F.col("doc_id"), F.col("_cur_doc_id")).alias("doc_id"),
        pick("index_name", F.col("index_name")),
        pick("doc_type", F.col("doc_type")),
        pick("doc_time", F.col("doc_time")),
        pick("doc_action", F.col("doc_action")),
        pick("doc_count", F.col("doc_count")),
        pick("doc_version", F.coalesce(F.col("_cur_doc_version"), F.lit(0)) + F.col("_writes")),
        pick("indexed_at", written_at),
    )


def hash_entries(ranked: DataFrame, hash_key: str = HASH_KEY) -> DataFrame:
    """One hash field per ranked row: window end directly followed by the action."""
    return ranked.select(
        F.lit(hash_key).alias("hash_key"),
        F.concat(F.col("window_end_ms").cast("string"), F.col("action")).alias("field"),
        F.col("request_count").cast("string").alias("value"),
    )


def hash_documents(store: DataFrame, hash_key: str = HASH_KEY) -> DataFrame:
    """The entries of one hash as ``doc_time``, ``doc_action`` and ``doc_count``.

    All three are null for entries whose field does not start with the 13
    digits of a window end or whose value is no integer.
    """
    count = P.integer(F.col("value"))
    proper = F.col("field").rlike("^[0-9]{13}") & count.isNotNull()
    return store.where(F.col("hash_key") == hash_key).select(
        "hash_key", "field", "value",
        F.when(proper, F.substring("field", 1, 13).cast("bigint")).alias("doc_time"),
        F.when(proper, F.expr("substring(field, 14)")).alias("doc_action"),
        F.when(proper, count).alias("doc_count"),
    )


def merged_documents(ranked: DataFrame, index: DataFrame, hashed: DataFrame) -> DataFrame:
    """One document per window and action, under an id that names both.

    Windows that ``ranked`` has are taken from there alone (source ``log``).
    The others take every pair of the old index (``index``; the document
    indexed last, then the larger count) and the pairs that only the hash has
    (``hash``). Index documents without time or action are left out.
    """
    pair = ["doc_time", "doc_action"]
    log = ranked.select(
        F.col("window_end_ms").alias("doc_time"), F.col("action").alias("doc_action"),
        F.col("request_count").alias("doc_count"), F.lit("log").alias("source"))
    of_index = index.groupBy(*pair).agg(F.max(F.struct("indexed_at", "doc_count"))["doc_count"].alias("doc_count"))
    of_hash = hashed.groupBy(*pair).agg(F.max("doc_count").alias("doc_count"))
    stored = of_index.withColumn("source", F.lit("index")).unionByName(
        of_hash.join(of_index, pair, "left_anti").withColumn("source", F.lit("hash")))
    others = stored.where("doc_time is not null and doc_action is not null").join(
        log.select("doc_time").distinct(), "doc_time", "left_anti")
    return log.unionByName(others).select(
        F.concat_ws(":", F.col("doc_time").cast("string"), "doc_action").alias("doc_id"), *pair, "doc_count", "source")


def upsert_hash(store: DataFrame, entries: DataFrame) -> DataFrame:
    """The hash store after setting every entry's field (a set replaces the value)."""
    cur = store.select("hash_key", "field", F.col("value").alias("_cur_value"))
    new = entries.select("hash_key", "field", F.col("value").alias("_new_value"))
    return cur.join(new, ["hash_key", "field"], "full_outer").select(
        "hash_key", "field", F.coalesce(F.col("_new_value"), F.col("_cur_value")).alias("value")
    )
