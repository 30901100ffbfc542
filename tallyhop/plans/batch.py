"""Batch jobs over a data folder of landed topic tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; nothing is collected. Those that read an
intermediate twice write it to the checkpoint folder when called, the others are
lazy. Counts run
over the distinct, well-formed request rows (responses and malformed records
are excluded; a record landed twice counts once).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhop.functions import parsing as P
from tallyhop.operators import flow, parse, payloads, quality, ranking, windows
from tallyhop.operators.forecast import closed_windows, forecast_counts, window_anomalies
from tallyhop.operators.lateness import (
    arrival_watermarks,
    late_aware_counts,
    late_rows,
    late_rows_by_partition,
    live_and_final_counts,
    watermark_by_minute,
)
from tallyhop.settings import DEFAULTS, RECORD_KEY, JobSettings, materialized, new_run_dir
from tallyhop.sinks import documents, publish, repair, stores
from tallyhop.sinks.archive import RequestArchive
from tallyhop.sinks.dead_letters import DeadLetters
from tallyhop.sources import topics as T

HOURLY = JobSettings(window_size_ms=3_600_000, window_slide_ms=3_600_000, top_n=10)


def _requests(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return parse.request_rows(T.read_records(spark, data_dir), columns)


def _counts(spark: SparkSession, data_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    return windows.sliding_window_count(_requests(spark, data_dir, ["action", "event_time"]), settings)


def _ranked(spark: SparkSession, data_dir: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    return ranking.top_n(_counts(spark, data_dir, settings), settings.top_n)


# -- decoding -----------------------------------------------------------------


def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload members as raw text, for records with a resolvable envelope."""
    return parse.unwrap_envelope(T.read_records(spark, data_dir))


def unwrap_double_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL topic's payload members, unwrapped through two envelopes."""
    return parse.unwrap_envelope(T.read_records(spark, data_dir, T.REQUEST_LOG_WRAPPED), envelope_depth=2)


def url_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request URL text and the action it reduces to."""
    urls = parse.unwrap_envelope(T.read_records(spark, data_dir)).where(F.col("request_url").isNotNull())
    return urls.select("request_url").distinct().select("request_url", P.url_action(F.col("request_url")).alias("action"))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct payload time text with its UTC event time and epoch ms."""
    texts = parse.unwrap_envelope(T.read_records(spark, data_dir)).where(F.col("time").isNotNull())
    return (
        texts.select(F.col("time").alias("time_text"))
        .distinct()
        .select("time_text", P.event_time(F.col("time_text")).alias("event_time"))
        .select("time_text", "event_time", F.unix_millis("event_time").alias("event_time_ms"))
    )


def parse_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct payload user id text with its 64-bit value or null."""
    texts = parse.unwrap_envelope(T.read_records(spark, data_dir)).where(F.col("user_id_text").isNotNull())
    return (
        texts.select("user_id_text")
        .distinct()
        .select("user_id_text", P.user_id(F.col("user_id_text")).alias("user_id"))
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every well-formed record, whatever its exchange pattern."""
    return parse.parse_requests(T.read_records(spark, data_dir))


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record that cannot become a typed request, with its reason, written as a table."""
    path = os.path.join(new_run_dir(spark, "quarantine"), "records")
    parse.quarantine(T.read_records(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def sql_job_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the SQL topic that do not decode through two envelopes."""
    return parse.quarantine(T.read_records(spark, data_dir, T.REQUEST_LOG_WRAPPED), envelope_depth=2)


def source_json_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL topic as a table with one declared column, ``jsonContent``.

    One row per distinct record whose value is a JSON object; the member is
    its text (strings unescaped, other JSON values as JSON text).
    """
    table = T.json_topic_table(T.read_records(spark, data_dir, T.REQUEST_LOG_WRAPPED))
    return (
        table.where(F.col("is_object"))
        .select("topic", "kafka_partition", "kafka_offset", F.col("jsonContent").alias("json_content"))
        .distinct()
        .drop("topic")
    )


def filter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows that are requests ('request' ignoring case, untrimmed)."""
    return _requests(spark, data_dir, ["user_id", "action", "exchange_pattern", "event_time_ms"])


# -- counts -------------------------------------------------------------------


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per action over the whole log."""
    return windows.count_by_key(_requests(spark, data_dir, ["action"]))


def udaf_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per action, request rows with a valid action whatever their time or user id.

    The count ignores its time and user id arguments, so rows that fail only
    on those fields are counted too.
    """
    texts = parse.unwrap_envelope(T.read_records(spark, data_dir))
    rows = texts.where(P.is_request(F.col("exchange_pattern"))).select(
        P.url_action(F.col("request_url")).alias("action")
    )
    return rows.where(F.col("action").isNotNull()).groupBy("action").agg(F.count(F.lit(1)).alias("total"))


def sliding_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per action in 30-minute windows sliding every 10 minutes."""
    return _counts(spark, data_dir)


def sql_hop_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sliding count written in SQL, window end as a timestamp."""
    return windows.sql_hop_count(spark, _requests(spark, data_dir, ["action", "event_time"]))


def window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct actions per sliding window."""
    return windows.window_totals(_counts(spark, data_dir))


def exchange_pattern_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, well-formed rows that are requests, responses or other."""
    rows = parse.parse_requests(T.read_records(spark, data_dir), columns=["exchange_pattern", "event_time"])
    return windows.exchange_pattern_mix(rows)


def requests_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct actions per user."""
    return windows.requests_per_user(_requests(spark, data_dir, ["user_id", "action"]))


def action_path_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per action, how many raw URLs and undecoded paths collapse into it."""
    return windows.action_path_variants(_requests(spark, data_dir, ["action", "request_url"]))


def distinct_users_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per window and action."""
    return windows.distinct_users_per_window(_requests(spark, data_dir, ["user_id", "action", "event_time"]))


def approx_distinct_users_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct users per window and action."""
    return windows.approx_distinct_users_per_window(_requests(spark, data_dir, ["user_id", "action", "event_time"]))


# -- rankings -----------------------------------------------------------------


def top_n_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3 busiest actions of every sliding window."""
    return _ranked(spark, data_dir)


def window_ranking_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's top 3 as an ordered array of (action, request_count)."""
    return ranking.ranking_lists(_ranked(spark, data_dir))


def flatten_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's ranked list turned back into rows, position as rank."""
    return ranking.flatten_ranking(ranking.ranking_lists(_ranked(spark, data_dir)))


def top_n_ties_at_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose top-3 cut falls inside a tie."""
    return ranking.ties_at_cut(materialized(_counts(spark, data_dir)))


def index_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked rows whose search document ids collide."""
    return ranking.index_key_collisions(_ranked(spark, data_dir))


def search_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ranked row as the search document the ranking job sends."""
    return documents.search_documents(_ranked(spark, data_dir))


def action_share_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 actions per window with their share of the window's requests."""
    counts = materialized(_counts(spark, data_dir))
    return ranking.share_of_window(ranking.top_n(counts), windows.window_totals(counts))


def action_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how high each action ranked among the top 3 over the log."""
    return ranking.rank_history(_ranked(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each user's requests, parted by more than 30 minutes of silence."""
    return windows.user_sessions(_requests(spark, data_dir, ["user_id", "action", "event_time", "event_time_ms"]))


def action_call_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which action users call next within a session, how often and after how long."""
    decoded = parse.decode_records(T.read_records(spark, data_dir))
    rows = parse.filter_requests(parse.well_formed(decoded)).select(*RECORD_KEY, "user_id", "action", "event_time_ms")
    return flow.call_flow(flow.session_steps(rows.distinct()))


def action_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of the reported cost in ms per action and window, to spot slow APIs."""
    rows = _requests(spark, data_dir, ["action", "event_time", "cost_ms_text"])
    return windows.cost_percentiles(rows.withColumn("cost_ms", P.integer(F.col("cost_ms_text"))))


def api_route_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The API's routes, ids folded out, with their traffic."""
    return windows.route_catalog(parse.routed_requests(T.read_records(spark, data_dir)))


def top_users_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3 users with most requests in each sliding window."""
    counts = windows.sliding_window_count(_requests(spark, data_dir, ["user_id", "event_time"]), key="user_id")
    return ranking.top_n(counts, key="user_id")


def top10_hourly_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 busiest actions of each non-overlapping one-hour window."""
    return _ranked(spark, data_dir, HOURLY)


def top_n_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions entering a window's top 3 that were not in the previous window's."""
    counts = materialized(_counts(spark, data_dir))
    return ranking.top_n_entries(ranking.top_n(counts), counts)


def heavy_hitter_actions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions with at least 5% of a window's requests, with estimated counts.

    Each window keeps a frequent-items sketch of bounded size, which tasks fill
    before the shuffle; its error is under 0.5% of the window's requests.
    """
    placed = windows.with_windows(_requests(spark, data_dir, ["action", "event_time"]))
    return ranking.heavy_hitters(placed)


def approx_window_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of each action's per-window request count."""
    return ranking.count_quantiles(_counts(spark, data_dir))


def action_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of each action's count for the windows after its history."""
    return forecast_counts(materialized(closed_windows(materialized(_counts(spark, data_dir)))))


def window_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose count departs sharply from the action's usual level."""
    return window_anomalies(materialized(closed_windows(materialized(_counts(spark, data_dir)))))


# -- store writes (batch) -----------------------------------------------------


def search_index_bulk_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typeless bulk-request lines that index every ranked row's document."""
    return documents.bulk_actions(documents.search_documents(_ranked(spark, data_dir)))


def ranking_index_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every window and upsert the ranked rows into the index snapshot."""
    index = stores.IndexStore(spark, os.path.join(new_run_dir(spark, "index-backfill"), "index"))
    index.seed(T.read_table(spark, data_dir, T.INDEX_DOCS))
    index.upsert(0, _ranked(spark, data_dir))
    return index.read()


def request_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the requests of both topics as one table partitioned by event date."""
    archive = RequestArchive(spark, new_run_dir(spark, "archive"))
    archive.add(T.read_records(spark, data_dir).unionByName(T.read_records(spark, data_dir, T.REQUEST_LOG_WRAPPED)))
    columns = [*RECORD_KEY, "event_date", "event_time_ms", "user_id", "action", "exchange_pattern", "envelopes"]
    return archive.requests().select(*columns)


def search_index_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new search index whose ids name the action, so that tied actions all stay.

    Writes the new index beside the old one, its bulk lines for a search
    cluster, and the list of hash entries left out for their form.
    """
    run_dir = new_run_dir(spark, "index-migration")
    hashed = documents.hash_documents(T.read_table(spark, data_dir, T.KV_HASH))
    hashed.where("doc_time is null").select("hash_key", "field", "value").write.parquet(os.path.join(run_dir, "left_out"))
    merged = documents.merged_documents(
        materialized(_ranked(spark, data_dir)), T.read_table(spark, data_dir, T.INDEX_DOCS), hashed)
    merged.write.parquet(os.path.join(run_dir, "index"))
    index = spark.read.parquet(os.path.join(run_dir, "index"))
    rows = index.select(F.col("doc_time").alias("window_end_ms"), F.col("doc_action").alias("action"),
                        F.col("doc_count").alias("request_count"))
    lines = documents.bulk_actions(documents.search_documents(rows, id_part="action"))
    lines.write.parquet(os.path.join(run_dir, "bulk"))
    return index


def result_store_repair_job(
    spark: SparkSession,
    data_dir: str,
    hash_client: Callable[[], repair.RepairClient] | None = None,
    index_client: Callable[[], stores.PartitionWriter] | None = None,
) -> DataFrame:
    """The writes that bring the hash and the search index back in line with the log.

    They are sent to the servers whose clients are given.
    """
    writes = materialized(repair.store_repairs(
        materialized(_ranked(spark, data_dir)), T.read_table(spark, data_dir, T.KV_HASH),
        T.read_table(spark, data_dir, T.INDEX_DOCS)))
    if hash_client:
        repair.repair_hash(writes, hash_client)
    if index_client:
        repair.repair_index(writes, index_client)
    return writes


def dead_letter_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined messages with a second envelope or another time format, and publish them again."""
    letters = DeadLetters(spark, new_run_dir(spark, "dead-letters"))
    letters.replay(T.read_records(spark, data_dir), "api-request-log")
    return letters.published()


def request_search_index_job(
    spark: SparkSession, data_dir: str, client: Callable[[], stores.PartitionWriter] | None = None
) -> DataFrame:
    """Every API message as a search document, for support staff; sent in bulk if a client is given."""
    found = documents.message_documents(T.read_records(spark, data_dir))
    if client:
        found = materialized(found)
        body = F.to_json(F.struct(*[c for c in found.columns if c != "doc_id"]))
        lines = documents.bulk_actions(found.select("doc_id", body.alias("body")), documents.MESSAGE_INDEX)
        stores.write_partitions(lines, client, stores.BULK_LIMITS)
    return found


def sink_json_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request rows encoded as enveloped JSON messages with no key, and published.

    Without a broker the topic is a folder of text files, one message a line;
    the messages are returned as read back from it.
    """
    topic = os.path.join(new_run_dir(spark, "published"), "api-request-log")
    messages = publish.encode_messages(_requests(spark, data_dir, ["user_id", "action", "exchange_pattern", "event_time_ms"]))
    publish.publish(messages, "api-request-log", path=topic)
    return spark.read.text(topic).select(F.lit(None).cast("string").alias("msg_key"), "value")


# -- record-level quality -----------------------------------------------------


def landing_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys the landing wrote more than once."""
    return quality.landing_duplicates(T.read_records(spark, data_dir))


def repeated_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies carried by more than one distinct record (producer retries)."""
    return quality.repeated_bodies(T.read_records(spark, data_dir))


def parse_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per arrival hour and reason."""
    decoded = parse.decode_records(T.read_records(spark, data_dir))
    rejected = (
        decoded.where(F.col("reason").isNotNull())
        .select("topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "reason")
        .distinct()
    )
    return quality.parse_error_summary(rejected)


def payload_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of both topics' payloads with their JSON types, to notice when producers change them."""
    once = payloads.payload_members(T.read_records(spark, data_dir))
    twice = payloads.payload_members(T.read_records(spark, data_dir, T.REQUEST_LOG_WRAPPED), envelope_depth=2)
    return payloads.member_profile(once.unionByName(twice))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last committed offset, partition end and unread records per group and partition."""
    offsets = T.read_table(spark, data_dir, T.CONSUMER_OFFSETS)
    return quality.consumer_lag(
        offsets,
        T.read_records(spark, data_dir, T.REQUEST_LOG),
        T.read_records(spark, data_dir, T.REQUEST_LOG_WRAPPED),
    )


# -- lateness -----------------------------------------------------------------


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_watermarks(
        _requests(spark, data_dir, ["action", "event_time", "event_time_ms", "kafka_timestamp"])
    )


def late_aware_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding counts where rows late for a window are dropped from that window."""
    return late_aware_counts(_arrivals(spark, data_dir))


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that arrived too late for at least one of their windows."""
    return late_rows(_arrivals(spark, data_dir))


def watermark_by_arrival_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark progress and late rows per arrival minute."""
    return watermark_by_minute(_arrivals(spark, data_dir))


def late_rows_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rows and worst lateness per topic partition and arrival hour."""
    return late_rows_by_partition(_arrivals(spark, data_dir))


def late_ranking_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked actions that a live ranking, which drops late rows, shows differently from the whole log."""
    return ranking.ranking_corrections(materialized(live_and_final_counts(_arrivals(spark, data_dir))))
