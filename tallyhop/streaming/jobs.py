"""The streaming jobs: ranking, SQL hop count, topic dump and their variants.

Every job runs on Structured Streaming with checkpoints under the session's
checkpoint folder. The ``(spark, data_dir)`` functions replay a landed topic
table of ``data_dir`` as a stream (``availableNow``: all data present, then
stop) and return the job's output table read back as a batch DataFrame; a
production deployment passes a Kafka stream (``sources.topics.kafka_records``)
and a processing-time trigger instead.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhop.operators import ranking
from tallyhop.operators.windows import SQL_HOP_COUNT, window_end_ms
from tallyhop.settings import DEFAULTS, RECORD_KEY, JobSettings, new_run_dir
from tallyhop.sinks import documents, stores
from tallyhop.sources import topics as T
from tallyhop.streaming import stages
from tallyhop.streaming.late_rows import LateRows

RANKED_SCHEMA = "window_end_ms bigint, action string, request_count bigint, rnk bigint"
COUNTS_SCHEMA = "window_end_ms bigint, action string, request_count bigint"
CHANGELOG_SCHEMA = "end_window timestamp, action string, total bigint, is_add boolean"
DUMP_SCHEMA = "kafka_partition int, kafka_offset bigint, json_content string"
REJECTED_SCHEMA = "kafka_partition int, kafka_offset bigint, value string, reason string"
RAW_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, value string"

# The sliding count over a stream that can hold a record more than once: the
# inner query leaves each record once per window.
STREAM_HOP_COUNT = """
SELECT hop.end AS end_window,
       action,
       count(action) AS total
FROM (SELECT window(event_time, {size}, {slide}) AS hop, topic, kafka_partition, kafka_offset, action
      FROM {requests}
      GROUP BY window(event_time, {size}, {slide}), topic, kafka_partition, kafka_offset, action)
GROUP BY hop, action
"""

REQUESTS_VIEW = "api_requests"
TOPIC_VIEW = "api_request_source"

# How often live jobs that replay a landed table look for new files.
LIVE_INTERVAL = "1 second"


@dataclass
class RankingJob:
    """Parse, count per sliding window, rank each closed window, deliver.

    Each micro-batch of closed-window counts is ranked with the batch top-N
    (a bounded group limit per window): all counts of a window close in the
    same batch, and the count state is already released by the watermark.
    The batch is written to the ranked table (one folder per batch id, so a
    replay overwrites itself), printed, and upserted into the optional
    search index and hash stores. ``index_client`` makes a bulk client on
    each executor; it receives one request's lines per call, within
    ``bulk_limits``. ``hash_client`` makes a key-value client there, which sets
    one field per ranked row. Documents and fields are replaced, so a replayed
    batch is harmless.
    ``document_ids="action"`` keys documents by window end and action, so
    tied actions no longer overwrite each other.

    ``copies`` tells that the source can hold a record more than once, as
    landed tables do. With ``late_span_ms`` the late rows are kept as a table too
    (see ``streaming.late_rows``).
    """

    STARTING_OFFSETS = "latest"

    spark: SparkSession
    run_dir: str
    settings: JobSettings = DEFAULTS
    console: bool = True
    index: stores.IndexStore | None = None
    hash_store: stores.HashStore | None = None
    index_client: Callable[[], stores.PartitionWriter] | None = None
    bulk_limits: stores.RequestLimits = stores.BULK_LIMITS
    hash_client: Callable[[], stores.HashClient] | None = None
    envelope_depth: int = 1
    partitions: int | None = None
    document_ids: str = "request_count"
    copies: bool = True
    late_span_ms: int | None = None
    paths: dict = field(init=False)

    def __post_init__(self) -> None:
        self.paths = {
            name: os.path.join(self.run_dir, name)
            for name in ("decoded", "ingest_checkpoint", "rank_checkpoint", "ranked", "late")
        }
        self._late = self.late_span_ms and LateRows(self.spark, self.paths["late"], self.late_span_ms, self.settings)
        self._ranking = None

    def run(self, records: DataFrame) -> None:
        """Process everything available in ``records`` and stop."""
        p = self.paths
        stages.run_to_end(
            lambda: stages.start_ingest(
                records, p["decoded"], p["ingest_checkpoint"], self.envelope_depth, source_zone=self.settings.source_zone
            ),
            self.spark,
            self.partitions,
        )
        stages.run_to_end(self._start_ranking, self.spark, self.partitions)
        if self._late:
            stages.run_to_end(self._start_late_rows, self.spark, self.partitions)

    def start(self, records: DataFrame, interval: str = stages.CONTINUOUS_INTERVAL) -> list[stages.LiveQuery]:
        """Run until stopped: both stages on a processing-time trigger.

        Returns the running queries (decode, rank and, if asked for, late rows),
        which restart after a failure; each micro-batch commits its offsets and state, so a stopped
        job goes on where it left off when started again on the same run folder.
        """
        p = self.paths
        late = [lambda: self._start_late_rows(interval)] if self._late else []
        return [
            stages.LiveQuery(
                lambda: stages.start_ingest(records, p["decoded"], p["ingest_checkpoint"], self.envelope_depth, interval,
                                            self.settings.source_zone),
                self.spark, self.partitions),
            *(stages.LiveQuery(start, self.spark, self.partitions)
              for start in (lambda: self._start_ranking(interval), *late)),
        ]

    def _start_late_rows(self, interval: str | None = None):
        return self._late.start(stages.decoded_requests(self.spark, self.paths["decoded"]), interval)

    def _start_ranking(self, interval: str | None = None):
        stages.late_entries(self.spark)
        counts = stages.window_counts(
            stages.decoded_requests(self.spark, self.paths["decoded"]), self.settings, self.copies)
        writer = (
            counts.writeStream.outputMode("append")
            .foreachBatch(self._deliver)
            .option("checkpointLocation", self.paths["rank_checkpoint"])
        )
        self._ranking = stages.with_trigger(writer, interval).start()
        return self._ranking

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.select(window_end_ms().alias("window_end_ms"), "action", "request_count")
        ranked = ranking.top_n(counts, self.settings.top_n).persist()
        try:
            ranked.write.mode("overwrite").parquet(os.path.join(self.paths["ranked"], f"batch_id={batch_id}"))
            if self.console:
                stores.print_rows(
                    ranked, ["window_end_ms", "rnk"], f"ranked windows, batch {batch_id}", by=["window_end_ms"]
                )
            if self.index is not None:
                self.index.upsert(batch_id, ranked, self.document_ids)
            if self.hash_store is not None:
                self.hash_store.upsert(batch_id, ranked)
            if self.index_client is not None:
                lines = documents.bulk_actions(documents.search_documents(ranked, self.document_ids))
                stores.write_partitions(lines, self.index_client, self.bulk_limits)
            if self.hash_client is not None:
                stores.set_hash_fields(documents.hash_entries(ranked), self.hash_client)
        finally:
            ranked.unpersist()

    def ranked(self) -> DataFrame:
        return T.read_or_empty(self.spark, self.paths["ranked"], RANKED_SCHEMA)

    emitted = ranked

    @property
    def late_entries_dropped(self) -> int:
        """How often a record came too late for a window, in all runs of this session."""
        return stages.late_entries(self.spark).dropped(self._ranking) if self._ranking else 0

    def late_rows(self) -> DataFrame:
        """The rows late for at least one window; needs ``late_span_ms``."""
        if not self._late:
            raise ValueError("late rows are only kept with late_span_ms")
        return self._late.read()

    def read(self) -> DataFrame:
        """The position of every record taken in."""
        return stages.decoded_records(self.spark, self.paths["decoded"])

    def quarantine(self) -> DataFrame:
        return stages.quarantined(self.spark, self.paths["decoded"])


def api_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 10 minutes of event time, the top 3 actions of the last 30 minutes.

    Reads the ranking topic as a stream, quarantines malformed records,
    prints the ranked rows and upserts one search document per ranked row
    into the index (seeded from the index snapshot).
    """
    run_dir = new_run_dir(spark, "api-ranking")
    index = stores.IndexStore(spark, os.path.join(run_dir, "index"))
    index.seed(T.read_table(spark, data_dir, T.INDEX_DOCS))
    job = RankingJob(spark, run_dir, index=index)
    job.run(T.stream_table(spark, data_dir, T.REQUEST_LOG))
    return job.ranked()


def sink_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole search index after the ranking job has upserted every closed window.

    Starts from the index snapshot; documents no ranked row writes keep
    their content.
    """
    run_dir = new_run_dir(spark, "search-index")
    index = stores.IndexStore(spark, os.path.join(run_dir, "index"))
    index.seed(T.read_table(spark, data_dir, T.INDEX_DOCS))
    job = RankingJob(spark, run_dir, console=False, index=index)
    job.run(T.stream_table(spark, data_dir, T.REQUEST_LOG))
    return index.read()


def stream_late_row_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late rows of the streaming ranking, for spans of six hours of arrivals.

    The ranking itself still counts a late row in those of its windows that are open.
    """
    job = RankingJob(spark, new_run_dir(spark, "late-rows"), console=False, late_span_ms=6 * 3_600_000)
    job.run(T.stream_table(spark, data_dir, T.REQUEST_LOG))
    return job.late_rows()


def stream_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ranking of closed windows, each emitted once."""
    job = RankingJob(spark, new_run_dir(spark, "stream-top-n"), console=False)
    job.run(T.stream_table(spark, data_dir, T.REQUEST_LOG))
    return job.ranked()


def api_ranking_kv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking job writing each ranked row into a key-value hash.

    Returns the whole hash store afterwards, starting from its snapshot.
    """
    run_dir = new_run_dir(spark, "api-ranking-kv")
    store = stores.HashStore(spark, os.path.join(run_dir, "hash"))
    store.seed(T.read_table(spark, data_dir, T.KV_HASH))
    job = RankingJob(spark, run_dir, hash_store=store)
    job.run(T.stream_table(spark, data_dir, T.REQUEST_LOG))
    return store.read()


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-mode sliding counts, each window emitted once when it closes."""
    run_dir = new_run_dir(spark, "stream-window-counts")
    decoded = os.path.join(run_dir, "decoded")
    out = os.path.join(run_dir, "counts")
    records = T.stream_table(spark, data_dir, T.REQUEST_LOG)
    stages.run_to_end(
        lambda: stages.start_ingest(records, decoded, os.path.join(run_dir, "ingest_checkpoint")), spark
    )

    def start():
        counts = stages.window_counts(stages.decoded_requests(spark, decoded))
        return (
            counts.select(window_end_ms().alias("window_end_ms"), "action", "request_count")
            .writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", os.path.join(run_dir, "count_checkpoint"))
            .trigger(availableNow=True)
            .start(out)
        )

    stages.run_to_end(start, spark)
    return T.read_or_empty(spark, out, COUNTS_SCHEMA)


@dataclass
class HopCountSqlJob:
    """Sliding counts in SQL over the doubly wrapped topic, as an add-only changelog.

    ``copies`` tells that the source can hold a record more than once.
    """

    STARTING_OFFSETS = "earliest"

    spark: SparkSession
    run_dir: str
    settings: JobSettings = DEFAULTS
    console: bool = True
    view: str = REQUESTS_VIEW
    partitions: int | None = None
    copies: bool = True

    def __post_init__(self) -> None:
        self.decoded = os.path.join(self.run_dir, "decoded")
        self.out = os.path.join(self.run_dir, "changelog")

    def run(self, records: DataFrame) -> None:
        """Process everything available in ``records`` and stop."""
        stages.run_to_end(lambda: self._start_ingest(records), self.spark, self.partitions)
        stages.run_to_end(self._start, self.spark, self.partitions)

    def start(self, records: DataFrame, interval: str = stages.CONTINUOUS_INTERVAL) -> list[stages.LiveQuery]:
        """Run until stopped; returns the two running queries (decode, count)."""
        return [
            stages.LiveQuery(lambda: self._start_ingest(records, interval), self.spark, self.partitions),
            stages.LiveQuery(lambda: self._start(interval), self.spark, self.partitions),
        ]

    def _start_ingest(self, records: DataFrame, interval: str | None = None):
        return stages.start_ingest(
            records, self.decoded, os.path.join(self.run_dir, "ingest_checkpoint"), envelope_depth=2, interval=interval,
            source_zone=self.settings.source_zone,
        )

    def _start(self, interval: str | None = None):
        requests = stages.watermarked(stages.decoded_requests(self.spark, self.decoded), self.settings)
        requests.createOrReplaceTempView(self.view)
        query = (STREAM_HOP_COUNT if self.copies else SQL_HOP_COUNT).format(
            requests=self.view,
            size=f"'{self.settings.window_size_ms} milliseconds'",
            slide=f"'{self.settings.window_slide_ms} milliseconds'",
        )
        changelog = self.spark.sql(query).select("*", F.lit(True).alias("is_add"))
        writer = (
            changelog.writeStream.outputMode("append")
            .foreachBatch(self._deliver)
            .option("checkpointLocation", os.path.join(self.run_dir, "sql_checkpoint"))
        )
        return stages.with_trigger(writer, interval).start()

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(self.out, f"batch_id={batch_id}"))
        if self.console:
            stores.print_rows(
                self.spark.read.parquet(os.path.join(self.out, f"batch_id={batch_id}")),
                ["end_window", "action"],
                f"changelog, batch {batch_id}",
            )

    def changelog(self) -> DataFrame:
        return T.read_or_empty(self.spark, self.out, CHANGELOG_SCHEMA)

    emitted = changelog

    def read(self) -> DataFrame:
        """The position of every record taken in."""
        return stages.decoded_records(self.spark, self.decoded)

    def quarantine(self) -> DataFrame:
        return stages.quarantined(self.spark, self.decoded)


def api_hop_count_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per action per sliding window over the SQL topic, from its start."""
    job = HopCountSqlJob(spark, new_run_dir(spark, "api-hop-sql"))
    job.run(T.stream_table(spark, data_dir, T.REQUEST_LOG_WRAPPED))
    return job.changelog()


@dataclass
class TopicDumpJob:
    """Print every record of a topic as a one-column table (jsonContent).

    Records whose value is null or not a JSON object go to the quarantine.
    """

    STARTING_OFFSETS = "latest"

    spark: SparkSession
    run_dir: str
    console: bool = True

    def __post_init__(self) -> None:
        self.out = os.path.join(self.run_dir, "rows")
        self.rejected = os.path.join(self.run_dir, "quarantine")

    def run(self, records: DataFrame) -> None:
        """Process everything available in ``records`` and stop."""
        stages.run_to_end(lambda: self._start(records), self.spark)

    def start(self, records: DataFrame, interval: str = stages.CONTINUOUS_INTERVAL) -> list[stages.LiveQuery]:
        """Run until stopped; returns the running query."""
        return [stages.LiveQuery(lambda: self._start(records, interval), self.spark)]

    def _start(self, records: DataFrame, interval: str | None = None):
        T.json_topic_table(records, view=TOPIC_VIEW)
        tagged = self.spark.sql(
            f"SELECT kafka_partition, kafka_offset, value, jsonContent AS json_content, is_object AS _ok FROM {TOPIC_VIEW}"
        )
        writer = tagged.writeStream.foreachBatch(self._deliver).option(
            "checkpointLocation", os.path.join(self.run_dir, "checkpoint"))
        return stages.with_trigger(writer, interval).start()

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows = batch.where(F.col("_ok")).select("kafka_partition", "kafka_offset", "json_content")
            rows.write.mode("overwrite").parquet(os.path.join(self.out, f"batch_id={batch_id}"))
            bad = batch.where(~F.col("_ok")).select(
                "kafka_partition",
                "kafka_offset",
                "value",
                F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("bad_envelope")).alias("reason"),
            )
            bad.write.mode("overwrite").parquet(os.path.join(self.rejected, f"batch_id={batch_id}"))
            if self.console:
                stores.print_rows(rows, ["kafka_partition", "kafka_offset"], f"topic rows, batch {batch_id}")
        finally:
            batch.unpersist()

    def emitted(self) -> DataFrame:
        return T.read_or_empty(self.spark, self.out, DUMP_SCHEMA).dropDuplicates(["kafka_partition", "kafka_offset"])

    def quarantine(self) -> DataFrame:
        return T.read_or_empty(self.spark, self.rejected, REJECTED_SCHEMA).dropDuplicates(["kafka_partition", "kafka_offset"])

    def read(self) -> DataFrame:
        """The position of every record taken in."""
        position = ["kafka_partition", "kafka_offset"]
        return self.emitted().select(*position).union(self.quarantine().select(*position)).distinct()


def topic_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print every record of the SQL topic as a one-column table (jsonContent)."""
    job = TopicDumpJob(spark, new_run_dir(spark, "topic-dump"))
    job.run(T.stream_table(spark, data_dir, T.REQUEST_LOG_WRAPPED))
    return job.emitted()


def live_jobs_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking, SQL count and dump jobs side by side as live services.

    They run until all have taken in their whole topic and are then stopped.
    Returns what each job read, rejected and emitted.
    """
    run_dir = new_run_dir(spark, "live")
    log = T.stream_table(spark, data_dir, T.REQUEST_LOG)
    wrapped = T.stream_table(spark, data_dir, T.REQUEST_LOG_WRAPPED)
    services = {
        "api_ranking_job": (RankingJob(spark, os.path.join(run_dir, "ranking")), log),
        "api_hop_count_sql_job": (HopCountSqlJob(spark, os.path.join(run_dir, "sql")), wrapped),
        "topic_dump_job": (TopicDumpJob(spark, os.path.join(run_dir, "dump")), wrapped),
    }
    running = [query for job, records in services.values() for query in job.start(records, LIVE_INTERVAL)]
    try:
        # A job's decode stage comes before its counting stage, which then sees all decoded rows.
        for query in running:
            query.catch_up()
    finally:
        for query in running:
            query.stop()
    for query in running:
        query.join()
    return summary({name: job for name, (job, _) in services.items()})


def summary(jobs: dict[str, RankingJob | HopCountSqlJob | TopicDumpJob]) -> DataFrame:
    """Per job: distinct records read, records rejected and rows emitted."""
    figures = ["records_read", "records_rejected", "rows_emitted"]
    counted = [
        rows.agg(*(F.count(F.lit(1) if name == figure else F.lit(None)).alias(name) for name in figures))
        .select(F.lit(job_name).alias("job"), *figures)
        for job_name, job in jobs.items()
        for figure, rows in zip(figures, (job.read(), job.quarantine(), job.emitted()), strict=True)
    ]
    return functools.reduce(DataFrame.union, counted).groupBy("job").agg(*(F.sum(name).alias(name) for name in figures))


def source_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking topic read as a stream: every distinct record once, unparsed."""
    run_dir = new_run_dir(spark, "source-raw-log")
    out = os.path.join(run_dir, "records")
    records = T.stream_table(spark, data_dir, T.REQUEST_LOG)

    def start():
        return (
            records.select("topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "value")
            .writeStream.format("parquet")
            .option("checkpointLocation", os.path.join(run_dir, "checkpoint"))
            .trigger(availableNow=True)
            .start(out)
        )

    stages.run_to_end(start, spark)
    return T.read_or_empty(spark, out, RAW_SCHEMA).dropDuplicates(RECORD_KEY)
