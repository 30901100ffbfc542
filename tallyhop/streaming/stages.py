"""Streaming stages shared by the jobs.

Two stages, each its own query with its own checkpoint:

* ``start_ingest`` reads topic records, decodes them and appends typed rows and rejected records (with their reason) to
  one Parquet table partitioned by ``status``, through the exactly-once file
  sink. Rejected records are the quarantine.
* ``decoded_requests`` streams that table's well-formed request rows back;
  ``window_counts`` adds the event-time watermark and the sliding count in
  append mode, which emits each window once and then drops its state.

The ingest stage keeps no state, so a record that is landed twice lies in its
table twice. The count of such a source groups by record first, so each record
counts once in a window however late its copy arrives; a copy that comes after
the window has closed is late and dropped. Readers of the table drop copies
themselves. A live topic gives every record once, and its count keeps one number
per action and open window.
"""

from __future__ import annotations

import functools
import threading
import time
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyhop.functions import parsing as P
from tallyhop.operators import parse
from tallyhop.operators.windows import hop_window
from tallyhop.settings import DEFAULTS, RECORD_KEY, JobSettings
from tallyhop.sources import topics

OK = "ok"
QUARANTINE = "quarantine"

DECODED_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("kafka_timestamp", TimestampType()),
        StructField("reason", StringType()),
        StructField("value", StringType()),
        StructField("user_id", LongType()),
        StructField("action", StringType()),
        StructField("exchange_pattern", StringType()),
        StructField("event_time", TimestampType()),
        StructField("event_time_ms", LongType()),
        StructField("status", StringType()),
    ]
)


def decoded_rows(records: DataFrame, envelope_depth: int = 1, source_zone: str = "UTC") -> DataFrame:
    """Typed rows and rejected records in one frame, tagged by ``status``.

    Rejected rows keep their raw value; well-formed rows drop it.
    """
    d = parse.decode_records(records, envelope_depth, source_zone)
    bad = F.col("reason").isNotNull()
    return d.select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
        "reason",
        F.when(bad, F.col("value")).alias("value"),
        "user_id",
        "action",
        "exchange_pattern",
        "event_time",
        "event_time_ms",
        F.when(bad, F.lit(QUARANTINE)).otherwise(F.lit(OK)).alias("status"),
    )


# Micro-batch interval of continuously running jobs (also their checkpoint
# interval: every batch commits offsets and state).
CONTINUOUS_INTERVAL = "60 seconds"


def with_trigger(writer, interval: str | None):
    """``availableNow`` (process what is there, then stop) or a processing-time interval."""
    return writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)


def start_ingest(
    records: DataFrame,
    out_dir: str,
    checkpoint: str,
    envelope_depth: int = 1,
    interval: str | None = None,
    source_zone: str = "UTC",
) -> StreamingQuery:
    """Start the decode stage: records to the ``status``-partitioned table."""
    writer = (
        decoded_rows(records, envelope_depth, source_zone)
        .writeStream.format("parquet")
        .partitionBy("status")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return with_trigger(writer, interval).start(out_dir)


def decoded_requests(spark: SparkSession, decoded_dir: str) -> DataFrame:
    """Stream of well-formed request rows from the decoded table."""
    rows = spark.readStream.schema(DECODED_SCHEMA).parquet(decoded_dir)
    return rows.where((F.col("status") == OK) & P.is_request(F.col("exchange_pattern")))


def decoded_records(spark: SparkSession, decoded_dir: str) -> DataFrame:
    """The position of every record that the decode stage took in, once each."""
    return topics.read_or_empty(spark, decoded_dir, DECODED_SCHEMA).select(*RECORD_KEY).distinct()


def quarantined(spark: SparkSession, decoded_dir: str) -> DataFrame:
    """The rejected records of the decoded table, once each, with their reasons."""
    decoded = topics.read_or_empty(spark, decoded_dir, DECODED_SCHEMA)
    return decoded.where(F.col("status") == QUARANTINE).dropDuplicates(RECORD_KEY).select(
        "kafka_partition", "kafka_offset", "value", "reason"
    )


def watermarked(requests: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Requests with the event-time watermark: largest event time minus the delay."""
    return requests.withWatermark("event_time", settings.watermark_delay)


def window_counts(requests: DataFrame, settings: JobSettings = DEFAULTS, copies: bool = True) -> DataFrame:
    """Append-mode sliding counts: ``window`` struct, ``action``, ``request_count``.

    If the source can hold ``copies`` of a record, a first grouping holds each
    record once per window and the second counts. The state then has a row per
    record and open window, else one per action and open window.
    """
    requests = watermarked(requests, settings)
    if not copies:
        return requests.groupBy(hop_window(settings).alias("window"), "action").agg(F.count(F.lit(1)).alias("request_count"))
    return (
        requests.groupBy(hop_window(settings).alias("window"), *RECORD_KEY, "action")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("window", "action")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )


# Held while a query starts: the partition count is a setting of the whole session.
_STARTING = threading.Lock()


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[int]:
    """Start streaming queries with ``partitions`` state/shuffle partitions.

    A stateful query fixes its partition count at its first start (the
    checkpoint keeps it afterwards), so the count is set only while queries
    start and the session's own setting is restored after. The default is
    the cluster's parallelism: one state partition per core and batch.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    with _STARTING:
        before = spark.conf.get(key)
        spark.conf.set(key, str(n))
        try:
            yield n
        finally:
            spark.conf.set(key, before)


def run_to_end(
    start: Callable[[], StreamingQuery],
    spark: SparkSession | None = None,
    partitions: int | None = None,
    attempts: int = 3,
    pause_s: float = 15.0,
) -> StreamingQuery:
    """Run an available-now query to the end, restarting it from its
    checkpoint after a failure (up to ``attempts`` restarts, ``pause_s`` apart).
    With ``spark``, the query starts with ``partitions`` state partitions
    (see ``state_partitions``). Returns the finished query, whose progress
    reports stay readable."""
    failures = 0
    while True:
        if spark is None:
            query = start()
        else:
            with state_partitions(spark, partitions):
                query = start()
        try:
            query.awaitTermination()
            return query
        except Exception:
            failures += 1
            if failures > attempts:
                raise
            time.sleep(pause_s)


class LiveQuery:
    """A streaming query that runs until it is stopped.

    If it fails, it is started again from its checkpoint, up to ``attempts``
    times, ``pause_s`` apart; other queries run on meanwhile. ``error`` holds
    the failure that ended it for good.
    """

    def __init__(self, start: Callable[[], StreamingQuery], spark: SparkSession, partitions: int | None = None,
                 attempts: int = 3, pause_s: float = 15.0):
        self._start, self._spark, self._partitions = start, spark, partitions
        self._attempts, self._pause_s = attempts, pause_s
        self._stopping = threading.Event()
        self.error: Exception | None = None
        self.restarts = 0
        self.query = self._started()
        self._watcher = threading.Thread(target=self._watch, daemon=True)
        self._watcher.start()

    def _started(self) -> StreamingQuery:
        with state_partitions(self._spark, self._partitions):
            return self._start()

    def _watch(self) -> None:
        while not self._stopping.is_set():
            try:
                self.query.awaitTermination()
                return
            except Exception as error:
                failure = error
            while not self._stopping.is_set():
                if self.restarts == self._attempts:
                    self.error = failure
                    return
                self.restarts += 1
                self._stopping.wait(self._pause_s)
                try:
                    self.query = self._started()
                    break
                except Exception as error:
                    failure = error
        self.query.stop()

    def catch_up(self) -> None:
        """Wait until everything available now is processed, through restarts; returns if the query has ended."""
        while self._watcher.is_alive():
            query = self.query
            try:
                query.processAllAvailable()
                if query.exception() is None:
                    return
            except Exception:
                self._watcher.join(0.2)  # the watcher restarts the query or gives up

    def stop(self) -> None:
        self._stopping.set()
        self.query.stop()
        self._watcher.join()

    def join(self) -> None:
        """Wait until the query is stopped; raises the failure that ended it for good."""
        self._watcher.join()
        if self.error is not None:
            raise self.error


class LateEntries(StreamingQueryListener):
    """Counts the late entries that the stateful operators of every query drop.

    An entry is a record and a window it came too late for. Spark adds up the
    records of an action on each task before it looks for late ones where no
    copies have to be told apart, and then they are one entry. Unlike a query's own
    progress reports, of which only the latest are kept, the counts cover all
    micro-batches, and they go on when a query restarts.
    """

    def __init__(self) -> None:
        self._dropped: Counter[str] = Counter()
        self._ended: set[str] = set()
        self._news = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        with self._news:
            self._dropped[str(event.progress.id)] += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryTerminated(self, event) -> None:
        with self._news:
            self._ended.add(str(event.runId))
            self._news.notify_all()

    def dropped(self, query: StreamingQuery, wait_s: float = 30.0) -> int:
        """Late entries of ``query`` so far; for one that has ended, waits for its last reports."""
        with self._news:
            if not query.isActive:
                self._news.wait_for(lambda: str(query.runId) in self._ended, wait_s)
            return self._dropped[str(query.id)]


@functools.cache
def late_entries(spark: SparkSession) -> LateEntries:
    """The session's counter of late entries; queries are counted from its first use on."""
    listener = LateEntries()
    spark.streams.addListener(listener)
    return listener
