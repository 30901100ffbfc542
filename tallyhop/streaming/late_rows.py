"""The late rows of a stream, kept as a table of their own.

Spark drops late rows from closed windows without saying which they were. This
stage reads the same requests as the count and gives them watermarks of its own:
arrivals are taken in spans of equal length, and a span's watermark is the largest
event time of all spans before it less the delay. What is late thus depends on
when records arrived and not on how Spark cut the stream into micro-batches.

Each micro-batch writes the maxima of all spans so far for the next one to start
from, and appends its late rows. Both lie in folders named by the micro-batch, so
one that runs again after a failure replaces what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhop.operators import lateness
from tallyhop.settings import DEFAULTS, JobSettings
from tallyhop.sources import topics
from tallyhop.streaming.stages import with_trigger

SPANS_SCHEMA = "span bigint, max_event_time_ms bigint"
LATE_SCHEMA = ("kafka_partition int, kafka_offset bigint, action string, event_time_ms bigint, watermark_ms bigint, "
               "late_windows int")


class LateRows:
    """Late rows under ``path``, for spans of ``span_ms`` of arrivals.

    Records must come in the order of their spans, as from a topic or a landed
    table; one that is read after later spans still gets its own span's watermark.
    """

    def __init__(self, spark: SparkSession, path: str, span_ms: int, settings: JobSettings = DEFAULTS):
        self.spark, self.path, self.span_ms, self.settings = spark, path, span_ms, settings

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the stage on a stream of requests; without ``interval`` it ends when all is read."""
        writer = requests.writeStream.foreachBatch(self._append).option(
            "checkpointLocation", os.path.join(self.path, "checkpoint"))
        return with_trigger(writer, interval).start()

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        def spans(of_batch: int) -> str:
            return os.path.join(self.path, "spans", f"batch_id={of_batch}")

        earlier = topics.read_or_empty(self.spark, spans(batch_id - 1), SPANS_SCHEMA)
        lateness.span_maxima(batch, self.span_ms).union(earlier).groupBy("span").agg(
            F.max("max_event_time_ms").alias("max_event_time_ms")).coalesce(1).write.mode("overwrite").parquet(spans(batch_id))
        maxima = self.spark.read.schema(SPANS_SCHEMA).parquet(spans(batch_id))
        late = lateness.late_rows(lateness.span_watermarks(batch, maxima, self.span_ms, self.settings), self.settings)
        late.write.mode("overwrite").parquet(os.path.join(self.path, "rows", f"batch_id={batch_id}"))

    def read(self) -> DataFrame:
        """Every late row once, however often its record landed."""
        return topics.read_or_empty(self.spark, os.path.join(self.path, "rows"), LATE_SCHEMA).drop("batch_id").distinct()
