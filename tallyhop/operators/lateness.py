"""Per-row watermarks in arrival order, and what they make late.

A record-at-a-time stream gives each row the watermark ``max(event time of
rows that arrived before it) - delay``. That is an exclusive prefix maximum
over the arrival order (kafka_timestamp, kafka_partition, kafka_offset),
computed here as a distributed scan:

1. range-partition the rows by arrival order into contiguous, balanced
   slices (the order key is unique per record, so no slice can be hot), and
   checkpoint them, so that slice numbers are fixed;
2. in each slice, take the running maximum of the rows before each row with a
   window;
3. carry each slice's maximum forward with a window over the slice table (one
   row per slice, a size set by the partition count, so it is broadcast to the
   join);
4. a row's watermark is the larger of its slice's running maximum and the
   maxima of all earlier slices, minus the delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhop.operators.windows import with_windows
from tallyhop.settings import DEFAULTS, JobSettings, materialized

ARRIVAL_ORDER = ["kafka_timestamp", "kafka_partition", "kafka_offset"]


def arrival_watermarks(rows: DataFrame, settings: JobSettings = DEFAULTS, slices: int | None = None) -> DataFrame:
    """Adds ``watermark_ms`` (null for the first arrival) and ``final_watermark_ms``.

    ``rows`` needs ``kafka_timestamp``, ``kafka_partition``, ``kafka_offset``
    and ``event_time_ms``, one row per distinct record.
    """
    n = slices or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = materialized(rows.repartitionByRange(n, *ARRIVAL_ORDER).withColumn("_slice", F.spark_partition_id()))
    everything = Window.partitionBy(F.lit(0))
    slice_max = sliced.groupBy("_slice").agg(F.max("event_time_ms").alias("_max"))
    carried = slice_max.select(
        "_slice",
        F.max("_max").over(everything.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.max("_max").over(everything).alias("_final"),
    )
    before = Window.partitionBy("_slice").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    scanned = sliced.withColumn("_slice_before", F.max("event_time_ms").over(before))
    delay = settings.watermark_delay_ms
    return scanned.join(F.broadcast(carried), "_slice").select(
        *rows.columns,
        (F.greatest(F.col("_slice_before"), F.col("_earlier")) - F.lit(delay)).alias("watermark_ms"),
        (F.col("_final") - F.lit(delay)).alias("final_watermark_ms"),
    )


def _span(span_ms: int):
    return F.floor(F.unix_millis("kafka_timestamp") / F.lit(span_ms)).alias("span")


def span_maxima(rows: DataFrame, span_ms: int) -> DataFrame:
    """The largest event time among the arrivals of each span of ``span_ms``: ``span``, ``max_event_time_ms``."""
    return rows.groupBy(_span(span_ms)).agg(F.max("event_time_ms").alias("max_event_time_ms"))


def span_watermarks(rows: DataFrame, maxima: DataFrame, span_ms: int, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Adds the ``watermark_ms`` of a stream that takes in one span of arrivals after the other.

    It stays the same throughout a span: the largest event time of all earlier
    ones in ``maxima`` minus the delay, null before any. That table has one row
    per span; it is put in order and broadcast.
    """
    earlier = Window.partitionBy(F.lit(0)).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = maxima.select(
        "span", (F.max("max_event_time_ms").over(earlier) - F.lit(settings.watermark_delay_ms)).alias("watermark_ms"))
    return rows.select("*", _span(span_ms)).join(F.broadcast(carried), "span").drop("span")


def _late_window_count(settings: JobSettings):
    slide = settings.window_slide_ms
    per_row = settings.window_size_ms // slide
    t = F.col("event_time_ms")
    first_end = t - F.pmod(t, F.lit(slide)) + F.lit(slide)
    behind = F.col("watermark_ms") - first_end
    late = F.when(behind >= 0, F.least(F.floor(behind / F.lit(slide)) + 1, F.lit(per_row)))
    return F.coalesce(late, F.lit(0)).cast("int")


def late_rows(watermarked: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Rows late for at least one of their windows (window end <= row watermark)."""
    return (
        watermarked.select("*", _late_window_count(settings).alias("late_windows"))
        .where(F.col("late_windows") > 0)
        .select("kafka_partition", "kafka_offset", "action", "event_time_ms", "watermark_ms", "late_windows")
    )


def late_aware_counts(watermarked: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Counts per window and action, dropping each row from windows it was late for.

    Only windows ending at or before the final watermark are reported.
    """
    placed = with_windows(watermarked, settings)
    on_time = F.col("watermark_ms").isNull() | (F.col("window_end_ms") > F.col("watermark_ms"))
    closed = F.col("window_end_ms") <= F.col("final_watermark_ms")
    return (
        placed.where(on_time & closed)
        .groupBy("window_end_ms", "action")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )


def live_and_final_counts(watermarked: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Per closed window and action: ``live_count`` without late rows, and ``final_count`` with them."""
    on_time = F.col("watermark_ms").isNull() | (F.col("window_end_ms") > F.col("watermark_ms"))
    return (
        with_windows(watermarked, settings)
        .where(F.col("window_end_ms") <= F.col("final_watermark_ms"))
        .groupBy("window_end_ms", "action")
        .agg(F.count_if(on_time).alias("live_count"), F.count(F.lit(1)).alias("final_count"))
    )


def watermark_by_minute(watermarked: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Per arrival minute: rows, cumulative max event time, watermark, late rows.

    The cumulative maximum runs over the per-minute table, whose size is set
    by the time span covered (minutes), not by the number of records.
    """
    minute = F.date_trunc("minute", F.col("kafka_timestamp")).alias("arrival_minute")
    late = _late_window_count(settings) > 0
    per_minute = watermarked.groupBy(minute).agg(
        F.count(F.lit(1)).alias("rows_arrived"),
        F.max("event_time_ms").alias("_minute_max"),
        F.sum(late.cast("int")).cast("bigint").alias("late_rows"),
    )
    upto = Window.partitionBy(F.lit(0)).orderBy("arrival_minute").rowsBetween(Window.unboundedPreceding, 0)
    return per_minute.select(
        "arrival_minute",
        "rows_arrived",
        F.max("_minute_max").over(upto).alias("max_event_time_ms"),
        (F.max("_minute_max").over(upto) - F.lit(settings.watermark_delay_ms)).alias("watermark_ms"),
        "late_rows",
    )


def late_rows_by_partition(watermarked: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Per topic partition and arrival hour: rows, late rows and the worst lateness.

    ``max_behind_ms`` is the largest amount by which a late row's event time
    trailed its watermark; a partition that keeps delivering late rows is
    one whose producers or brokers lag.
    """
    hour = F.date_trunc("hour", F.col("kafka_timestamp")).alias("arrival_hour")
    late = _late_window_count(settings) > 0
    behind = F.when(late, F.col("watermark_ms") - F.col("event_time_ms"))
    return watermarked.groupBy("kafka_partition", hour).agg(
        F.count(F.lit(1)).alias("rows_arrived"),
        F.sum(late.cast("int")).cast("bigint").alias("late_rows"),
        F.max(behind).alias("max_behind_ms"),
    )
