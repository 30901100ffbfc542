"""Which action follows which within the sessions of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhop.settings import RECORD_KEY, materialized

SESSION_ORDER = ["user_id", "event_time_ms", *RECORD_KEY]


def session_steps(requests: DataFrame, silence_ms: int = 1_800_000, slices: int | None = None) -> DataFrame:
    """One row per request that follows another of its session: ``user_id``, ``action``, ``next_action``, ``gap_ms``.

    A session ends with more than ``silence_ms`` without a request. The rows
    are cut into slices of equal size by user and time, so that a very busy user
    spreads over many; the last request of a slice is carried to the next one.
    """
    n = slices or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = requests.select(*SESSION_ORDER, "action")
    sliced = materialized(rows.repartitionByRange(n, *SESSION_ORDER).withColumn("_slice", F.spark_partition_id()))
    request = F.struct("user_id", "action", "event_time_ms")
    last = sliced.groupBy("_slice").agg(F.max_by(request, F.struct(*SESSION_ORDER)).alias("_last"))
    # One row per slice, a number that the partition count sets.
    carried = last.select("_slice", F.lag("_last").over(Window.partitionBy(F.lit(0)).orderBy("_slice")).alias("_carried"))
    before = F.lag(request).over(Window.partitionBy("_slice").orderBy(*SESSION_ORDER))
    steps = sliced.withColumn("_before", before).join(F.broadcast(carried), "_slice").select(
        "user_id", F.col("action").alias("next_action"), "event_time_ms",
        F.coalesce("_before", "_carried").alias("_before"))
    gap = F.col("event_time_ms") - F.col("_before.event_time_ms")
    return steps.where((F.col("_before.user_id") == F.col("user_id")) & (gap <= silence_ms)).select(
        "user_id", F.col("_before.action").alias("action"), "next_action", gap.alias("gap_ms"))


def call_flow(steps: DataFrame) -> DataFrame:
    """Per action and next action: transitions, users, share of the action's transitions, median gap.

    The median is the smallest gap that at least half of the pair's gaps do
    not exceed. Its state holds the different gaps of a pair, which the length of
    the silence that ends a session bounds.
    """
    pairs = materialized(steps.groupBy("action", "next_action").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("user_id").alias("users"),
        F.expr("percentile_disc(0.5) within group (order by gap_ms)").cast("bigint").alias("median_gap_ms"),
    ))
    starts = pairs.groupBy("action").agg(F.sum("transitions").alias("_all"))
    return pairs.join(starts, "action").select(
        "action", "next_action", "transitions", "users", (F.col("transitions") / F.col("_all")).alias("share"),
        "median_gap_ms")
