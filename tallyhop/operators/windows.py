"""Sliding event-time window counts.

Windows are epoch-aligned and half-open, ``[start, start + size)``, starting
every ``slide``; a row falls in ``size / slide`` windows. ``F.window`` plans
this as an ``Expand`` feeding a partial (map-side) hash aggregate, so a hot
action is pre-counted on every executor before the shuffle. The same
expressions serve batch tables and watermarked streams.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhop.functions import parsing as P
from tallyhop.settings import DEFAULTS, JobSettings

# The SQL form of the sliding count: HOP windows over an event-time view.
# Placeholders are filled with the view (a DataFrame argument) and durations.
SQL_HOP_COUNT = """
SELECT window.end AS end_window,
       action,
       count(action) AS total
FROM {requests}
GROUP BY window(event_time, {size}, {slide}), action
"""


def hop_window(settings: JobSettings = DEFAULTS, time_col: str = "event_time") -> Column:
    """The ``window`` struct (start, end) of each sliding window of a row."""
    return F.window(F.col(time_col), settings.window_duration, settings.slide_duration)


def window_end_ms(window: Column | None = None) -> Column:
    """Exclusive window end (of the ``window`` column by default) as epoch ms."""
    w = F.col("window") if window is None else window
    return F.unix_millis(w["end"])


def with_windows(rows: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """One row per (input row, window it falls in), with ``window_end_ms``."""
    return rows.select("*", hop_window(settings).alias("window")).select(
        "*", window_end_ms().alias("window_end_ms")
    ).drop("window")


def count_by_key(requests: DataFrame, key: str = "action") -> DataFrame:
    """Total rows per key, without windows (mergeable partial counts)."""
    return requests.groupBy(key).agg(F.count(F.lit(1)).alias("request_count"))


def sliding_window_count(
    requests: DataFrame, settings: JobSettings = DEFAULTS, key: str = "action"
) -> DataFrame:
    """Rows per window and key: ``window_end_ms``, key, ``request_count``."""
    return (
        requests.groupBy(hop_window(settings).alias("window"), F.col(key))
        .agg(F.count(F.lit(1)).alias("request_count"))
        .select(window_end_ms().alias("window_end_ms"), key, "request_count")
    )


def window_totals(counts: DataFrame) -> DataFrame:
    """Per window: all requests and distinct actions, from per-action counts.

    Summing the already aggregated counts needs no distinct aggregation and
    no second pass over the requests.
    """
    return counts.groupBy("window_end_ms").agg(
        F.sum("request_count").cast("bigint").alias("total_requests"),
        F.count(F.lit(1)).alias("distinct_actions"),
    )


def sql_hop_count(spark: SparkSession, requests: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """The sliding count in SQL: ``end_window`` (timestamp), ``action``, ``total``."""
    query = SQL_HOP_COUNT.format(
        requests="{requests}",
        size=f"'{settings.window_size_ms} milliseconds'",
        slide=f"'{settings.window_slide_ms} milliseconds'",
    )
    return spark.sql(query, requests=requests)


def cost_percentiles(requests: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Median, 90th and 99th percentile of ``cost_ms`` per window and action.

    Percentiles are values that occur: the smallest with at least that share of
    all values at or below it. Equal values are counted before and after the
    first shuffle, so a busy action brings one row per different cost; these
    are summed up in order, which can spill to disk.
    """
    counted = (
        requests.where("cost_ms is not null")
        .groupBy(hop_window(settings).alias("window"), "action", "cost_ms")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    group = Window.partitionBy("window", "action")
    upto = group.orderBy("cost_ms").rowsBetween(Window.unboundedPreceding, 0)
    summed = counted.select(
        "window", "action", "cost_ms", F.sum("times").over(upto).alias("upto"), F.sum("times").over(group).alias("total"))

    def percentile(p: int) -> Column:
        return F.min(F.when(100 * F.col("upto") >= p * F.col("total"), F.col("cost_ms"))).alias(f"p{p}")

    return (
        summed.groupBy("window", "action")
        .agg(F.max("total").alias("measured_requests"), *map(percentile, (50, 90, 99)))
        .select(window_end_ms().alias("window_end_ms"), "action", "measured_requests", "p50", "p90", "p99")
    )


def route_catalog(routed: DataFrame) -> DataFrame:
    """Per route: requests, distinct actions and users, and when it was first and last called."""
    return routed.groupBy("route").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_distinct("action").alias("distinct_actions"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.min("event_time_ms").alias("first_seen_ms"),
        F.max("event_time_ms").alias("last_seen_ms"),
    )


def user_sessions(requests: DataFrame, silence_ms: int = 1_800_000) -> DataFrame:
    """Each user's requests in sessions parted by more than ``silence_ms`` without any.

    A request exactly ``silence_ms`` after the one before still belongs to its
    session, as Spark merges sessions that touch. They are merged before and
    after the shuffle.
    """
    session = F.session_window("event_time", f"{silence_ms} milliseconds")
    return (
        requests.groupBy("user_id", session.alias("session"))
        .agg(
            F.min("event_time_ms").alias("session_start_ms"),
            F.max("event_time_ms").alias("session_end_ms"),
            F.count(F.lit(1)).alias("request_count"),
            F.size(F.collect_set("action")).cast("long").alias("distinct_actions"),
        )
        .drop("session")
    )


def exchange_pattern_mix(decoded_requests: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Per window, well-formed rows split into requests, responses and other."""
    pattern = F.col("exchange_pattern")
    req = P.is_request(pattern).cast("int")
    resp = P.is_response(pattern).cast("int")
    return (
        decoded_requests.groupBy(hop_window(settings).alias("window"))
        .agg(
            F.sum(req).cast("bigint").alias("requests"),
            F.sum(resp).cast("bigint").alias("responses"),
            F.count(F.lit(1)).alias("_all"),
        )
        .select(
            window_end_ms().alias("window_end_ms"),
            "requests",
            "responses",
            (F.col("_all") - F.col("requests") - F.col("responses")).alias("other"),
        )
    )


def distinct_users_per_window(requests: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Exact distinct users per window and action, with the request count."""
    return (
        requests.groupBy(hop_window(settings).alias("window"), "action")
        .agg(
            F.count(F.lit(1)).alias("request_count"),
            F.count_distinct("user_id").alias("distinct_users"),
        )
        .select(window_end_ms().alias("window_end_ms"), "action", "request_count", "distinct_users")
    )


def approx_distinct_users_per_window(
    requests: DataFrame, settings: JobSettings = DEFAULTS, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog distinct users per window and action (bounded memory per group).

    A sketch starts as a short list of users and takes its full size, set by the
    relative standard deviation ``rsd``, only for a busy action. Most actions have
    a few users in a window, so their sketches stay small, and exact. Each request
    is sketched once, in its slide; a window unites the sketches of its slides.

    The estimate is clamped to ``[1, request_count]``, bounds that hold for
    the exact value.
    """
    lg_k = math.ceil(2 * math.log2(1.04 / rsd))
    slides = requests.groupBy(F.window("event_time", settings.slide_duration).alias("slide"), "action").agg(
        F.count(F.lit(1)).alias("requests"),
        F.hll_sketch_agg("user_id", lg_k).alias("users"),
    )
    return (
        slides.groupBy(hop_window(settings, "slide.start").alias("window"), "action")
        .agg(
            F.sum("requests").alias("request_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("_est"),
        )
        .select(
            window_end_ms().alias("window_end_ms"),
            "action",
            "request_count",
            F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("request_count"))
            .cast("bigint")
            .alias("approx_distinct_users"),
        )
    )


def requests_per_user(requests: DataFrame) -> DataFrame:
    """Requests and distinct actions per user over the whole log."""
    return requests.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_distinct("action").alias("distinct_actions"),
    )


def action_path_variants(requests_with_url: DataFrame) -> DataFrame:
    """Per action: requests, distinct raw URLs and distinct undecoded paths."""
    return requests_with_url.groupBy("action").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("request_url").alias("distinct_urls"),
        F.count_distinct(P.url_path(F.col("request_url"))).alias("distinct_paths"),
    )
