"""Traffic forecasts and anomaly flags learned from each action's own history.

Both work on the per-window counts (one row per window and action), so their
windows run over at most one row per slide of history per action: the work
per action is bounded by the time span, not by the number of requests.
Windows with no row count as zero; sums are divided by the number of
windows in a span instead of the number of rows, which zero-fills without
materialising empty windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhop.settings import DEFAULTS, JobSettings

DAY_MS = 86_400_000


def closed_windows(counts: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """The windows that ended before the log's last request, so that no later one can still fall into them."""
    last = counts.agg(F.max("window_end_ms").alias("last")).select("last").scalar()
    return counts.where(F.col("window_end_ms") <= last - F.lit(settings.window_size_ms))


def forecast_counts(
    counts: DataFrame,
    settings: JobSettings = DEFAULTS,
    horizon: int = 6,
    recent_windows: int = 6,
    seasonal_weight: float = 0.5,
) -> DataFrame:
    """Forecast ``horizon`` windows past the last window of the whole log.

    The forecast blends a daily-seasonal mean (the action's average count at
    the same time of day) with its recent level (average of the last
    ``recent_windows`` windows). Columns: action, window_end_ms, step,
    forecast_count, seasonal_mean, recent_mean.
    """
    slide = settings.window_slide_ms
    bounds = counts.agg(F.min("window_end_ms").alias("lo"), F.max("window_end_ms").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()

    slot = F.pmod(F.col("window_end_ms"), F.lit(DAY_MS))
    seasonal = counts.groupBy("action", slot.alias("slot")).agg(F.sum("request_count").alias("_slot_sum"))
    recent = (
        counts.where(F.col("window_end_ms") > hi - F.lit(recent_windows * slide))
        .groupBy("action")
        .agg((F.sum("request_count") / F.lit(recent_windows)).alias("recent_mean"))
    )
    actions = counts.select("action").distinct()
    future = actions.select(
        "action", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ).select("action", "step", (hi + F.col("step") * F.lit(slide)).alias("window_end_ms"))
    future = future.select("*", F.pmod(F.col("window_end_ms"), F.lit(DAY_MS)).alias("slot"))

    # Windows at this time of day inside [lo, hi]: days of history for the slot.
    first = lo + F.pmod(F.col("slot") - lo, F.lit(DAY_MS))
    days = F.when(first <= hi, F.floor((hi - first) / F.lit(DAY_MS)) + 1).otherwise(F.lit(0))
    joined = future.join(seasonal, ["action", "slot"], "left").join(recent, "action", "left")
    seasonal_mean = F.when(days > 0, F.coalesce(F.col("_slot_sum"), F.lit(0)) / days).otherwise(F.lit(0.0))
    recent_mean = F.coalesce(F.col("recent_mean"), F.lit(0.0))
    return joined.select(
        "action",
        "window_end_ms",
        F.col("step").cast("int").alias("step"),
        (F.lit(seasonal_weight) * seasonal_mean + F.lit(1 - seasonal_weight) * recent_mean)
        .cast("double")
        .alias("forecast_count"),
        seasonal_mean.cast("double").alias("seasonal_mean"),
        recent_mean.cast("double").alias("recent_mean"),
    )


def window_anomalies(
    counts: DataFrame,
    settings: JobSettings = DEFAULTS,
    baseline_ms: int = DAY_MS,
    z_threshold: float = 4.0,
    min_delta: int = 5,
) -> DataFrame:
    """Windows whose count is far from the action's usual level: spikes and drops.

    The usual level is the mean over the ``baseline_ms`` before the window,
    without the windows that share requests with it; windows without rows, also
    those before an action's first request, count as zero. A count is far off
    if it differs by at least ``min_delta`` and by ``z_threshold`` standard
    deviations, taken as no smaller than those of random arrivals and wider
    while there is little history. Silence is judged too: an action busy enough
    to be flagged gets rows of zero in its gaps, the many rare actions get none.
    """
    slide, size = settings.window_slide_ms, settings.window_size_ms
    bounds = counts.agg(F.min("window_end_ms").alias("lo"), F.max("window_end_ms").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    in_order = Window.partitionBy("action").orderBy("window_end_ms")
    end = F.col("window_end_ms")

    until_now = F.sum("request_count").over(in_order.rangeBetween(-baseline_ms, 0))
    known = F.least(F.floor((end - lo) / slide) + 1, F.lit(baseline_ms // slide))
    gaps = (
        counts.select("action", "window_end_ms", (until_now / known).alias("level"),
                      F.coalesce(F.lead("window_end_ms").over(in_order), hi + slide).alias("next"))
        .where((F.col("next") - end > slide) & (F.col("level") >= min_delta))
        # After a whole baseline of silence, zero is the usual level.
        .select(F.explode(F.sequence(end + slide, F.least(F.col("next") - slide, end + baseline_ms), F.lit(slide)))
                .alias("window_end_ms"), "action", F.lit(0).cast("long").alias("request_count"))
    )
    before = in_order.rangeBetween(-baseline_ms, -size)
    count = F.col("request_count").cast("double")
    history = F.least(F.floor((end - size - lo) / slide) + 1, F.lit((baseline_ms - size) // slide + 1))
    scored = (
        counts.select("window_end_ms", "action", "request_count").union(gaps)
        .select("*", history.cast("double").alias("n"),
                F.coalesce(F.sum(count).over(before), F.lit(0.0)).alias("total"),
                F.coalesce(F.sum(count * count).over(before), F.lit(0.0)).alias("squares"))
        .where("n >= 1")
        .withColumn("baseline_mean", F.col("total") / F.col("n"))
        .withColumn("baseline_std", F.sqrt(F.greatest(
            F.col("squares") / F.col("n") - F.col("baseline_mean") ** 2, F.col("baseline_mean"), F.lit(1.0))))
    )
    delta = F.col("request_count") - F.col("baseline_mean")
    return (
        scored.withColumn("z_score", delta / (F.col("baseline_std") * F.sqrt(1 + 1 / F.col("n"))))
        .where((F.abs(delta) >= min_delta) & (F.abs("z_score") >= z_threshold))
        .select("window_end_ms", "action", "request_count", "baseline_mean", "baseline_std", "z_score",
                F.when(delta > 0, "spike").otherwise("drop").alias("direction"))
    )
