"""Top-N per window and the views built on the ranking.

Ranks order by count descending, ties by key ascending (Spark compares
strings by UTF-8 bytes, which is code-point order). ``row_number() <= n``
plans as a partial ``WindowGroupLimit`` before the shuffle and a final one
after it, so each task forwards at most ``n`` rows per window no matter how
many actions a window has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhop.settings import DEFAULTS, JobSettings


def top_n(
    counts: DataFrame,
    n: int = DEFAULTS.top_n,
    group: str = "window_end_ms",
    key: str = "action",
    count_col: str = "request_count",
) -> DataFrame:
    """Rows ranked 1..n within each group, with a gap-free BIGINT ``rnk``."""
    order = Window.partitionBy(group).orderBy(F.col(count_col).desc(), F.col(key).asc())
    return (
        counts.select("*", F.row_number().over(order).cast("bigint").alias("rnk"))
        .where(F.col("rnk") <= n)
    )


def ranking_corrections(counts: DataFrame, n: int = DEFAULTS.top_n) -> DataFrame:
    """Ranked actions whose count or rank differs between ``live_count`` and ``final_count``.

    A rank is null where the action is not among the first ``n`` by that count.
    Only the ranked rows of each window are joined.
    """
    key = ["window_end_ms", "action"]
    sides = [
        top_n(counts.where(F.col(f"{side}_count") > 0), n, count_col=f"{side}_count").select(
            *key, F.struct("live_count", "final_count").alias(f"{side}_counts"), F.col("rnk").alias(f"{side}_rnk"))
        for side in ("live", "final")
    ]
    both = sides[0].join(sides[1], key, "full_outer").withColumn("_counts", F.coalesce("live_counts", "final_counts"))
    same = (F.col("_counts.live_count") == F.col("_counts.final_count")) & F.col("live_rnk").eqNullSafe(F.col("final_rnk"))
    return both.where(~same).select(*key, "_counts.live_count", "_counts.final_count", "live_rnk", "final_rnk")


def ranking_lists(ranked: DataFrame) -> DataFrame:
    """One row per window: its ranked entries as an ordered array.

    The array holds at most ``n`` small structs, so collecting it is bounded.
    """
    entries = F.sort_array(F.collect_list(F.struct("rnk", "action", "request_count")))
    return ranked.groupBy("window_end_ms").agg(
        F.transform(
            entries, lambda e: F.struct(e["action"].alias("action"), e["request_count"].alias("request_count"))
        ).alias("ranking")
    )


def flatten_ranking(lists: DataFrame) -> DataFrame:
    """One row per list entry, in order; ``rnk`` is the 1-based position.

    Empty or null lists give no row; duplicate entries are kept.
    """
    return lists.select(
        "window_end_ms", F.posexplode("ranking").alias("_pos", "_entry")
    ).select(
        "window_end_ms",
        (F.col("_pos") + 1).cast("bigint").alias("rnk"),
        F.col("_entry.action").alias("action"),
        F.col("_entry.request_count").alias("request_count"),
    )


def ties_at_cut(counts: DataFrame, n: int = DEFAULTS.top_n) -> DataFrame:
    """Windows whose n-th and (n+1)-th largest counts are equal.

    Only the top n+1 rows per window are ranked (bounded by the group
    limit); the tied actions are then counted with a join on the window's
    cut count, so no window's actions are gathered in one place.
    """
    head = top_n(counts, n + 1)
    cut = (
        head.groupBy("window_end_ms")
        .agg(
            F.max(F.when(F.col("rnk") == n, F.col("request_count"))).alias("cut_count"),
            F.max(F.when(F.col("rnk") == n + 1, F.col("request_count"))).alias("_next"),
        )
        .where(F.col("cut_count") == F.col("_next"))
        .select("window_end_ms", "cut_count")
    )
    tied = (
        counts.join(cut, "window_end_ms")
        .where(F.col("request_count") == F.col("cut_count"))
        .groupBy("window_end_ms", "cut_count")
        .agg(F.count(F.lit(1)).alias("tied_actions"))
    )
    kept = (
        head.where(F.col("rnk") <= n)
        .join(cut, "window_end_ms")
        .where(F.col("request_count") == F.col("cut_count"))
        .groupBy("window_end_ms")
        .agg(F.count(F.lit(1)).alias("kept_actions"))
    )
    return tied.join(kept, "window_end_ms").select(
        "window_end_ms", "cut_count", "tied_actions", "kept_actions"
    )


def document_id(window_end_ms_col: str = "window_end_ms", part_col: str = "request_count"):
    """Search document id of a ranked row: ``<window_end_ms>:<request_count>``.

    Pass ``part_col="action"`` for ids that tied actions cannot share.
    """
    return F.concat_ws(":", F.col(window_end_ms_col).cast("string"), F.col(part_col).cast("string"))


def index_key_collisions(ranked: DataFrame) -> DataFrame:
    """Document ids shared by two or more ranked rows, and the surviving action.

    A window's rows are written in rank order, so the last write (largest
    ``rnk``) stays in the index.
    """
    return (
        ranked.groupBy(document_id().alias("doc_id"), "window_end_ms", "request_count")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sort_array(F.collect_list("action")).alias("actions"),
            F.max_by("action", "rnk").alias("surviving_action"),
        )
        .where(F.col("_rows") >= 2)
        .select("doc_id", "window_end_ms", "request_count", "actions", "surviving_action")
    )


def share_of_window(ranked: DataFrame, totals: DataFrame) -> DataFrame:
    """Ranked rows with their share of the window's requests."""
    return ranked.join(totals.select("window_end_ms", "total_requests"), "window_end_ms").select(
        "window_end_ms",
        "action",
        "request_count",
        "rnk",
        (F.col("request_count") / F.col("total_requests")).cast("double").alias("share"),
    )


def top_n_entries(ranked: DataFrame, counts: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Ranked rows whose action was not ranked in the window one slide earlier.

    The full count table is only inner-joined with the ranked keys (at most
    n per window), so the large side can stay in place while the small one
    is broadcast; the remaining joins are between ranked-sized tables.
    """
    slide = settings.window_slide_ms
    keys = ["window_end_ms", "action"]
    prev_ranked = ranked.select((F.col("window_end_ms") + F.lit(slide)).alias("window_end_ms"), "action")
    entries = ranked.join(prev_ranked, keys, "left_anti")
    wanted = entries.select((F.col("window_end_ms") - F.lit(slide)).alias("window_end_ms"), "action")
    prev_counts = counts.join(wanted, keys).select(
        (F.col("window_end_ms") + F.lit(slide)).alias("window_end_ms"),
        "action",
        F.col("request_count").alias("prev_request_count"),
    )
    return entries.join(prev_counts, keys, "left").select(
        "window_end_ms",
        "action",
        "rnk",
        "request_count",
        F.coalesce(F.col("prev_request_count"), F.lit(0)).cast("bigint").alias("prev_request_count"),
    )


def heavy_hitters(placed: DataFrame, share: float = 0.05, tracked: int = 2000) -> DataFrame:
    """Actions holding at least ``share`` of their window's rows, with estimated counts.

    ``placed`` has one row per request and window. The sketch tracks at most
    ``tracked`` actions of a window at a time. The cut lies 0.5% of the window
    below ``share``, so that no estimate a little too low hides an action.
    """
    most = int(1 / (share - 0.005)) + 1
    return (
        placed.groupBy("window_end_ms")
        .agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(action, {most}, {tracked})").alias("top"))
        .select("window_end_ms", "total", F.inline("top").alias("action", "estimated_count"))
        .where(F.col("estimated_count") >= (share - 0.005) * F.col("total"))
        .select("window_end_ms", "action", "estimated_count")
    )


def count_quantiles(counts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of each action's per-window counts.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per
    action; with this accuracy the rank error is at most n / 10000.
    """
    q = F.percentile_approx("request_count", [0.5, 0.9, 0.99], accuracy)
    return (
        counts.groupBy("action")
        .agg(F.count(F.lit(1)).alias("windows"), q.alias("_q"))
        .select(
            "action",
            "windows",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def rank_history(ranked: DataFrame) -> DataFrame:
    """Per action: windows ranked, times at each rank, best count and the span ranked."""
    return ranked.groupBy("action").agg(
        F.count(F.lit(1)).alias("windows_ranked"),
        F.sum((F.col("rnk") == 1).cast("int")).cast("bigint").alias("times_first"),
        F.min("rnk").alias("best_rnk"),
        F.max("request_count").alias("max_request_count"),
        F.min("window_end_ms").alias("first_window_end_ms"),
        F.max("window_end_ms").alias("last_window_end_ms"),
    )
