"""Properties of the counts, rankings and stores on generated rows."""

from __future__ import annotations

from collections import Counter

import model
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhop.operators import ranking, windows
from tallyhop.sinks import documents

BASE_MS = 1_780_272_000_000

# Generated requests: event times within a few hours, a handful of actions
# (including the empty action and non-ASCII text), with repeats.
requests_strategy = st.lists(
    st.tuples(st.integers(0, 4 * 3_600_000), st.sampled_from(["a", "b", "B", "", "支付", "a ", "z"])),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(rows=requests_strategy)
def test_counts_and_rankings_follow_the_rules(spark, rows):
    data = [(BASE_MS + t, a) for t, a in rows]
    df = spark.createDataFrame(data, "event_time_ms bigint, action string").selectExpr(
        "timestamp_millis(event_time_ms) AS event_time", "action"
    )
    counts = windows.sliding_window_count(df)
    got = {(r.window_end_ms, r.action): r.request_count for r in counts.collect()}
    assert sum(got.values()) == 3 * len(data)
    expected = model.sliding_counts([{"event_time_ms": t, "action": a} for t, a in data])
    assert got == dict(expected)
    ranked = ranking.top_n(counts).collect()
    per_window = Counter(r.window_end_ms for r in ranked)
    assert all(n <= 3 for n in per_window.values())
    assert {(r.window_end_ms, r.action): (r.request_count, r.rnk) for r in ranked} == model.top_n(expected)
    shuffled = windows.sliding_window_count(df.repartition(3))
    assert sorted(shuffled.collect()) == sorted(counts.collect())


def test_index_replay_changes_only_versions(spark):
    # Made-up snapshot and ranked rows.
    snapshot = spark.createDataFrame(
        [("1000:5", "api-monitor", "monitoring", 1000, "old", 5, 3, None)],
        "doc_id string, index_name string, doc_type string, doc_time bigint, doc_action string, "
        "doc_count bigint, doc_version bigint, indexed_at timestamp",
    )
    ranked = spark.createDataFrame(
        [(1000, "a", 5, 1), (1000, "b", 5, 2), (1000, "c", 2, 3)],
        "window_end_ms bigint, action string, request_count bigint, rnk bigint",
    )
    once = documents.upsert_index(snapshot, documents.index_writes(ranked))
    twice = documents.upsert_index(once, documents.index_writes(ranked))

    def content(df):
        return sorted((r.doc_id, r.doc_time, r.doc_action, r.doc_count) for r in df.collect())

    assert content(once) == content(twice) == [("1000:2", 1000, "c", 2), ("1000:5", 1000, "b", 5)]
    versions = {r.doc_id: r.doc_version for r in twice.collect()}
    assert versions == {"1000:5": 3 + 2 + 2, "1000:2": 2}
