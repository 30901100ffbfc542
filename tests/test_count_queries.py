"""Counts and rankings against brute-force Python over the decoded rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import model
import pytest

from tallyhop.operators import windows
from tallyhop.plans import batch


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, odd_dir, sf_dir):
    return odd_dir if request.param == "odd" else sf_dir


@pytest.fixture(scope="module")
def reqs(folder):
    return model.requests(model.read_rows(folder, "request_log"))


@pytest.fixture(scope="module")
def counts(reqs):
    return model.sliding_counts(reqs)


def test_count_by_key(spark, folder, reqs):
    got = {r.action: r.request_count for r in batch.count_by_key(spark, folder).collect()}
    assert got == dict(Counter(r["action"] for r in reqs))
    assert sum(got.values()) == len(reqs)


def test_sliding_window_count(spark, folder, reqs, counts):
    got = {(r.window_end_ms, r.action): r.request_count for r in batch.sliding_window_count(spark, folder).collect()}
    assert got == dict(counts)
    assert sum(got.values()) == 3 * len(reqs)


def test_sql_hop_count_equals_sliding_count(spark, folder, counts):
    got = {
        (int(r.end_window.timestamp() * 1000), r.action): r.total
        for r in batch.sql_hop_count(spark, folder).collect()
    }
    assert got == dict(counts)


def test_window_totals(spark, folder, counts):
    totals = defaultdict(lambda: [0, 0])
    for (e, _), v in counts.items():
        totals[e][0] += v
        totals[e][1] += 1
    got = {r.window_end_ms: [r.total_requests, r.distinct_actions] for r in batch.window_totals(spark, folder).collect()}
    assert got == dict(totals)


def test_top_n_per_window(spark, folder, counts):
    expected = model.top_n(counts)
    got = {(r.window_end_ms, r.action): (r.request_count, r.rnk) for r in batch.top_n_per_window(spark, folder).collect()}
    assert got == expected


def test_lists_and_flatten(spark, folder, counts):
    expected = model.top_n(counts)
    lists = batch.window_ranking_lists(spark, folder).collect()
    for r in lists:
        assert 1 <= len(r.ranking) <= 3
        for i, entry in enumerate(r.ranking):
            assert expected[(r.window_end_ms, entry.action)] == (entry.request_count, i + 1)
    flat = {(r.window_end_ms, r.action): (r.request_count, r.rnk) for r in batch.flatten_ranking(spark, folder).collect()}
    assert flat == expected


def test_ties_at_cut(spark, folder, counts):
    by_window = defaultdict(list)
    for (e, a), v in counts.items():
        by_window[e].append(v)
    expected = {}
    top = model.top_n(counts)
    for e, vs in by_window.items():
        vs.sort(reverse=True)
        if len(vs) >= 4 and vs[2] == vs[3]:
            cut = vs[2]
            kept = sum(1 for (w, a), (v, k) in top.items() if w == e and v == cut)
            expected[e] = (cut, vs.count(cut), kept)
    got = {r.window_end_ms: (r.cut_count, r.tied_actions, r.kept_actions) for r in batch.top_n_ties_at_cut(spark, folder).collect()}
    assert got == expected
    assert all(1 <= k < t for _, t, k in got.values())


def test_index_key_collisions_and_documents(spark, folder, counts):
    top = model.top_n(counts)
    ids = defaultdict(list)
    for (e, a), (v, k) in top.items():
        ids[f"{e}:{v}"].append((k, a))
    expected = {d: (sorted(a for _, a in rows), max(rows)[1]) for d, rows in ids.items() if len(rows) > 1}
    got = {r.doc_id: (list(r.actions), r.surviving_action) for r in batch.index_key_collisions(spark, folder).collect()}
    assert got == expected
    import json

    docs = batch.search_index_documents(spark, folder).collect()
    assert len(docs) == len(top)
    for r in docs:
        v, _ = top[(r.window_end_ms, r.action)]
        assert r.doc_id == f"{r.window_end_ms}:{v}"
        assert json.loads(r.body) == {"time": r.window_end_ms, "id": r.action, "count": v}


def test_share_entries_and_heavy_hitters(spark, folder, counts):
    top = model.top_n(counts)
    totals = Counter()
    for (e, _), v in counts.items():
        totals[e] += v
    for r in batch.action_share_per_window(spark, folder).collect():
        assert abs(r.share - top[(r.window_end_ms, r.action)][0] / totals[r.window_end_ms]) < 1e-12
    ranked_prev = {(e, a) for (e, a) in top}
    expected_entries = {
        (e, a): (k, v, counts.get((e - model.SLIDE, a), 0))
        for (e, a), (v, k) in top.items()
        if (e - model.SLIDE, a) not in ranked_prev
    }
    got_entries = {
        (r.window_end_ms, r.action): (r.rnk, r.request_count, r.prev_request_count)
        for r in batch.top_n_entries(spark, folder).collect()
    }
    assert got_entries == expected_entries
    hh = {(r.window_end_ms, r.action): r.estimated_count for r in batch.heavy_hitter_actions_approx(spark, folder).collect()}
    for (e, a), c in counts.items():
        if c * 100 >= 5 * totals[e]:
            assert (e, a) in hh
        if c * 100 < 4 * totals[e]:
            assert (e, a) not in hh
    for (e, a), est in hh.items():
        assert abs(est - counts[(e, a)]) <= 0.01 * totals[e]


def test_user_and_hourly_rankings(spark, folder, reqs):
    user_counts = model.sliding_counts(reqs, key="user_id")
    got = {(r.window_end_ms, r.user_id): (r.request_count, r.rnk) for r in batch.top_users_per_window(spark, folder).collect()}
    assert got == model.top_n(user_counts)
    hourly = model.sliding_counts(reqs, size=3_600_000, slide=3_600_000)
    got = {(r.window_end_ms, r.action): (r.request_count, r.rnk) for r in batch.top10_hourly_actions(spark, folder).collect()}
    assert got == model.top_n(hourly, n=10)


def test_per_user_and_distinct_users(spark, folder, reqs, counts):
    per_user = defaultdict(list)
    for r in reqs:
        per_user[r["user_id"]].append(r["action"])
    got = {r.user_id: (r.request_count, r.distinct_actions) for r in batch.requests_per_user(spark, folder).collect()}
    assert got == {u: (len(a), len(set(a))) for u, a in per_user.items()}
    users = defaultdict(set)
    for r in reqs:
        for e in model.window_ends(r["event_time_ms"]):
            users[(e, r["action"])].add(r["user_id"])
    exact = {(r.window_end_ms, r.action): (r.request_count, r.distinct_users) for r in batch.distinct_users_per_window(spark, folder).collect()}
    assert exact == {k: (counts[k], len(u)) for k, u in users.items()}
    for r in batch.approx_distinct_users_per_window(spark, folder).collect():
        true = len(users[(r.window_end_ms, r.action)])
        assert abs(r.approx_distinct_users - true) <= max(round(0.05 * true), 0)
        assert 1 <= r.approx_distinct_users <= r.request_count


def _shuffled_bytes(plan) -> int:
    own = plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    return own + sum(_shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size()))


def test_approx_distinct_users_of_many_small_actions(spark):
    """Ten users an action: the estimates are exact and their sketches take little room."""
    actions = 3000
    rows = spark.range(10 * actions).selectExpr(
        f"cast(id % {actions} as string) as action", "id as user_id", "timestamp'2026-06-01 12:05:00' as event_time")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        estimates = windows.approx_distinct_users_per_window(rows)
        got = Counter((r.request_count, r.approx_distinct_users) for r in estimates.collect())
        shuffled = _shuffled_bytes(estimates._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert got == {(10, 10): 3 * actions}
    assert 0 < shuffled < 10_000 * actions


def test_approx_distinct_users_of_a_busy_action(spark):
    """Users who come back in another slide of the window count once."""
    rows = spark.range(60_000).selectExpr(
        "'pay' as action", "id % 20000 as user_id",
        "timestamp'2026-06-01 12:00:00' + make_dt_interval(0, 0, 10 * cast(id div 20000 as int)) as event_time")
    got = windows.approx_distinct_users_per_window(rows).collect()
    assert sorted(r.request_count for r in got) == [20_000, 20_000, 40_000, 40_000, 60_000]
    assert all(abs(r.approx_distinct_users - 20_000) <= 1_000 for r in got)


def test_exchange_pattern_mix(spark, folder):
    mix = defaultdict(lambda: [0, 0, 0])
    for r in model.distinct_records(model.read_rows(folder, "request_log")):
        d = model.decode(r["value"])
        if d["reason"]:
            continue
        p = d["exchange_pattern"]
        slot = 0 if model.is_request(p) else 1 if (p is not None and p.lower() == "response") else 2
        for e in model.window_ends(d["event_time_ms"]):
            mix[e][slot] += 1
    got = {r.window_end_ms: [r.requests, r.responses, r.other] for r in batch.exchange_pattern_mix(spark, folder).collect()}
    assert got == dict(mix)


def test_quantiles_are_values_within_rank_error(spark, folder, counts):
    per_action = defaultdict(list)
    for (e, a), v in counts.items():
        per_action[a].append(v)
    for r in batch.approx_window_count_quantiles(spark, folder).collect():
        vals = sorted(per_action[r.action])
        n = len(vals)
        assert r.windows == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in vals
            slack = max(0.01 * n, 1)
            lo = sum(1 for v in vals if v < got)
            hi = sum(1 for v in vals if v <= got)
            assert lo - slack <= q * n <= hi + slack


def test_path_variants(spark, folder):
    reqs = model.requests(model.read_rows(folder, "request_log"))
    per = defaultdict(lambda: [0, set(), set()])
    for r in reqs:
        per[r["action"]][0] += 1
        per[r["action"]][1].add(r["request_url"])
        per[r["action"]][2].add(model.raw_path(r["request_url"]))
    got = {r.action: (r.requests, r.distinct_urls, r.distinct_paths) for r in batch.action_path_variants(spark, folder).collect()}
    assert got == {a: (n, len(u), len(p)) for a, (n, u, p) in per.items()}


def test_action_rank_history(spark, folder, counts):
    per = defaultdict(list)
    for (e, a), (v, k) in model.top_n(counts).items():
        per[a].append((e, v, k))
    expected = {
        a: (len(rows), sum(1 for _, _, k in rows if k == 1), min(k for _, _, k in rows),
            max(v for _, v, _ in rows), min(e for e, _, _ in rows), max(e for e, _, _ in rows))
        for a, rows in per.items()
    }
    got = {
        r.action: (r.windows_ranked, r.times_first, r.best_rnk, r.max_request_count,
                   r.first_window_end_ms, r.last_window_end_ms)
        for r in batch.action_rank_history(spark, folder).collect()
    }
    assert got == expected


def test_heavy_hitters_when_the_sketch_is_full(spark):
    import random

    from tallyhop.operators import ranking

    # Made-up skewed traffic: many rare actions beside a few busy ones, spread over 6 tasks.
    rng = random.Random(7)
    rows = [(w, f"a{int(rng.paretovariate(0.6))}") for w in (600_000, 1_200_000) for _ in range(20_000)]
    placed = spark.createDataFrame(rows, "window_end_ms bigint, action string").repartition(6)
    got = {(r.window_end_ms, r.action): r.estimated_count for r in ranking.heavy_hitters(placed, tracked=600).collect()}
    true = Counter(rows)
    assert len(true) > 2 * 600
    assert {key for key, c in true.items() if c >= 0.05 * 20_000} <= set(got)
    assert all(true[key] >= 0.04 * 20_000 and abs(est - true[key]) <= 0.01 * 20_000 for key, est in got.items())


def test_user_sessions(spark, folder):
    by_user = {}
    for r in model.requests(model.read_rows(folder, "request_log")):
        by_user.setdefault(r["user_id"], []).append((r["event_time_ms"], r["action"]))
    expected = {}
    for user, requests in by_user.items():
        session = []
        for at, action in sorted(requests):
            if session and at - session[-1][0] > 1_800_000:
                session = []
            session.append((at, action))
            expected[user, session[0][0]] = (at, len(session), len({a for _, a in session}))
    rows = batch.user_sessions(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {(r.user_id, r.session_start_ms): (r.session_end_ms, r.request_count, r.distinct_actions) for r in rows} == expected


def test_session_ends_after_the_gap(spark):
    # Made-up requests 30 minutes apart, then one a millisecond later than that.
    from pyspark.sql import functions as F

    from tallyhop.operators import windows

    times = [0, 1_800_000, 3_600_001]
    df = spark.createDataFrame([(1, "a", t) for t in times], "user_id long, action string, event_time_ms long")
    got = windows.user_sessions(df.withColumn("event_time", F.timestamp_millis("event_time_ms"))).collect()
    assert sorted((r.session_start_ms, r.request_count) for r in got) == [(0, 2), (3_600_001, 1)]
