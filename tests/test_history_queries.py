"""Forecast and anomaly jobs: brute force of their definitions, held-out accuracy."""

from __future__ import annotations

import math
from collections import defaultdict

import model
import pytest
from pyspark.sql import functions as F

from tallyhop.operators.forecast import DAY_MS, closed_windows, forecast_counts, window_anomalies
from tallyhop.plans import batch


@pytest.fixture(scope="module")
def counts(sf_dir):
    return model.sliding_counts(model.requests(model.read_rows(sf_dir, "request_log")))


def _forecast_model(counts, horizon=6, recent=6, weight=0.5):
    last = max(e for e, _ in counts) - 3 * model.SLIDE  # the last three windows are still filling
    counts = {key: v for key, v in counts.items() if key[0] <= last}
    lo = min(e for e, _ in counts)
    hi = max(e for e, _ in counts)
    slot_sum = defaultdict(int)
    recent_sum = defaultdict(int)
    actions = set()
    for (e, a), v in counts.items():
        actions.add(a)
        slot_sum[(a, e % DAY_MS)] += v
        if e > hi - recent * model.SLIDE:
            recent_sum[a] += v
    out = {}
    for a in actions:
        for step in range(1, horizon + 1):
            e = hi + step * model.SLIDE
            slot = e % DAY_MS
            first = lo + (slot - lo) % DAY_MS
            days = (hi - first) // DAY_MS + 1 if first <= hi else 0
            seasonal = slot_sum[(a, slot)] / days if days else 0.0
            rec = recent_sum[a] / recent
            out[(a, e)] = weight * seasonal + (1 - weight) * rec
    return out


def test_forecast_matches_definition(spark, sf_dir, counts):
    expected = _forecast_model(counts)
    got = {(r.action, r.window_end_ms): r.forecast_count for r in batch.action_traffic_forecast(spark, sf_dir).collect()}
    assert set(got) == set(expected)
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-9, abs_tol=1e-9) for k in got)


def test_forecast_beats_flat_mean_on_held_out_windows(spark, sf_dir):
    counts = batch.sliding_window_count(spark, sf_dir)
    hi = counts.agg(F.max("window_end_ms")).first()[0]
    cut = hi - 6 * 600_000
    history = counts.where(F.col("window_end_ms") <= cut)
    future = {(r.action, r.window_end_ms): r.request_count for r in counts.where(F.col("window_end_ms") > cut).collect()}
    hist_rows = history.collect()
    n_windows = len({r.window_end_ms for r in hist_rows})
    mean = defaultdict(float)
    for r in hist_rows:
        mean[r.action] += r.request_count / n_windows
    busiest = sorted(mean, key=mean.get, reverse=True)[:10]
    fc = {(r.action, r.window_end_ms): r.forecast_count for r in forecast_counts(history).collect()}
    err_fc = err_mean = 0.0
    for a in busiest:
        for step in range(1, 7):
            e = cut + step * 600_000
            actual = future.get((a, e), 0)
            err_fc += abs(fc[(a, e)] - actual)
            err_mean += abs(mean[a] - actual)
    assert err_fc <= err_mean


def _series(spark, **actions):
    """Made-up counts: per action, a list with one count per window (0: no row)."""
    rows = [((i + 1) * 600_000, a, c) for a, series in actions.items() for i, c in enumerate(series) if c]
    return spark.createDataFrame(rows, "window_end_ms bigint, action string, request_count bigint")


def test_anomalies_on_made_up_series(spark):
    counts = _series(
        spark,
        flat=[50] * 300,
        burst=[50] * 150 + [120] + [50] * 149,
        outage=[50] * 150 + [0] * 60 + [50] * 90,
        gone=[50] * 290 + [0] * 10,
        new=[0] * 200 + [80] * 5 + [0] * 95,
        rare=([1] + [0] * 9) * 30,
    )
    flagged = defaultdict(list)
    for r in window_anomalies(counts).collect():
        flagged[r.action].append((r.window_end_ms // 600_000 - 1, r.direction))
    assert flagged["burst"] == [(150, "spike")]
    assert (150, "drop") in flagged["outage"] and all(150 <= at < 210 for at, kind in flagged["outage"] if kind == "drop")
    assert sorted(flagged["gone"]) == [(at, "drop") for at in range(290, 300)]
    assert (200, "spike") in flagged["new"]
    assert "flat" not in flagged and "rare" not in flagged


def test_partly_filled_windows_do_not_lower_the_forecast(spark):
    counts = _series(spark, steady=[60] * 297 + [45, 24, 10])
    assert all(r.forecast_count == 60 for r in forecast_counts(closed_windows(counts)).collect())


def test_anomalies_run_over_the_log(spark, sf_dir, counts):
    for r in batch.window_count_anomalies(spark, sf_dir).collect():
        assert r.request_count == counts.get((r.window_end_ms, r.action), 0)
        assert r.direction == ("spike" if r.request_count > r.baseline_mean else "drop")
