"""Latency, routes, archive, index migration and late rows against brute-force Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from urllib.parse import unquote

import model
import pytest

from tallyhop.plans import batch
from tallyhop.settings import new_run_dir
from tallyhop.sinks.archive import RequestArchive
from tallyhop.sources import topics
from tallyhop.streaming import jobs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, odd_dir, sf_dir):
    return odd_dir if request.param == "odd" else sf_dir


@pytest.fixture(scope="module")
def reqs(folder):
    return model.requests(model.read_rows(folder, "request_log"))


def _rows(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_latency_percentiles(spark, folder, reqs):
    costs = defaultdict(list)
    for r in reqs:
        if r["cost_ms"] is not None:
            for end in model.window_ends(r["event_time_ms"]):
                costs[(end, r["action"])].append(r["cost_ms"])
    expected = set()
    for key, values in costs.items():
        values.sort()
        expected.add((*key, len(values), *(values[math.ceil(p * len(values) / 100) - 1] for p in (50, 90, 99))))
    assert _rows(batch.action_latency_percentiles(spark, folder)) == expected


def test_route_catalog(spark, folder, reqs):
    routes = defaultdict(list)
    for r in reqs:
        parts = [p for p in unquote(model.raw_path(r["request_url"]), errors="replace").split("/") if p]
        digits = set("0123456789")
        routes["/" + "/".join("{id}" if set(p) <= digits else p for p in parts)].append(r)
    expected = {
        (route, len(rs), len({r["action"] for r in rs}), len({r["user_id"] for r in rs}),
         min(r["event_time_ms"] for r in rs), max(r["event_time_ms"] for r in rs))
        for route, rs in routes.items()
    }
    assert _rows(batch.api_route_catalog(spark, folder)) == expected


def test_archive_of_both_topics(spark, folder):
    expected, rejected = set(), set()
    for table in ("request_log", "request_log_wrapped"):
        for r in model.distinct_records(model.read_rows(folder, table)):
            key = (r["topic"], r["kafka_partition"], r["kafka_offset"])
            found = [(depth, d) for depth in (1, 2) if (d := model.decode(r["value"], depth))["reason"] is None]
            if not found:
                rejected.add(key)
                continue
            depth, d = found[0]
            date = dt.datetime.fromtimestamp(d["event_time_ms"] / 1000, dt.timezone.utc).date()
            expected.add((*key, date, d["event_time_ms"], d["user_id"], d["action"], d["exchange_pattern"], depth))
    assert _rows(batch.request_archive_job(spark, folder)) == expected

    archive = RequestArchive(spark, new_run_dir(spark, "test-archive"))
    log = topics.read_records(spark, folder)
    archive.add(log.where("kafka_offset < 50"))
    archive.add(log.unionByName(topics.read_records(spark, folder, "request_log_wrapped")))
    assert archive.requests().count() == len(expected)
    bad = archive.rejected().collect()
    assert len(bad) == len(rejected) and {tuple(r)[:3] for r in bad} == rejected
    assert all(r.reason for r in bad)


def test_index_migration(spark, folder, reqs):
    expected = {(e, a): (v, "log") for (e, a), (v, _) in model.top_n(model.sliding_counts(reqs)).items()}
    ranked = {e for e, _ in expected}
    latest = {}
    for r in model.read_rows(folder, "index_docs"):
        pair = (r["doc_time"], r["doc_action"])
        if None not in pair and pair[0] not in ranked:
            latest[pair] = max(latest.get(pair, ()), (r["indexed_at"], r["doc_count"]))
    expected |= {pair: (count, "index") for pair, (_, count) in latest.items()}
    for r in model.read_rows(folder, "kv_hash"):
        field, count = r["field"] or "", model.user_id(r["value"])
        if r["hash_key"] != "api-monitor" or count is None or len(field) < 13 or not set(field[:13]) <= set("0123456789"):
            continue
        pair = (int(field[:13]), field[13:])
        if pair[0] not in ranked and pair not in latest:
            expected[pair] = (max(count, expected.get(pair, (count,))[0]), "hash")
    got = _rows(batch.search_index_migration_job(spark, folder))
    assert got == {(f"{e}:{a}", e, a, v, source) for (e, a), (v, source) in expected.items()}


def test_late_rows_of_six_hour_batches(spark, folder, reqs):
    batches = defaultdict(list)
    for r in reqs:
        arrived = r["kafka_timestamp"]
        batches[(arrived.date(), arrived.hour // 6)].append(r)
    expected, highest = set(), None
    for _, rows in sorted(batches.items()):
        for r in rows if highest is not None else []:
            late = sum(end <= highest - 10_000 for end in model.window_ends(r["event_time_ms"]))
            if late:
                expected.add((r["kafka_partition"], r["kafka_offset"], r["action"], r["event_time_ms"], highest - 10_000, late))
        highest = max([r["event_time_ms"] for r in rows] + ([highest] if highest is not None else []))
    got = _rows(jobs.stream_late_row_side_output(spark, folder))
    assert got == expected
    every = {(r.kafka_partition, r.kafka_offset): r for r in batch.late_row_audit(spark, folder).collect()}
    assert all(every[row[:2]].watermark_ms >= row[4] and every[row[:2]].late_windows >= row[5] for row in got)
