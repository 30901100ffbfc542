"""Per-row watermarks, record-level quality views and store encoders."""

from __future__ import annotations

import json
import os
import re
import subprocess
import sys
from collections import Counter, defaultdict

import model
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tallyhop.operators import parse
from tallyhop.plans import batch
from tallyhop.sinks import documents, publish, stores


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, odd_dir, sf_dir):
    return odd_dir if request.param == "odd" else sf_dir


def _arrival_walk(reqs):
    """Brute force: each row's watermark from the rows that arrived before it."""
    ordered = sorted(reqs, key=lambda r: (r["kafka_timestamp"], r["kafka_partition"], r["kafka_offset"]))
    running = None
    out = []
    for r in ordered:
        wm = None if running is None else running - 10_000
        out.append((r, wm))
        running = r["event_time_ms"] if running is None else max(running, r["event_time_ms"])
    return out, running - 10_000


def test_late_rows_and_late_aware_counts(spark, folder):
    reqs = model.requests(model.read_rows(folder, "request_log"))
    walked, final = _arrival_walk(reqs)
    late = {}
    counted = Counter()
    for r, wm in walked:
        ends = model.window_ends(r["event_time_ms"])
        missed = [e for e in ends if wm is not None and e <= wm]
        if missed:
            late[(r["kafka_partition"], r["kafka_offset"])] = (r["action"], r["event_time_ms"], wm, len(missed))
        for e in ends:
            if (wm is None or e > wm) and e <= final:
                counted[(e, r["action"])] += 1
    got = {
        (r.kafka_partition, r.kafka_offset): (r.action, r.event_time_ms, r.watermark_ms, r.late_windows)
        for r in batch.late_row_audit(spark, folder).collect()
    }
    assert got == late
    got_counts = {(r.window_end_ms, r.action): r.request_count for r in batch.late_aware_window_count(spark, folder).collect()}
    assert got_counts == dict(counted)


def test_watermark_by_arrival_minute(spark, folder):
    reqs = model.requests(model.read_rows(folder, "request_log"))
    walked, _ = _arrival_walk(reqs)
    per = defaultdict(lambda: [0, None, 0])
    for r, wm in walked:
        m = r["kafka_timestamp"].replace(second=0, microsecond=0)
        per[m][0] += 1
        per[m][1] = r["event_time_ms"] if per[m][1] is None else max(per[m][1], r["event_time_ms"])
        if wm is not None and model.window_ends(r["event_time_ms"])[0] <= wm:
            per[m][2] += 1
    running = None
    expected = {}
    for m in sorted(per):
        running = per[m][1] if running is None else max(running, per[m][1])
        expected[m.replace(tzinfo=None)] = (per[m][0], running, running - 10_000, per[m][2])
    got = {
        r.arrival_minute.replace(tzinfo=None): (r.rows_arrived, r.max_event_time_ms, r.watermark_ms, r.late_rows)
        for r in batch.watermark_by_arrival_minute(spark, folder).collect()
    }
    assert got == expected


def test_landing_duplicates_and_repeated_bodies(spark, folder):
    rows = model.read_rows(folder, "request_log")
    keys = Counter((r["topic"], r["kafka_partition"], r["kafka_offset"]) for r in rows)
    got = {(r.topic, r.kafka_partition, r.kafka_offset): r.copies for r in batch.landing_duplicates(spark, folder).collect()}
    assert got == {k: n for k, n in keys.items() if n > 1}
    bodies = defaultdict(set)
    for r in model.distinct_records(rows):
        if r["value"] is not None:
            bodies[r["value"]].add((r["kafka_partition"], r["kafka_offset"]))
    expected = {v: (len(ks), len({p for p, _ in ks})) for v, ks in bodies.items() if len(ks) > 1}
    got = {r.value: (r.records, r.partitions) for r in batch.repeated_bodies(spark, folder).collect()}
    assert got == expected


def test_parse_error_summary(spark, folder):
    c = Counter()
    for r in model.distinct_records(model.read_rows(folder, "request_log")):
        reason = model.decode(r["value"])["reason"]
        if reason:
            c[(r["kafka_timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None), reason)] += 1
    got = {(r.arrival_hour.replace(tzinfo=None), r.reason): r.records for r in batch.parse_error_summary(spark, folder).collect()}
    assert got == dict(c)


def test_consumer_lag(spark, folder):
    ends = {}
    for name in ("request_log", "request_log_wrapped"):
        for r in model.read_rows(folder, name):
            k = (r["topic"], r["kafka_partition"])
            ends[k] = max(ends.get(k, -1), r["kafka_offset"] + 1)
    last = {}
    for r in model.read_rows(folder, "consumer_offsets"):
        k = (r["group_id"], r["topic"], r["kafka_partition"])
        cand = (r["commit_time"], r["committed_offset"])
        if k not in last or cand > last[k]:
            last[k] = cand
    expected = {}
    for (g, t, p), (ts, off) in last.items():
        end = ends.get((t, p), 0)
        expected[(g, t, p)] = (off, end, end - max(off, 0))
    got = {(r.group_id, r.topic, r.kafka_partition): (r.committed_offset, r.end_offset, r.lag)
           for r in batch.consumer_lag(spark, folder).collect()}
    assert got == expected


def test_publish_round_trip(spark, folder):
    messages = batch.sink_json_publish(spark, folder)
    assert messages.where(F.col("msg_key").isNotNull()).count() == 0
    records = messages.select(
        F.lit("out").alias("topic"),
        F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.current_timestamp().alias("kafka_timestamp"),
        "msg_key",
        "value",
    )
    back = parse.parse_requests(records).select("user_id", "action", "exchange_pattern", "event_time_ms")
    original = batch.filter_requests(spark, folder).select("user_id", "action", "exchange_pattern", "event_time_ms")
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_publish_odd_actions(spark):
    # Made-up actions that a plain URL would change: spaces, slashes, '+', '%', ':', Unicode, empty.
    actions = ["a b", "x%2Fy", "pay+v2", "100%", "a:b", "caféPay", "", "q?x", "f#g", "{x}", "trailing "]
    rows = [(7, a, "request", 1780301103000) for a in actions]
    df = spark.createDataFrame(rows, "user_id bigint, action string, exchange_pattern string, event_time_ms bigint")
    msgs = publish.encode_messages(df).select(
        F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"), F.current_timestamp().alias("kafka_timestamp"),
        "msg_key", "value")
    back = sorted(r.action for r in parse.parse_requests(msgs).collect())
    assert back == sorted(actions)
    urls = {json.loads(json.loads(r.value)["jsonContent"])["requestUrl"] for r in msgs.collect()}
    assert {"a%20b", "x%252Fy", "pay+v2", "100%25", "a%3Ab", "caféPay", "", "q%3Fx", "f%23g",
            "%7Bx%7D", "trailing%20"} == urls
    payload = json.loads(json.loads(msgs.first().value)["jsonContent"])
    assert payload["time"] == "2026-06-01 08:05:03"


def test_index_backfill(spark, folder):
    snapshot = {r["doc_id"]: r for r in model.read_rows(folder, "index_docs")}
    counts = model.sliding_counts(model.requests(model.read_rows(folder, "request_log")))
    top = model.top_n(counts)
    writes = defaultdict(list)
    for (e, a), (v, k) in top.items():
        writes[f"{e}:{v}"].append((k, a, e, v))
    got = {r.doc_id: r for r in batch.ranking_index_backfill(spark, folder).collect()}
    assert set(got) == set(snapshot) | set(writes)
    for doc_id, r in got.items():
        if doc_id in writes:
            k, a, e, v = max(writes[doc_id])
            prior = snapshot[doc_id]["doc_version"] if doc_id in snapshot else 0
            assert (r.index_name, r.doc_type, r.doc_time, r.doc_action, r.doc_count, r.doc_version) == (
                "api-monitor", None, e, a, v, prior + len(writes[doc_id]))
        else:
            s = snapshot[doc_id]
            assert (r.doc_action, r.doc_count, r.doc_version, r.indexed_at.replace(tzinfo=None)) == (
                s["doc_action"], s["doc_count"], s["doc_version"], s["indexed_at"].replace(tzinfo=None))


def test_hash_upsert_is_idempotent(spark):
    # Made-up store and ranked rows.
    store = spark.createDataFrame(
        [("api-monitor", "1000a", "5"), ("api-monitor", "1000b", "n/a"), ("api-monitor-v0", "1000a", "9")],
        "hash_key string, field string, value string")
    ranked = spark.createDataFrame([(1000, "a", 7, 1), (1000, "c", 2, 2)],
                                   "window_end_ms bigint, action string, request_count bigint, rnk bigint")
    once = documents.upsert_hash(store, documents.hash_entries(ranked))
    twice = documents.upsert_hash(once, documents.hash_entries(ranked))
    expected = {("api-monitor", "1000a"): "7", ("api-monitor", "1000b"): "n/a",
                ("api-monitor-v0", "1000a"): "9", ("api-monitor", "1000c"): "2"}
    assert {(r.hash_key, r.field): r.value for r in once.collect()} == expected
    assert {(r.hash_key, r.field): r.value for r in twice.collect()} == expected


def test_bulk_lines_through_partition_writer(spark, odd_dir, tmp_path):
    out = str(tmp_path)

    def factory():
        def send(rows):
            import uuid

            with open(os.path.join(out, uuid.uuid4().hex), "w") as fh:
                for r in rows:
                    fh.write(r.bulk_lines + "\n")

        return send

    stores.write_partitions(batch.search_index_bulk_actions(spark, odd_dir), factory)
    sent = []
    for name in sorted(os.listdir(out)):
        with open(os.path.join(out, name)) as fh:
            lines = fh.read().splitlines()
        for action, body in zip(lines[0::2], lines[1::2]):
            meta = json.loads(action)["index"]
            assert meta["_index"] == "api-monitor" and "_type" not in meta
            sent.append((meta["_id"], json.dumps(json.loads(body), sort_keys=True)))
    docs = [(r.doc_id, json.dumps(json.loads(r.body), sort_keys=True))
            for r in batch.search_index_documents(spark, odd_dir).collect()]
    assert sorted(sent) == sorted(docs)


def test_partition_writer_chunks(spark, tmp_path):
    out = str(tmp_path)
    df = spark.range(0, 25, numPartitions=1).withColumnRenamed("id", "n")

    def factory():
        def send(rows):
            import uuid

            rows = list(rows)
            with open(os.path.join(out, uuid.uuid4().hex), "w") as fh:
                fh.write(str(len(rows)))

        return send

    stores.write_partitions(df, factory, stores.RequestLimits(rows=10))
    sizes = sorted(int(open(os.path.join(out, f)).read()) for f in os.listdir(out))
    assert sizes == [5, 10, 10]


def test_late_rows_per_partition(spark, folder):
    reqs = model.requests(model.read_rows(folder, "request_log"))
    walked, _ = _arrival_walk(reqs)
    per = defaultdict(lambda: [0, 0, None])
    for r, wm in walked:
        k = (r["kafka_partition"], r["kafka_timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None))
        per[k][0] += 1
        if wm is not None and model.window_ends(r["event_time_ms"])[0] <= wm:
            per[k][1] += 1
            behind = wm - r["event_time_ms"]
            per[k][2] = behind if per[k][2] is None else max(per[k][2], behind)
    got = {(r.kafka_partition, r.arrival_hour.replace(tzinfo=None)): [r.rows_arrived, r.late_rows, r.max_behind_ms]
           for r in batch.late_rows_per_partition(spark, folder).collect()}
    assert got == {k: v for k, v in per.items()}


def test_publish_writes_one_message_per_line(spark, odd_dir, tmp_path):
    messages = batch.sink_json_publish(spark, odd_dir)
    out = os.path.join(str(tmp_path), "topic")
    publish.publish(messages, "api-request-log", path=out)
    lines = spark.read.text(out)
    records = lines.select(
        F.lit("api-request-log").alias("topic"), F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"), F.current_timestamp().alias("kafka_timestamp"),
        F.lit(None).cast("string").alias("msg_key"), F.col("value"))
    back = parse.parse_requests(records).select("user_id", "action", "exchange_pattern", "event_time_ms")
    original = batch.filter_requests(spark, odd_dir).select("user_id", "action", "exchange_pattern", "event_time_ms")
    assert lines.count() == original.count()
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


CONSOLE_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from tallyhop.sinks import stores

spark = (
    SparkSession.builder.master("local[3]")
    .config("spark.ui.enabled", "false")
    .config("spark.sql.shuffle.partitions", "4")
    .config("spark.ui.showConsoleProgress", "false")
    .getOrCreate()
)
# Made-up ranked rows: three windows of three actions, and one with no action.
rows = [(end, action, n, rnk) for end in (600000, 1200000, 1800000)
        for rnk, (action, n) in enumerate([("list", 9), ("detail", 5), ("a b", 2)], start=1)]
rows.append((2400000, None, 1, 1))
df = spark.createDataFrame(rows, "window_end_ms long, action string, request_count long, rnk int").repartition(3)
stores.print_rows(df, ["window_end_ms", "rnk"], "ranked", by=["window_end_ms"])
stores.print_rows(df, ["window_end_ms", "rnk"], "plain")
spark.stop()
"""


def test_console_sink_prints_every_row_on_the_executors(tmp_path):
    """Rows are printed by the tasks (into executor logs), not returned to the
    driver's Python stdout; each row appears once, and with ``by`` each
    window's rows come out together, in rank order, from one task."""
    script = tmp_path / "console.py"
    script.write_text(CONSOLE_SCRIPT)
    # The child starts its own JVM: without this it would attach to the
    # gateway of a session already open in this process.
    env = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY_")}
    env["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, str(script)], capture_output=True, text=True, env=env, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "> window_end_ms=" not in done.stdout
    printed = re.findall(r"(ranked|plain) \[(\d+)\]> (.*)", done.stderr)
    for label in ("ranked", "plain"):
        bodies = [body for lab, _, body in printed if lab == label]
        assert len(bodies) == 10, bodies
        assert any("action=None" in body for body in bodies)
        assert any("action=a b" in body for body in bodies)
    by_window = defaultdict(list)
    for label, task, body in printed:
        if label == "ranked":
            fields = dict(part.split("=", 1) for part in body.split(", "))
            by_window[fields["window_end_ms"]].append((task, int(fields["rnk"])))
    for entries in by_window.values():
        assert len({task for task, _ in entries}) == 1
        assert [r for _, r in entries] == sorted(r for _, r in entries)
    assert stores.format_row("t [0]", Row(a=1, b=None)) == "t [0]> a=1, b=None"
