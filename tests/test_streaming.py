"""Streaming jobs: stepped arrival, restart from checkpoint, whole-table replay.

Records here are made up for the test: enveloped payloads landed as one
Parquet file per step into a watched folder.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from datetime import datetime, timezone

import model
from pyspark.sql import functions as F

from tallyhop.operators import lateness, parse
from tallyhop.settings import new_run_dir
from tallyhop.sources import topics as T
from tallyhop.streaming import jobs

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _record(offset, time_text, action, pattern="request", user="7"):
    payload = {"time": time_text, "requestUrl": f"https://api.example.com/v1/{action}",
               "userId": user, "exchangePattern": pattern}
    return ("t", 0, offset, BASE, None, json.dumps({"jsonContent": json.dumps(payload)}))


class Landing:
    """A watched folder; each ``land`` call adds one file."""

    def __init__(self, spark):
        self.spark = spark
        self.path = tempfile.mkdtemp(prefix="landing-")
        self.step = 0
        self.offset = 0

    def land(self, rows):
        recs = []
        for row in rows:
            recs.append(_record(self.offset, *row) if len(row) > 1 else row[0])
            self.offset += 1
        self.step += 1
        df = self.spark.createDataFrame(recs, T.RECORD_SCHEMA)
        df.coalesce(1).write.parquet(os.path.join(self.path, f"step={self.step:03d}"))

    def stream(self):
        return T.stream_records(self.spark, os.path.join(self.path, "*"))


def _ranked_rows(job):
    return {(r.window_end_ms, r.action): (r.request_count, r.rnk) for r in job.ranked().collect()}


def _ms(hhmm):
    h, m = hhmm.split(":")
    return int(BASE.timestamp() * 1000) + (int(h) * 60 + int(m)) * 60_000


def test_stepped_stream(spark):
    landing = Landing(spark)
    job = jobs.RankingJob(spark, new_run_dir(spark, "test-stepped"), console=False)
    steps = [
        [("2024-01-01 00:01:00", "a"), ("2024-01-01 00:02:00", "a"), ("2024-01-01 00:03:00", "b")],
        [("2024-01-01 00:10:09", "c")],
        [("2024-01-01 00:09:59", "b")],
        [("2024-01-01 00:10:10", "c")],
        [("2024-01-01 00:05:00", "d")],
        [("2024-01-01 00:40:10", "a")],
        [("2024-01-01 00:06:00", "e")],
        [("2024-01-01 02:00:00", "z")],
    ]
    seen = {}
    emitted_after = []
    for rows in steps:
        landing.land(rows)
        job.run(landing.stream())
        now = _ranked_rows(job)
        emitted_after.append({k: v for k, v in now.items() if k not in seen})
        assert all(now[k] == v for k, v in seen.items())
        seen = now
    assert emitted_after[0] == emitted_after[1] == emitted_after[2] == {}
    assert emitted_after[3] == {(_ms("00:10"), "a"): (2, 1), (_ms("00:10"), "b"): (2, 2)}
    assert emitted_after[4] == {}
    assert emitted_after[5] == {
        (_ms("00:20"), "a"): (2, 1), (_ms("00:20"), "b"): (2, 2), (_ms("00:20"), "c"): (2, 3),
        (_ms("00:30"), "a"): (2, 1), (_ms("00:30"), "b"): (2, 2), (_ms("00:30"), "c"): (2, 3),
        (_ms("00:40"), "c"): (2, 1),
    }
    assert emitted_after[6] == {}
    assert emitted_after[7] == {
        (_ms("00:50"), "a"): (1, 1), (_ms("01:00"), "a"): (1, 1), (_ms("01:10"), "a"): (1, 1),
    }


def test_quarantine_and_copies_in_stream(spark):
    landing = Landing(spark)
    good = _record(0, "2024-01-01 00:01:00", "a")
    landing.offset = 1
    landing.land([(good,), (good,), ("2024-01-01 00:40:00", "b"), ("2024-02-30 00:00:00", "c")])
    job = jobs.RankingJob(spark, new_run_dir(spark, "test-quarantine"), console=False)
    job.run(landing.stream())
    assert _ranked_rows(job)[(_ms("00:10"), "a")] == (1, 1)
    assert {(r.kafka_offset, r.reason) for r in job.quarantine().collect()} == {(4, "bad_time")}


def test_restart_counts_late_rows_only_in_open_windows(spark):
    landing = Landing(spark)
    job = jobs.RankingJob(spark, new_run_dir(spark, "test-restart"), console=False)
    landing.land([("2024-01-01 00:01:00", "a"), ("2024-01-01 00:25:00", "b")])
    job.run(landing.stream())
    first = _ranked_rows(job)
    # Watermark 00:24:50 closes the windows ending 00:10 and 00:20.
    assert first == {(_ms("00:10"), "a"): (1, 1), (_ms("00:20"), "a"): (1, 1)}
    # Restart on the same checkpoint: 00:02 is late for those two windows only.
    landing.land([("2024-01-01 00:02:00", "a"), ("2024-01-01 01:00:00", "c")])
    job.run(landing.stream())
    final = _ranked_rows(job)
    assert final == {
        (_ms("00:10"), "a"): (1, 1), (_ms("00:20"), "a"): (1, 1),
        (_ms("00:30"), "a"): (2, 1), (_ms("00:30"), "b"): (1, 2),
        (_ms("00:40"), "b"): (1, 1), (_ms("00:50"), "b"): (1, 1),
    }
    assert len(job.ranked().collect()) == len(final)


def test_ranking_job_equals_batch_ranking_up_to_final_watermark(spark, odd_dir):
    reqs = model.requests(model.read_rows(odd_dir, "request_log"))
    final = max(r["event_time_ms"] for r in reqs) - 10_000
    expected = {k: v for k, v in model.top_n(model.sliding_counts(reqs)).items() if k[0] <= final}
    got = {(r.window_end_ms, r.action): (r.request_count, r.rnk) for r in jobs.stream_top_n(spark, odd_dir).collect()}
    assert got == expected


def test_sql_job_and_dump(spark, odd_dir):
    reqs = model.requests(model.read_rows(odd_dir, "request_log_wrapped"), depth=2)
    final = max(r["event_time_ms"] for r in reqs) - 10_000
    expected = {k: v for k, v in model.sliding_counts(reqs).items() if k[0] <= final}
    rows = jobs.api_hop_count_sql_job(spark, odd_dir).collect()
    assert all(r.is_add for r in rows)
    assert {(int(r.end_window.timestamp() * 1000), r.action): r.total for r in rows} == expected
    dump = {(r.kafka_partition, r.kafka_offset): r.json_content for r in jobs.topic_dump_job(spark, odd_dir).collect()}
    expected_dump = {}
    for r in model.distinct_records(model.read_rows(odd_dir, "request_log_wrapped")):
        try:
            env = json.loads(r["value"]) if r["value"] is not None else None
        except ValueError:
            env = None
        if isinstance(env, dict):
            expected_dump[(r["kafka_partition"], r["kafka_offset"])] = env.get("jsonContent")
    assert set(dump) == set(expected_dump)
    for k, text in dump.items():
        want = expected_dump[k]
        if isinstance(want, str) or want is None:
            assert text == want
        else:
            assert json.loads(text) == want


def test_source_raw_log_reads_each_record_once(spark, odd_dir):
    rows = model.distinct_records(model.read_rows(odd_dir, "request_log"))
    got = jobs.source_raw_log(spark, odd_dir).collect()
    assert len(got) == len(rows)
    assert {(r.kafka_partition, r.kafka_offset, r.value) for r in got} == {
        (r["kafka_partition"], r["kafka_offset"], r["value"]) for r in rows}


def test_stream_window_counts(spark, odd_dir):
    reqs = model.requests(model.read_rows(odd_dir, "request_log"))
    final = max(r["event_time_ms"] for r in reqs) - 10_000
    expected = {k: v for k, v in model.sliding_counts(reqs).items() if k[0] <= final}
    rows = jobs.stream_window_counts(spark, odd_dir).collect()
    got = {(r.window_end_ms, r.action): r.request_count for r in rows}
    assert len(rows) == len(got)
    assert got == expected


def test_ranking_kv_job_store(spark, odd_dir):
    reqs = model.requests(model.read_rows(odd_dir, "request_log"))
    final = max(r["event_time_ms"] for r in reqs) - 10_000
    store = {(r["hash_key"], r["field"]): r["value"] for r in model.read_rows(odd_dir, "kv_hash")}
    for (e, a), (v, _) in model.top_n(model.sliding_counts(reqs)).items():
        if e <= final:
            store[("api-monitor", f"{e}{a}")] = str(v)
    rows = jobs.api_ranking_kv_job(spark, odd_dir).collect()
    got = {(r.hash_key, r.field): r.value for r in rows}
    assert len(rows) == len(got)
    assert got == store


def test_late_rows_are_reported(spark):
    landing = Landing(spark)
    job = jobs.RankingJob(spark, new_run_dir(spark, "test-late-metric"), console=False)
    landing.land([("2024-01-01 00:01:00", "a"), ("2024-01-01 02:00:00", "b")])
    job.run(landing.stream())
    landing.land([(f"2024-01-01 00:0{k}:00", "a") for k in range(2, 7)])
    job.run(landing.stream())
    assert job.late_entries_dropped == 5 * 3  # five rows, each too late for its three windows


def test_copies_count_once_however_late_they_land(spark):
    landing = Landing(spark)
    job = jobs.RankingJob(spark, new_run_dir(spark, "test-late-copy"), console=False)
    landing.land([("2024-01-01 00:01:00", "a")])
    job.run(landing.stream())
    spark.read.parquet(os.path.join(landing.path, "step=001")).write.parquet(os.path.join(landing.path, "step=002"))
    landing.step += 1
    job.run(landing.stream())
    landing.land([("2024-01-01 02:00:00", "b")])
    job.run(landing.stream())
    counts = [r.request_count for r in job.ranked().collect() if r.action == "a"]
    assert counts == [1, 1, 1]


def test_stream_reads_tables_stored_as_folders(spark, odd_dir, tmp_path):
    folder = str(tmp_path)
    spark.read.parquet(os.path.join(odd_dir, "request_log.parquet")).repartition(3).write.parquet(
        os.path.join(folder, "request_log.parquet"))
    rows = model.distinct_records(model.read_rows(odd_dir, "request_log"))
    got = jobs.source_raw_log(spark, folder).collect()
    assert len(got) == len(rows)


def test_ranking_job_sends_bulk_lines_to_a_client(spark, tmp_path):
    out = str(tmp_path)

    def client():
        def send(rows):
            import uuid

            with open(os.path.join(out, uuid.uuid4().hex), "w") as fh:
                for r in rows:
                    fh.write(r.bulk_lines + "\n")

        return send

    landing = Landing(spark)
    landing.land([("2024-01-01 00:01:00", "a"), ("2024-01-01 00:02:00", "b"), ("2024-01-01 00:45:00", "c")])
    job = jobs.RankingJob(spark, new_run_dir(spark, "test-bulk"), console=False, index_client=client)
    job.run(landing.stream())
    ids = []
    for name in os.listdir(out):
        with open(os.path.join(out, name)) as fh:
            lines = fh.read().splitlines()
        ids += [json.loads(a)["index"]["_id"] for a in lines[0::2]]
    assert sorted(ids) == sorted(f"{r.window_end_ms}:{r.request_count}" for r in job.ranked().collect())


def test_continuous_mode_ranks_new_files(spark):
    landing = Landing(spark)
    landing.land([("2024-01-01 00:01:00", "a")])
    job = jobs.RankingJob(spark, new_run_dir(spark, "test-continuous"), console=False)
    queries = job.start(landing.stream(), interval="1 second")
    try:
        landing.land([("2024-01-01 00:45:00", "b")])
        for q in queries:
            q.catch_up()
    finally:
        for q in queries:
            q.stop()
    assert _ranked_rows(job)[(_ms("00:10"), "a")] == (1, 1)


def test_search_index_after_the_ranking_job(spark, odd_dir):
    reqs = model.requests(model.read_rows(odd_dir, "request_log"))
    final = max(r["event_time_ms"] for r in reqs) - 10_000
    snapshot = {r["doc_id"]: r for r in model.read_rows(odd_dir, "index_docs")}
    writes = {}
    for (e, a), (v, k) in model.top_n(model.sliding_counts(reqs)).items():
        if e <= final:
            writes.setdefault(f"{e}:{v}", []).append((k, a, e, v))
    got = {r.doc_id: r for r in jobs.sink_search_index(spark, odd_dir).collect()}
    assert set(got) == set(snapshot) | set(writes)
    for doc_id, rows in writes.items():
        k, a, e, v = max(rows)
        prior = snapshot[doc_id]["doc_version"] if doc_id in snapshot else 0
        r = got[doc_id]
        assert (r.doc_action, r.doc_count, r.doc_time, r.doc_version) == (a, v, e, prior + len(rows))
    for doc_id in set(snapshot) - set(writes):
        assert got[doc_id].doc_action == snapshot[doc_id]["doc_action"]


def test_replayed_batch_changes_no_store(spark):
    # Made-up closed-window counts as the ranking stage receives them.
    from pyspark.sql import functions as F

    from tallyhop.sinks import stores

    run_dir = new_run_dir(spark, "test-replay")
    hash_store = stores.HashStore(spark, os.path.join(run_dir, "hash"))
    hash_store.seed(spark.createDataFrame([("api-monitor", "1x", "9")], "hash_key string, field string, value string"))
    index = stores.IndexStore(spark, os.path.join(run_dir, "index"))
    job = jobs.RankingJob(spark, run_dir, console=False, index=index, hash_store=hash_store)
    batch = spark.createDataFrame(
        [(0, "a", 4), (0, "b", 4), (0, "c", 1)], "end_ms bigint, action string, request_count bigint"
    ).select(
        F.struct(F.timestamp_millis(F.lit(0)).alias("start"), F.timestamp_millis(F.col("end_ms") + 600_000).alias("end")).alias("window"),
        "action", "request_count",
    )
    job._deliver(batch, 7)
    first_hash = sorted(hash_store.read().collect())
    first_index = sorted((r.doc_id, r.doc_action, r.doc_count, r.doc_version) for r in index.read().collect())
    job._deliver(batch, 7)
    assert sorted(hash_store.read().collect()) == first_hash
    assert sorted((r.doc_id, r.doc_action, r.doc_count, r.doc_version) for r in index.read().collect()) == first_index
    assert ("api-monitor", "1x", "9") in [tuple(r) for r in first_hash]
    assert sorted(tuple(r) for r in job.ranked().select("action", "rnk").collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_stores_append_writes_and_merge_on_read(spark):
    # Made-up ranked rows as the ranking stage delivers them.
    from tallyhop.sinks import stores

    run_dir = new_run_dir(spark, "test-appends")
    schema = "window_end_ms bigint, action string, request_count bigint, rnk bigint"
    hash_store = stores.HashStore(spark, os.path.join(run_dir, "hash"))
    index = stores.IndexStore(spark, os.path.join(run_dir, "index"))
    assert hash_store.read().count() == index.read().count() == 0
    for batch_id, count in ((1, 4), (2, 5), (2, 5), (10, 6)):
        ranked = spark.createDataFrame([(600_000, "a", count, 1)], schema)
        hash_store.upsert(batch_id, ranked)
        index.upsert(batch_id, ranked, "action")
        for store in (hash_store, index):  # a batch writes its own rows, however much the store holds
            assert spark.read.parquet(os.path.join(store.path, f"batch_id={batch_id}")).count() == 1
    assert [tuple(r) for r in hash_store.read().collect()] == [("api-monitor", "600000a", "6")]
    assert [(r.doc_count, r.doc_version) for r in index.read().collect()] == [(6, 3)]


def test_ranking_of_logs_written_in_local_time(spark):
    from tallyhop.settings import JobSettings

    landing = Landing(spark)
    job = jobs.RankingJob(spark, new_run_dir(spark, "test-zone"), JobSettings(source_zone="Asia/Shanghai"), console=False)
    landing.land([("2024-01-01 08:01:00", "a"), ("2024-01-01 10:00:00", "b")])
    job.run(landing.stream())
    assert {end for end, action in _ranked_rows(job) if action == "a"} == {_ms("00:10"), _ms("00:20"), _ms("00:30")}


def test_late_rows_are_counted_over_all_micro_batches(spark):
    landing = Landing(spark)
    landing.land([("2024-01-01 00:01:00", "a"), ("2024-01-01 02:00:00", "b")])
    job = jobs.RankingJob(spark, new_run_dir(spark, "test-late-count"), console=False)
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(kept, "2")
    try:
        queries = job.start(landing.stream(), interval="0 seconds")
        try:
            for k in range(6):
                for query in queries:
                    query.catch_up()
                landing.land([(f"2024-01-01 00:0{k}:00", "a")])
            for query in queries:
                query.catch_up()
        finally:
            for query in queries:
                query.stop()
    finally:
        spark.conf.unset(kept)
    assert len(queries[1].query.recentProgress) <= 2
    assert job.late_entries_dropped == 6 * 3


def test_state_of_a_source_without_copies_grows_with_actions(spark):
    rows = [(f"2024-01-01 00:01:{k % 60:02d}", "ab"[k % 2]) for k in range(300)]
    held = {}
    for copies in (True, False):
        landing = Landing(spark)
        landing.land(rows)
        job = jobs.RankingJob(spark, new_run_dir(spark, "test-state"), console=False, copies=copies)
        job.run(landing.stream())
        held[copies] = sum(op.numRowsTotal for op in job._ranking.lastProgress.stateOperators)
        landing.land([("2024-01-01 02:00:00", "c")])
        job.run(landing.stream())
        assert {(r.action, r.request_count) for r in job.ranked().collect()} == {("a", 150), ("b", 150)}
    assert held[True] >= 300 * 3
    assert held[False] == 2 * 3


def test_sql_counts_without_copies(spark):
    counts = {}
    for copies in (True, False):
        landing = Landing(spark)
        landing.land([("2024-01-01 00:01:00", "a"), ("2024-01-01 00:02:00", "a"), ("2024-01-01 03:00:00", "b")])
        inner = T.stream_records(spark, os.path.join(landing.path, "*"))
        wrapped = inner.withColumn("value", F.to_json(F.struct(F.col("value").alias("jsonContent"))))
        job = jobs.HopCountSqlJob(spark, new_run_dir(spark, "test-sql"), console=False, copies=copies)
        job.run(wrapped)
        counts[copies] = sorted((r.end_window, r.action, r.total) for r in job.changelog().collect())
    assert counts[True] == counts[False]
    assert [row[1:] for row in counts[True]] == [("a", 2)] * 3


def test_late_rows_survive_a_restart(spark, odd_dir):
    """Landed in two parts, cut amid a span of arrivals, the late rows are those of one part."""
    span_ms = 6 * 3_600_000
    records = T.read_records(spark, odd_dir)
    middle = records.approxQuantile("kafka_offset", [0.5], 0.0)[0]
    cut = records.where(F.col("kafka_offset") == middle).agg(F.min("kafka_timestamp")).first()[0]
    folder, run_dir = tempfile.mkdtemp(prefix="landing-"), new_run_dir(spark, "test-late-restart")
    for part, rows in enumerate((records.where(F.col("kafka_timestamp") < cut), records.where(F.col("kafka_timestamp") >= cut))):
        rows.write.parquet(os.path.join(folder, f"part={part}"))
        job = jobs.RankingJob(spark, run_dir, console=False, late_span_ms=span_ms)
        job.run(T.stream_records(spark, os.path.join(folder, "*")))
    requests = parse.request_rows(records, ["action", "event_time_ms", "kafka_timestamp"])
    at_once = lateness.late_rows(lateness.span_watermarks(requests, lateness.span_maxima(requests, span_ms), span_ms))
    got = sorted(map(tuple, job.late_rows().collect()))
    assert got
    assert got == sorted(map(tuple, at_once.collect()))


def test_ranking_job_sets_hash_fields_through_a_client(spark, tmp_path):
    out = str(tmp_path)

    def client():
        class RecordingHash:
            """A key-value client that writes down what it is told to set."""

            def hset(self, name, *, mapping):
                with open(os.path.join(out, uuid.uuid4().hex), "w") as record:
                    json.dump([[name, key, value] for key, value in mapping.items()], record)

        return RecordingHash()

    landing = Landing(spark)
    landing.land([("2024-01-01 00:01:00", "a"), ("2024-01-01 00:02:00", "a"), ("2024-01-01 00:45:00", "c")])
    job = jobs.RankingJob(spark, new_run_dir(spark, "test-hash"), console=False, hash_client=client)
    delivered = []
    deliver = job._deliver

    def noted(batch, batch_id):
        delivered.append((spark.createDataFrame(batch.collect(), batch.schema), batch_id))
        deliver(batch, batch_id)

    job._deliver = noted
    job.run(landing.stream())

    def recorded():
        return sorted(tuple(entry) for name in os.listdir(out) for entry in json.load(open(os.path.join(out, name))))

    once = recorded()
    assert once == sorted(("api-monitor", f"{r.window_end_ms}{r.action}", str(r.request_count)) for r in job.ranked().collect())
    assert len(once) == 3
    for batch, batch_id in delivered:  # as after a failure before the micro-batch was committed
        deliver(batch, batch_id)
    assert recorded() == sorted(once * 2)
