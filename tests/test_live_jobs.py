"""Live jobs: what each read, rejected and emitted, and recovery from failures."""

from __future__ import annotations

import json

import model
import pytest

from tallyhop.settings import new_run_dir
from tallyhop.sources import topics
from tallyhop.streaming import jobs, stages


def _rejected(rows, depth):
    return sum(model.decode(r["value"], depth)["reason"] is not None for r in rows)


def _closed(rows, depth):
    reqs = model.requests(rows, depth)
    final = max(r["event_time_ms"] for r in reqs) - 10_000
    return {key: v for key, v in model.sliding_counts(reqs).items() if key[0] <= final}


def _is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except (TypeError, ValueError):
        return False


def test_live_jobs_run(spark, odd_dir):
    log = model.distinct_records(model.read_rows(odd_dir, "request_log"))
    wrapped = model.distinct_records(model.read_rows(odd_dir, "request_log_wrapped"))
    objects = sum(_is_object(r["value"]) for r in wrapped)
    got = {r.job: (r.records_read, r.records_rejected, r.rows_emitted) for r in jobs.live_jobs_run(spark, odd_dir).collect()}
    assert got == {
        "api_ranking_job": (len(log), _rejected(log, 1), len(model.top_n(_closed(log, 1)))),
        "api_hop_count_sql_job": (len(wrapped), _rejected(wrapped, 2), len(_closed(wrapped, 2))),
        "topic_dump_job": (len(wrapped), len(wrapped) - objects, objects),
    }


def _failing_dump(spark, odd_dir, failures, attempts):
    """A dump job whose first deliveries fail, as when a store is away for a while."""
    job = jobs.TopicDumpJob(spark, new_run_dir(spark, "test-failing"), console=False)
    deliver, left = job._deliver, [failures]

    def flaky(batch, batch_id):
        if left[0]:
            left[0] -= 1
            raise RuntimeError("store is away")
        deliver(batch, batch_id)

    job._deliver = flaky
    records = topics.stream_table(spark, odd_dir, "request_log_wrapped")
    return job, stages.LiveQuery(lambda: job._start(records, "1 second"), spark, attempts=attempts, pause_s=0.1)


def test_a_failed_query_restarts_and_loses_nothing(spark, odd_dir):
    job, query = _failing_dump(spark, odd_dir, failures=2, attempts=3)
    query.catch_up()
    query.stop()
    query.join()
    assert query.restarts == 2
    rows = model.distinct_records(model.read_rows(odd_dir, "request_log_wrapped"))
    assert job.read().count() == len(rows)


def test_a_query_that_keeps_failing_ends_alone(spark, odd_dir):
    healthy, other = _failing_dump(spark, odd_dir, failures=0, attempts=0)
    _, query = _failing_dump(spark, odd_dir, failures=9, attempts=1)
    query.catch_up()
    with pytest.raises(Exception, match="store is away"):
        query.join()
    other.catch_up()
    assert other.error is None and other.query.isActive
    other.stop()
    assert healthy.read().count() > 0
