"""Jobs over single messages and sessions, compared with plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import model
import pytest
from pyspark.sql import functions as F

from tallyhop.functions import parsing as P
from tallyhop.operators import flow, payloads
from tallyhop.plans import batch
from tallyhop.sinks.dead_letters import DeadLetters
from tallyhop.sinks.documents import message_documents

KEY = ("topic", "kafka_partition", "kafka_offset")


@pytest.fixture(params=["odd_dir", "sf_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _records(folder, name="request_log"):
    return model.distinct_records(model.read_rows(folder, name))


def _log(spark, *bodies):
    rows = [("t", 0, i, dt.datetime(2026, 6, 1), body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "topic string, kafka_partition int, kafka_offset long, kafka_timestamp timestamp, value string")


def test_json_members_keep_every_value_as_written(spark):
    text = r'{"a":12.50,"b":"1e3 \"x\" é\n","c":{"k":[1.0,"y"],"k":null},"d":true,"":null,"a":[-0]}'
    (row,) = spark.createDataFrame([(text,)], "t string").select(P.json_members(F.col("t")).alias("m")).collect()
    assert [(m.name, m.json) for m in row.m] == [
        ("a", "12.50"), ("b", r'"1e3 \"x\" é\n"'), ("c", '{"k":[1.0,"y"],"k":null}'), ("d", "true"), ("", "null"), ("a", "[-0]")]


def _type(value):
    names = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    return names.get(type(value), "number")


def test_member_profile(spark, folder):
    expected, total = defaultdict(list), Counter()
    for name, depth in (("request_log", 1), ("request_log_wrapped", 2)):
        for r in _records(folder, name):
            payload, reason = model.unwrap(r["value"], depth)
            if reason is None:
                total[r["topic"]] += 1
                for member, value in payload.items():
                    expected[(r["topic"], member, _type(value))].append(r["kafka_timestamp"].replace(tzinfo=None))
    got = {tuple(r[:3]): tuple(r[3:]) for r in batch.payload_member_profile(spark, folder).collect()}
    assert got == {k: (len(v), len(v) / total[k[0]], min(v), max(v)) for k, v in expected.items()}


def test_member_profile_counts_a_repeated_name_once(spark):
    log = _log(spark, '{"jsonContent":{"a":1,"a":"x","n":{"a":[]}}}', '{"jsonContent":"{}"}', None, "{")
    rows = payloads.member_profile(payloads.payload_members(log)).collect()
    assert sorted((r.member, r.json_type, r.payloads, r.share) for r in rows) == [("a", "number", 1, 0.5), ("n", "object", 1, 0.5)]


def _steps(requests):
    by_user = defaultdict(list)
    for r in requests:
        by_user[r["user_id"]].append((r["event_time_ms"], r["kafka_partition"], r["kafka_offset"], r["action"]))
    for user, rows in by_user.items():
        rows.sort()
        for a, b in zip(rows, rows[1:]):
            if b[0] - a[0] <= 1_800_000:
                yield a[3], b[3], user, b[0] - a[0]


def test_call_flow(spark, folder):
    pairs, starts = defaultdict(list), Counter()
    for action, after, user, gap in _steps(model.requests(model.read_rows(folder, "request_log"))):
        pairs[(action, after)].append((gap, user))
        starts[action] += 1
    expected = {
        k: (len(v), len({u for _, u in v}), len(v) / starts[k[0]], sorted(g for g, _ in v)[(len(v) - 1) // 2])
        for k, v in pairs.items()}
    assert {(r[0], r[1]): tuple(r[2:]) for r in batch.action_call_flow(spark, folder).collect()} == expected


def test_steps_of_one_user_cross_slices(spark):
    rows = [("t", 0, i, 7, i * 1000, f"a{i}") for i in range(200)]
    requests = spark.createDataFrame(
        rows, "topic string, kafka_partition int, kafka_offset long, user_id long, event_time_ms long, action string")
    steps = flow.session_steps(requests, slices=9).collect()
    assert sorted((r.action, r.next_action) for r in steps) == sorted((f"a{i}", f"a{i + 1}") for i in range(199))


def test_message_documents(spark, folder):
    expected = {}
    for r in _records(folder):
        d = model.decode(r["value"])
        if d["reason"] is None:
            payload, _ = model.unwrap(r["value"])
            expected[":".join(str(r[k]) for k in KEY)] = (
                d["event_time_ms"], d["user_id"], d["action"], d["exchange_pattern"], re.split("[?#]", d["request_url"])[0],
                model.json_text(payload.get("traceId")), model.json_text(payload.get("clientIp")), d["cost_ms"])
    assert {r[0]: tuple(r[1:]) for r in batch.request_search_index_job(spark, folder).collect()} == expected


def test_message_documents_of_an_empty_log(spark):
    assert message_documents(_log(spark).limit(0)).count() == 0


def _loose_ms(text):
    if text is None:
        return None
    if re.fullmatch("[0-9]{13}", text):
        return int(text) // 1000 * 1000
    m = re.fullmatch(r"([0-9]+)([-/])([0-9]+)\2([0-9]+)[ T]([0-9:]+)(\.[0-9]+)?", text)
    return m and model.event_time_ms(f"{m[1]}-{m[3]}-{m[4]} {m[5]}")


def _repaired(value):
    """The payload with its time put right, if that makes the message well-formed."""
    for depth in (1, 2):
        payload, reason = model.unwrap(value, depth)
        ms = None if reason else _loose_ms(model.json_text(payload.get("time")))
        if ms is not None:
            time = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
            fixed = payload | {"time": time}
            if model.decode(json.dumps({"jsonContent": fixed}))["reason"] is None:
                return fixed
    return None


def test_dead_letters(spark, folder):
    bad = {tuple(r[k] for k in KEY): r["value"] for r in _records(folder) if model.decode(r["value"])["reason"]}
    expected = {k: fixed for k, value in bad.items() if (fixed := _repaired(value))}
    rows = batch.dead_letter_replay_job(spark, folder).collect()
    assert {tuple(r[:3]): json.loads(json.loads(r.value)["jsonContent"]) for r in rows} == expected
    for r in rows:
        read = model.decode(r.value)
        assert [read[c] for c in ("reason", "event_time_ms", "user_id", "action", "exchange_pattern")] == [
            None, r.event_time_ms, r.user_id, r.action, r.exchange_pattern]


def test_dead_letters_are_published_once(spark, tmp_path):
    # Made-up messages: two that can be repaired, one that cannot, one that needs no repair.
    rest = '"requestUrl":"/a/b","userId":"1","exchangePattern":"request","n":1.50'
    log = _log(spark, '{"jsonContent":{"jsonContent":{"time":1780272000999,%s}}}' % rest,
               '{"jsonContent":{"time":"2026/6/1T0:0:5.25",%s}}' % rest, '{"jsonContent":{"time":"2026-6/1 0:0:5",%s}}' % rest,
               '{"jsonContent":{"time":"2026-6-1 0:0:5",%s}}' % rest)
    letters = DeadLetters(spark, str(tmp_path / "letters"))
    letters.replay(log.where("kafka_offset > 0"), "t")
    letters.replay(log, "t")
    sent = spark.read.option("recursiveFileLookup", True).text(str(tmp_path / "letters" / "messages")).collect()
    payloads_sent = sorted(json.loads(r.value)["jsonContent"] for r in sent)
    assert payloads_sent == ['{"time":"2026-06-01 00:00:00",%s}' % rest, '{"time":"2026-06-01 00:00:05",%s}' % rest]
    assert sorted(r.kafka_offset for r in letters.published().collect()) == [0, 1]
    assert [(r.kafka_offset, r.reason) for r in letters.left().collect()] == [(2, "bad_time")]
