"""Repair of the result stores, and corrections of the live ranking."""

from __future__ import annotations

import json
import os

import model
import pytest

from tallyhop.plans import batch
from tallyhop.sinks import repair


@pytest.fixture(params=["odd_dir", "sf_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _wanted(folder):
    ranked = model.top_n(model.sliding_counts(model.requests(model.read_rows(folder, "request_log"))))
    fields = {f"{end}{action}": (action, count) for (end, action), (count, _) in ranked.items()}
    docs = {}
    for (end, action), (count, _) in sorted(ranked.items(), key=lambda item: item[1][1]):
        docs[f"{end}:{count}"] = (end, action, count)
    return {end for end, _ in ranked}, fields, docs


def test_store_repairs(spark, folder):
    windows, fields, docs = _wanted(folder)
    held = {r["field"]: r["value"] for r in model.read_rows(folder, "kv_hash") if r["hash_key"] == "api-monitor"}
    index = {r["doc_id"]: (r["doc_time"], r["doc_action"], r["doc_count"])
             for r in model.read_rows(folder, "index_docs") if r["index_name"] == "api-monitor"}
    expected = {("hash", f): ("set", a, c) for f, (a, c) in fields.items() if held.get(f) != str(c)}
    expected |= {("index", i): ("set", d[1], d[2]) for i, d in docs.items() if index.get(i) != d}
    expected |= {("hash", f): ("delete", None, None) for f in held if f not in fields and f[:13] in set(map(str, windows))}
    expected |= {("index", i): ("delete", None, None) for i, d in index.items() if i not in docs and d[0] in windows}
    rows = batch.result_store_repair_job(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {(r.store, r.item): tuple(r[2:]) for r in rows} == expected


def _recorder(folder):
    """A maker of clients that note each request as a file of its own.

    The class is made here so that it travels to the executors whole.
    """

    class Recorder:
        def _note(self, *request):
            with open(os.path.join(folder, os.urandom(8).hex()), "w") as out:
                json.dump(request, out)

        def hset(self, name, *, mapping):
            self._note("hset", name, mapping)

        def hdel(self, name, *keys):
            self._note("hdel", name, keys)

        def __call__(self, rows):
            self._note("bulk", [row["bulk_lines"] for row in rows])

    return Recorder


HASH = "hash_key string, field string, value string"
INDEX = "doc_id string, index_name string, doc_time long, doc_action string, doc_count long"
END = 1780272000000


def test_repaired_stores_need_no_write(spark, tmp_path):
    ranked = spark.createDataFrame(
        [(END, "a", 5, 1), (END, "b", 5, 2), (END, "c", 1, 3)], "window_end_ms long, action string, request_count long, rnk long")
    hashes = {("api-monitor", f"{END}a"): " 5", ("api-monitor", f"{END}gone"): "1", ("api-monitor", "1780271000000x"): "1",
              ("api-monitor-v0", f"{END}y"): "1"}
    index = {f"{END}:5": ("api-monitor", END, "a", 5), f"{END}:9": ("api-monitor", END, "z", 9),
             "old:1": ("api-monitor", None, None, None), "other:1": ("other", END, "q", 1)}

    def repairs():
        return repair.store_repairs(
            ranked, spark.createDataFrame([(*k, v) for k, v in hashes.items()], HASH),
            spark.createDataFrame([(k, *v) for k, v in index.items()], INDEX))

    folder = str(tmp_path)
    writes = repairs()
    repair.repair_hash(writes, _recorder(folder))
    repair.repair_index(writes, _recorder(folder))
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as noted:
            kind, *request = json.load(noted)
        if kind == "hset":
            hashes |= {(request[0], field): value for field, value in request[1].items()}
        elif kind == "hdel":
            for field in request[1]:
                del hashes[(request[0], field)]
        else:
            for lines in request[0]:
                action, *body = map(json.loads, lines.split("\n"))
                if "delete" in action:
                    del index[action["delete"]["_id"]]
                else:
                    index[action["index"]["_id"]] = (action["index"]["_index"], body[0]["time"], body[0]["id"], body[0]["count"])
    assert hashes[("api-monitor", f"{END}a")] == "5" and ("api-monitor", f"{END}gone") not in hashes
    assert index[f"{END}:5"][2] == "b" and f"{END}:9" not in index and len(index) == 4
    assert repairs().count() == 0


def test_ranking_corrections(spark, folder):
    live = {(r.window_end_ms, r.action): r.request_count for r in batch.late_aware_window_count(spark, folder).collect()}
    requests = model.requests(model.read_rows(folder, "request_log"))
    arrived = sorted(requests, key=lambda r: (r["kafka_timestamp"], r["kafka_partition"], r["kafka_offset"]))
    last = max(r["event_time_ms"] for r in arrived) - 10_000
    final = {k: v for k, v in model.sliding_counts(requests).items() if k[0] <= last}
    live_top, final_top = model.top_n(live), model.top_n(final)
    expected = {}
    for key in live_top.keys() | final_top.keys():
        row = (live.get(key, 0), final[key], live_top.get(key, (0, None))[1], final_top.get(key, (0, None))[1])
        if row[0] != row[1] or row[2] != row[3]:
            expected[key] = row
    assert {(r[0], r[1]): tuple(r[2:]) for r in batch.late_ranking_corrections(spark, folder).collect()} == expected
