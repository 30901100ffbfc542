"""DataFrame jobs against their reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tallyhop.operators import parse, quality
from tallyhop.plans import batch
from tallyhop.sources import topics
from tallyhop.streaming import jobs

TABLES = ["request_log", "request_log_wrapped", "consumer_offsets"]
CASES = [
    ("landing_duplicates", quality.LANDING_DUPLICATES_SQL, batch.landing_duplicates),
    ("repeated_bodies", quality.REPEATED_BODIES_SQL, batch.repeated_bodies),
    ("consumer_lag", quality.CONSUMER_LAG_SQL, batch.consumer_lag),
    ("unwrap_envelope", parse.UNWRAP_ENVELOPE_SQL, batch.unwrap_envelope),
    ("parse_event_time", parse.PARSE_EVENT_TIME_SQL, batch.parse_event_time),
    ("parse_user_id", parse.PARSE_USER_ID_SQL, batch.parse_user_id),
    ("unwrap_double_envelope", parse.UNWRAP_DOUBLE_ENVELOPE_SQL, batch.unwrap_double_envelope),
    ("source_raw_log", topics.SOURCE_RAW_LOG_SQL, jobs.source_raw_log),
]


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name,sql,job", CASES)
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, odd_dir, sf_dir, name, sql, job, which):
    folder = odd_dir if which == "odd" else sf_dir
    cols, expected = _duck(folder, sql)
    got = job(spark, folder).select(*cols).collect()
    assert sorted(tuple(_norm(x) for x in r) for r in got) == sorted(tuple(_norm(x) for x in r) for r in expected)
