"""Reading landed topic tables."""

from __future__ import annotations

import os

from tallyhop.sources import topics


def test_records_are_scanned_as_they_are(spark, odd_dir):
    """No table is shuffled before decoding, whatever its size."""
    records = topics.read_records(spark, odd_dir)
    assert records.schema == topics.RECORD_SCHEMA
    assert "Exchange" not in records._jdf.queryExecution().executedPlan().toString()
    assert records.count() == spark.read.parquet(os.path.join(odd_dir, "request_log.parquet")).count()
