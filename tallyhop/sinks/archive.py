"""Archive of typed requests: a table partitioned by event date that only grows by new records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhop.operators import parse
from tallyhop.settings import RECORD_KEY, materialized
from tallyhop.sources import topics

REQUESTS = ("topic string, kafka_partition int, kafka_offset bigint, event_time_ms bigint, user_id bigint, "
            "action string, exchange_pattern string, envelopes int, event_date date")
REJECTED = "topic string, kafka_partition int, kafka_offset bigint, value string, reason string"


class RequestArchive:
    """Two tables under ``path``: ``requests``, by event date, and ``rejected``, with reasons."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def requests(self) -> DataFrame:
        return self._table("requests", REQUESTS)

    def rejected(self) -> DataFrame:
        return self._table("rejected", REJECTED)

    def _table(self, name: str, schema: str) -> DataFrame:
        return topics.read_or_empty(self.spark, os.path.join(self.path, name), schema)

    def add(self, records: DataFrame) -> None:
        """Archive the records of ``records`` that are not in the archive yet.

        A record goes to the date of its event, however late it arrived.
        """
        decoded = materialized(parse.decode_either_depth(records))
        # The date in UTC, whatever the session's time zone.
        date = F.date_from_unix_date(F.floor(F.col("event_time_ms") / 86_400_000).cast("int"))
        good = decoded.where("reason is null").withColumn("event_date", date)
        held = self.requests().select("event_date", *RECORD_KEY)
        new = good.join(held, ["event_date", *RECORD_KEY], "left_anti").select(*self.requests().columns)
        # A date's rows go together, so that they do not scatter over many small files; Spark splits those of a busy date.
        new.hint("rebalance", "event_date").write.mode("append").partitionBy(
            "event_date").parquet(os.path.join(self.path, "requests"))
        bad = decoded.where("reason is not null").join(self.rejected(), RECORD_KEY, "left_anti")
        bad.select(*self.rejected().columns).write.mode("append").parquet(os.path.join(self.path, "rejected"))
