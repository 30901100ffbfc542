"""Repair of quarantined messages, and their second publication."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhop.functions import parsing as P
from tallyhop.operators import parse
from tallyhop.settings import RECORD_KEY, materialized
from tallyhop.sinks.publish import publish, utc_text
from tallyhop.sources import topics

REPAIRED = ("topic string, kafka_partition int, kafka_offset bigint, event_time_ms bigint, user_id bigint, "
            "action string, exchange_pattern string, value string")
QUARANTINE = "topic string, kafka_partition int, kafka_offset bigint, value string, reason string"


def _rewritten(payloads: DataFrame, envelopes: int) -> DataFrame:
    """Payloads with their time in the producers' format, in one envelope."""
    time = F.concat(F.lit('"'), utc_text(P.loose_event_time_ms(F.col("time"))), F.lit('"'))
    members = F.transform(P.json_members(F.col("payload")), lambda m: F.concat(
        P.json_string(m["name"]), F.lit(":"), F.when(m["name"] == "time", F.col("_time")).otherwise(m["json"])))
    payload = F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
    return payloads.withColumn("_time", time).where("_time is not null").select(
        *RECORD_KEY, F.lit(envelopes).alias("envelopes"), F.to_json(F.struct(payload.alias("jsonContent"))).alias("value"))


def repaired_messages(quarantined: DataFrame) -> DataFrame:
    """The records whose only faults are a second envelope or another time format, as well-formed messages.

    Each is rewritten from the payload in its first envelope and from that in
    its second, and then decoded like any message; the first that passes counts.
    """
    records = quarantined.select(*RECORD_KEY, "value")
    tries = _rewritten(parse.payload_texts(records), 1).unionByName(_rewritten(parse.payload_texts(records, 2), 2))
    fields = ["event_time_ms", "user_id", "action", "exchange_pattern", "value"]
    good = parse.well_formed(parse.decode_records(tries))
    return good.groupBy(*RECORD_KEY).agg(F.min_by(F.struct(*fields), "envelopes").alias("first")).select(*RECORD_KEY, "first.*")


class DeadLetters:
    """Three tables under ``path``: what was ``published``, the ``messages`` of each run, and what is ``left``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def published(self) -> DataFrame:
        return topics.read_or_empty(self.spark, os.path.join(self.path, "published"), REPAIRED)

    def left(self) -> DataFrame:
        """The records that stay in the quarantine, with their reasons."""
        return topics.read_or_empty(self.spark, os.path.join(self.path, "left"), QUARANTINE)

    def replay(self, records: DataFrame, topic: str, bootstrap_servers: str | None = None) -> None:
        """Publish the repaired messages of ``records`` that no earlier run published.

        Without ``bootstrap_servers`` they are written as text files. A run
        notes its messages once all are sent: one that dies before that sends
        them again when repeated, and loses none.
        """
        decoded = parse.decode_records(records.select(*RECORD_KEY, "value")).where("reason is not null")
        quarantined = materialized(decoded.select(*RECORD_KEY, "value", "reason").distinct())
        repaired = materialized(repaired_messages(quarantined))
        new = materialized(repaired.join(self.published(), RECORD_KEY, "left_anti"))
        folder = None if bootstrap_servers else os.path.join(self.path, "messages", uuid.uuid4().hex)
        publish(new.select(F.lit(None).cast("string").alias("msg_key"), "value"), topic, bootstrap_servers, folder)
        new.write.mode("append").parquet(os.path.join(self.path, "published"))
        known = self.left().select(RECORD_KEY)
        stays = quarantined.join(repaired, RECORD_KEY, "left_anti").join(known, RECORD_KEY, "left_anti")
        stays.write.mode("append").parquet(os.path.join(self.path, "left"))
