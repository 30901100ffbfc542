"""What the producers' payloads hold: which members, of which JSON types, since when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhop.functions import parsing as P
from tallyhop.operators.parse import payload_texts
from tallyhop.settings import RECORD_KEY


def payload_members(records: DataFrame, envelope_depth: int = 1) -> DataFrame:
    """One row per distinct record with a payload: its key, ``kafka_timestamp`` and ``members``.

    Members are structs of ``member`` and ``json_type``; of a repeated name, the
    first value counts. Only names and types are shuffled, not the payloads.
    """
    found = payload_texts(records.select(*RECORD_KEY, "kafka_timestamp", "value"), envelope_depth)
    listed = found.select(*RECORD_KEY, "kafka_timestamp", P.json_members(F.col("payload")).alias("listed"))
    names = F.transform("listed", lambda m: m["name"])
    first = F.filter("listed", lambda m, i: F.array_position(names, m["name"]) == i + 1)
    members = F.transform(first, lambda m: F.struct(m["name"].alias("member"), P.json_type(m["json"]).alias("json_type")))
    return listed.select(*RECORD_KEY, "kafka_timestamp", members.alias("members")).distinct()


def member_profile(payloads: DataFrame) -> DataFrame:
    """Per topic, member and JSON type: payloads with it, their share, and when they first and last arrived.

    Each payload also gives one row without a member, which counts the topic's payloads in the same pass.
    """
    nothing = F.array(F.struct(F.lit(None).cast("string").alias("member"), F.lit(None).cast("string").alias("json_type")))
    counted = (
        payloads.select("topic", "kafka_timestamp", F.inline(F.concat("members", nothing)))
        .groupBy("topic", "member", "json_type")
        .agg(
            F.count(F.lit(1)).alias("payloads"),
            F.min("kafka_timestamp").alias("first_arrival"),
            F.max("kafka_timestamp").alias("last_arrival"),
        )
    )
    total = F.max(F.when(F.col("member").isNull(), F.col("payloads"))).over(Window.partitionBy("topic"))
    return counted.withColumn("share", F.col("payloads") / total).where("member is not null").select(
        "topic", "member", "json_type", "payloads", "share", "first_arrival", "last_arrival")
