"""Data-quality and consumer-progress views over landed topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhop.settings import RECORD_KEY

# Reference SQL (DuckDB dialect, tables as views under their names) for the
# record-level views; tests compare the DataFrame jobs with them.
LANDING_DUPLICATES_SQL = """
SELECT topic, kafka_partition, kafka_offset, count(*) AS copies
FROM request_log
GROUP BY topic, kafka_partition, kafka_offset
HAVING count(*) > 1
"""

REPEATED_BODIES_SQL = """
WITH records AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, value
  FROM request_log WHERE value IS NOT NULL
)
SELECT value, count(*) AS records, count(DISTINCT kafka_partition) AS partitions
FROM records
GROUP BY value
HAVING count(*) > 1
"""

CONSUMER_LAG_SQL = """
WITH last_commit AS (
  SELECT group_id, topic, kafka_partition,
         arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset,
         max(commit_time) AS commit_time
  FROM consumer_offsets
  GROUP BY group_id, topic, kafka_partition
),
ends AS (
  SELECT topic, kafka_partition, max(kafka_offset) + 1 AS end_offset
  FROM (SELECT topic, kafka_partition, kafka_offset FROM request_log
        UNION ALL
        SELECT topic, kafka_partition, kafka_offset FROM request_log_wrapped)
  GROUP BY topic, kafka_partition
)
SELECT c.group_id, c.topic, c.kafka_partition, c.committed_offset, c.commit_time,
       coalesce(e.end_offset, 0) AS end_offset,
       coalesce(e.end_offset, 0) - greatest(c.committed_offset, 0) AS lag
FROM last_commit c
LEFT JOIN ends e ON c.topic = e.topic AND c.kafka_partition = e.kafka_partition
"""


def landing_duplicates(records: DataFrame) -> DataFrame:
    """Record keys the landing wrote more than once, with the number of copies."""
    return (
        records.groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def repeated_bodies(records: DataFrame) -> DataFrame:
    """Non-null bodies carried by two or more distinct records (producer retries).

    Bodies are first grouped by a 64-bit hash and length, which shuffles only
    fixed-width columns; only bodies whose hash repeats are shuffled in full
    and then compared byte for byte, so hash collisions cannot merge bodies.
    """
    keyed = records.where(F.col("value").isNotNull()).select(
        *RECORD_KEY,
        "value",
        F.xxhash64("value").alias("_h"),
        F.length("value").alias("_len"),
    )
    candidates = (
        keyed.select(*RECORD_KEY, "_h", "_len")
        .distinct()
        .groupBy("_h", "_len")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_h", "_len")
    )
    return (
        keyed.join(candidates, ["_h", "_len"], "left_semi")
        .select(*RECORD_KEY, "value")
        .distinct()
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("kafka_partition").alias("partitions"),
        )
        .where(F.col("records") > 1)
    )


def parse_error_summary(rejected_with_time: DataFrame) -> DataFrame:
    """Rejected records per arrival hour (UTC) and reason."""
    hour = F.date_trunc("hour", F.col("kafka_timestamp"))
    return rejected_with_time.groupBy(hour.alias("arrival_hour"), "reason").agg(
        F.count(F.lit(1)).alias("records")
    )


def partition_ends(*record_tables: DataFrame) -> DataFrame:
    """One past the largest offset per topic and partition, over all tables."""
    union = None
    for t in record_tables:
        part = t.groupBy("topic", "kafka_partition").agg(F.max("kafka_offset").alias("_max"))
        union = part if union is None else union.unionByName(part)
    return union.groupBy("topic", "kafka_partition").agg((F.max("_max") + 1).alias("end_offset"))


def last_commits(offsets: DataFrame) -> DataFrame:
    """Last commit per group, topic and partition: latest time, then larger offset."""
    latest = F.max(F.struct("commit_time", "committed_offset"))
    return (
        offsets.groupBy("group_id", "topic", "kafka_partition")
        .agg(latest.alias("_last"))
        .select(
            "group_id",
            "topic",
            "kafka_partition",
            F.col("_last.committed_offset").alias("committed_offset"),
            F.col("_last.commit_time").alias("commit_time"),
        )
    )


def consumer_lag(offsets: DataFrame, *record_tables: DataFrame) -> DataFrame:
    """Where each consumer group resumes, the partition end and the unread records."""
    ends = partition_ends(*record_tables)
    return (
        last_commits(offsets)
        .join(ends, ["topic", "kafka_partition"], "left")
        .select(
            "group_id",
            "topic",
            "kafka_partition",
            "committed_offset",
            "commit_time",
            F.coalesce(F.col("end_offset"), F.lit(0)).cast("bigint").alias("end_offset"),
        )
        .select(
            "*",
            (F.col("end_offset") - F.greatest(F.col("committed_offset"), F.lit(0))).alias("lag"),
        )
    )
