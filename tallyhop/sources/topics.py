"""Readers for landed topic records and the other input tables.

A landed topic table holds one row per consumed record: ``topic``,
``kafka_partition``, ``kafka_offset``, ``kafka_timestamp``, ``msg_key`` and
``value``. At-least-once landing can write a record twice; such copies are
identical, so every job keeps one row per record key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


# Declared schema of a landed topic record (never inferred).
RECORD_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("kafka_timestamp", TimestampType()),
        StructField("msg_key", StringType()),
        StructField("value", StringType()),
    ]
)

# Reference SQL (DuckDB dialect) for reading the ranking topic: every
# distinct record once, unparsed.
SOURCE_RAW_LOG_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_timestamp, value
FROM request_log
"""

# Tables the jobs read, by name: the ranking topic, the SQL topic, consumer
# group commits and snapshots of the two result stores.
REQUEST_LOG = "request_log"
REQUEST_LOG_WRAPPED = "request_log_wrapped"
CONSUMER_OFFSETS = "consumer_offsets"
INDEX_DOCS = "index_docs"
KV_HASH = "kv_hash"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str, name: str = REQUEST_LOG) -> DataFrame:
    """Batch read of a landed topic table with its declared record schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(data_dir, name))


def stream_records(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of landed topic records: every new file is new input.

    ``folder`` is watched for new Parquet files (``file_glob`` narrows which
    file names count). The file source records consumed files in the query
    checkpoint, so a restarted query resumes after its last committed batch.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _status(spark: SparkSession, path: str):
    """The file system's entry for ``path``; None if there is none."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(location) if fs.exists(location) else None


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A job's output table; empty if the job has not written it yet."""
    if _status(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str = REQUEST_LOG) -> DataFrame:
    """A landed topic table of a data folder, read as a stream from its start.

    A table stored as a folder of Parquet files is watched as that folder; a
    table stored as a single file is picked out of its data folder by name.
    """
    path = table_path(data_dir, name)
    status = _status(spark, path)
    if status is not None and status.isDirectory():
        return stream_records(spark, path)
    return stream_records(spark, data_dir, file_glob=f"{name}.parquet")


def json_topic_table(records: DataFrame, view: str | None = None) -> DataFrame:
    """A topic read as a table with one declared column, ``jsonContent``.

    Each record's value is read as a JSON object with the declared schema;
    ``jsonContent`` is its member as text (a string unescaped, any other
    JSON value as JSON text). ``is_object`` tells whether the value was a
    JSON object at all. With ``view`` the table is also registered for SQL.
    """
    from tallyhop.functions import parsing as P

    env = records.select(
        "topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "value",
        P.parse_json(records["value"], P.ENVELOPE_SCHEMA).alias("_env"),
    )
    table = env.select(
        "topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "value",
        env["_env.jsonContent"].alias("jsonContent"),
        P.is_json_object(env["_env"], env["value"]).alias("is_object"),
    )
    if view:
        table.createOrReplaceTempView(view)
    return table


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A Kafka topic as a stream of records with the landed-table columns.

    ``starting_offsets`` applies only to a first start; a restarted query
    resumes from the offsets in its checkpoint. ``options`` passes further
    reader options (for example ``minPartitions`` to split busy topic
    partitions, ``maxOffsetsPerTrigger`` to bound a micro-batch). Needs the
    Kafka connector package on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        "topic",
        raw["partition"].alias("kafka_partition"),
        raw["offset"].alias("kafka_offset"),
        raw["timestamp"].alias("kafka_timestamp"),
        raw["key"].cast("string").alias("msg_key"),
        raw["value"].cast("string").alias("value"),
    )
