"""Job parameters and session helpers shared by batch and streaming jobs."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Window, ranking and watermark settings of the ranking job: 30-minute
# windows sliding every 10 minutes, top 3 per window, 10 s out-of-order delay.
WINDOW_SIZE_MS = 30 * 60 * 1000
WINDOW_SLIDE_MS = 10 * 60 * 1000
TOP_N = 3
WATERMARK_DELAY_MS = 10 * 1000

# Names the jobs write under: search index and key-value hash.
INDEX_NAME = "api-monitor"
HASH_KEY = "api-monitor"

# Columns that identify one record of a topic.
RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]


@dataclass(frozen=True)
class JobSettings:
    """Window and ranking parameters; defaults are the ranking job's.

    ``source_zone`` is the time zone in which the logs' times were written.
    """

    window_size_ms: int = WINDOW_SIZE_MS
    window_slide_ms: int = WINDOW_SLIDE_MS
    top_n: int = TOP_N
    watermark_delay_ms: int = WATERMARK_DELAY_MS
    source_zone: str = "UTC"

    def __post_init__(self) -> None:
        if self.window_slide_ms <= 0 or self.window_size_ms <= 0:
            raise ValueError("window size and slide must be positive")
        if self.window_size_ms % self.window_slide_ms:
            raise ValueError("window size must be a multiple of the slide")
        if self.top_n <= 0:
            raise ValueError("top_n must be positive")

    @property
    def window_duration(self) -> str:
        return f"{self.window_size_ms} milliseconds"

    @property
    def slide_duration(self) -> str:
        return f"{self.window_slide_ms} milliseconds"

    @property
    def watermark_delay(self) -> str:
        return f"{self.watermark_delay_ms} milliseconds"


DEFAULTS = JobSettings()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Read from the session (``spark.checkpoint.dir``); jobs never fall back to
    a machine-local folder, so a missing setting is an error.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")


def materialized(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    For intermediates read by several branches of one plan: the URL and
    time parsers hold state that keeps Spark from recognising two branches
    as the same exchange, so without this each branch would decode the raw
    log again. The checkpoint lives under the shared checkpoint folder.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
