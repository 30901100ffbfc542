"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step
before it kept and is written as Parquet before the next one reads it, so a
lost executor costs at most one step. All steps but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhop.llm import line_dedup, near_dedup, packing, quality, secret_scan
from tallyhop.settings import new_run_dir

STAGES = [
    ("quality_rules", quality.keep_good),
    ("line_dedup", line_dedup.drop_repeated_lines),
    ("near_dedup", near_dedup.keep_distinct),
    ("secret_scans", secret_scan.redact_secrets),
    ("packing", packing.pack_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed pieces.

    Stage outputs lie in a new folder under the shared checkpoint folder.
    """
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
