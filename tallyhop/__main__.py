"""Run one job by name: ``python -m tallyhop JOB DATA_DIR [--out PATH | --show N]``.

With ``--kafka SERVERS --topic TOPIC`` in place of DATA_DIR, a streaming job
(``api_ranking_job``, ``api_hop_count_sql_job`` or ``topic_dump_job``) reads its
live topic until it is stopped. Started again, it goes on where it left off.

JOB is any ``(spark, data_dir)`` function of ``tallyhop.plans.batch`` or
``tallyhop.streaming.jobs`` (for example ``top_n_per_window`` or
``api_ranking_job``). The session comes from the environment
(``spark-submit`` settings); ``spark.checkpoint.dir`` must name shared
storage for jobs that checkpoint.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import SparkSession

from tallyhop.plans import batch
from tallyhop.settings import JobSettings, checkpoint_root
from tallyhop.sources import topics
from tallyhop.streaming import jobs, stages


# Live rankings find late rows by the minute of their arrival.
LATE_SPAN_MS = 60_000


def _job(name: str):
    for module in (batch, jobs):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and inspect.isfunction(fn):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    return None


def live_job(spark: SparkSession, name: str, run_dir: str, settings: JobSettings):
    """The job that runs as a live service under ``name``; None if there is none."""
    # A topic gives every record once.
    if name == "api_ranking_job":
        return jobs.RankingJob(spark, run_dir, settings, copies=False, late_span_ms=LATE_SPAN_MS)
    if name == "api_hop_count_sql_job":
        return jobs.HopCountSqlJob(spark, run_dir, settings, copies=False)
    return jobs.TopicDumpJob(spark, run_dir) if name == "topic_dump_job" else None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tallyhop", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--kafka", metavar="SERVERS", help="read a live topic from these brokers until stopped")
    parser.add_argument("--topic", help="the live topic")
    parser.add_argument("--offsets", choices=["earliest", "latest"],
                        help="where a first start begins (default: earliest for the SQL job, latest for the others)")
    parser.add_argument("--zone", default="UTC", help="time zone in which the live topic's times are written")
    parser.add_argument("--interval", default=stages.CONTINUOUS_INTERVAL, help="time between micro-batches of a live job")
    args = parser.parse_args(argv)

    if args.kafka:
        spark = SparkSession.builder.appName(f"tallyhop-{args.job}").getOrCreate()
        run_dir = os.path.join(checkpoint_root(spark), f"live-{args.job}")
        job = live_job(spark, args.job, run_dir, JobSettings(source_zone=args.zone))
        if job is None or not args.topic:
            parser.error("--kafka needs --topic and a streaming job")
        offsets = args.offsets or job.STARTING_OFFSETS
        for query in job.start(topics.kafka_records(spark, args.kafka, args.topic, offsets), args.interval):
            query.join()
        return 0
    if not args.data_dir:
        parser.error("DATA_DIR or --kafka is needed")

    fn = _job(args.job)
    if fn is None:
        parser.error(f"unknown job {args.job!r}")
    spark = SparkSession.builder.appName(f"tallyhop-{args.job}").getOrCreate()
    result = fn(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
