"""Command line for scheduled runs: ``spark-submit featurefold/cli.py refresh ...``
(with the package on ``--py-files``) or ``python -m featurefold.cli refresh ...``.

Reads the impression table by catalog name (or a Parquet folder), validates
the run time before reading anything, publishes the window and feature
tables under the prefix and registers both partitions. The session's
configuration (``spark.checkpoint.dir``, adaptive execution, catalog) comes
from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from featurefold.functions.runtime import parse_run_time
from featurefold.plans import impressions as J
from featurefold.sources import tables as Tb


# Session defaults for large inputs, applied only where spark-submit set nothing:
# adaptive execution re-plans joins and coalesces small shuffle partitions, the
# skew-join rule splits oversized join partitions, and input and shuffle
# partitions aim at a few hundred megabytes so they fit executor memory. The
# first shuffle of a week of impressions at ~100 TB input is several TB even
# after partial aggregation, so the initial shuffle width is high; adaptive
# execution coalesces the later, smaller stages.
CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "20000",
}


def session(app_name: str = "featurefold-refresh") -> SparkSession:
    """A session with :data:`CLUSTER_DEFAULTS` where the submitted configuration is silent.

    An already running session is used as it is.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    submitted = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    for key, value in CLUSTER_DEFAULTS.items():
        if not submitted.contains(key):
            builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="featurefold")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="publish the window and feature tables for one run time")
    run.add_argument("--execution-datetime", required=True, help="%%Y-%%m-%%dT%%H:%%M:%%S, UTC")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--impressions-table", help="catalog name of the impression table")
    source.add_argument("--impressions-path", help="Parquet folder of the impression table")
    run.add_argument("--prefix", required=True, help="output prefix of both snapshots")
    run.add_argument("--window-table", required=True, help="catalog table of the window snapshots")
    run.add_argument("--feature-table", required=True, help="catalog table of the feature snapshots")
    run.add_argument("--lookback-seconds", type=int, default=J.JobConfig.lookback_seconds)
    run.add_argument("--interval-min", type=int, default=J.JobConfig.interval_min)
    run.add_argument("--write-tasks", type=int, default=J.JobConfig.write_tasks)
    args = parser.parse_args(argv)

    parse_run_time(args.execution_datetime)
    spark = session()
    if args.impressions_table:
        raw = Tb.catalog_scan(spark, args.impressions_table)
    else:
        raw = spark.read.schema(Tb.IMPRESSION_SCHEMA).parquet(args.impressions_path)
    cfg = J.JobConfig(lookback_seconds=args.lookback_seconds, interval_min=args.interval_min,
                      write_tasks=args.write_tasks or None)
    J.ensure_tables(spark, args.prefix, args.window_table, args.feature_table)
    report = J.refresh(spark, raw, args.execution_datetime, args.prefix, args.window_table,
                       args.feature_table, cfg)
    for row in report.collect():
        print(f"{row['table']}\t{row['rows']}\t{row['partition']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
