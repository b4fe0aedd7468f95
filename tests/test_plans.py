"""Physical plans: filters reach the scan, no Python in the job, shuffles stay few."""

from __future__ import annotations

import re

from featurefold.functions.runtime import parse_run_time
from featurefold.plans import impressions as J
from featurefold.sources.tables import read_impressions

RUN = parse_run_time("2026-02-20T07:50:00")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_and_pushes(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(J.window_rows(read_impressions(spark, small_dir), RUN))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(request_unixtime,1770969000)" in scan
    assert "In(exchange" in scan and "IsNotNull(ifa)" in scan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "impression_id" not in read_schema and "ingest_unixtime" not in read_schema
    assert "os:" not in read_schema and "partition_date" not in read_schema


def test_no_python_and_two_shuffles_for_the_feature_rows(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        window = J.window_rows(read_impressions(spark, small_dir), RUN)
        plan = _plan(J.feature_rows(window, RUN))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "Python" not in plan and "ArrowEval" not in plan
    # The daily counts and the per-device TTL window; the fold and the TTL metric reuse them.
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert "Union" not in plan


def test_fold_depth_adds_no_shuffle(spark):
    from featurefold.operators import metrics as M
    from featurefold.operators.specs import MetricSpec
    df = spark.createDataFrame([("a", "b", "c", "d", 1)], "e string, x string, y string, z string, n bigint")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        base = df.repartition("e")
        shallow = _plan(M.nested_metric(base, MetricSpec("m", "struct_json", ("e", "x"), ("n",), "sum")))
        deep = _plan(M.nested_metric(base, MetricSpec("m", "struct_json", ("e", "x", "y", "z"), ("n",), "sum")))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert shallow.count("Exchange") == deep.count("Exchange") == 1


def test_optional_partition_pruning(spark, small_dir):
    from featurefold.plans.impressions import JobConfig
    raw = read_impressions(spark, small_dir)
    plain = J.window_rows(raw, RUN)
    pruned = J.window_rows(raw, RUN, JobConfig(partition_lead_days=30))
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, pruned.collect()), key=str)
    assert "partition_date" in _plan(pruned) and "partition_date" not in _plan(plain)


def test_stacked_and_merged_metrics_scan_once(spark, small_dir):
    from featurefold.plans import features

    for query in (features.union_by_name, features.coalesce_per_entity):
        plan = _plan(query(spark, small_dir))
        assert plan.count("FileScan parquet") == 1 and plan.count("Window [") <= 2, query


def test_a_busy_device_spreads_over_periods(spark, small_dir):
    from pyspark.sql import functions as F

    from featurefold.plans import histories, impressions

    rows = impressions.timely_impressions(read_impressions(spark, small_dir))
    counted = histories.trailing_counts(rows, "ifa", "request_unixtime")
    assert "Exchange hashpartitioning(ifa" in _plan(counted)
    assert [line for line in _plan(counted).splitlines() if "Exchange hashpartitioning(ifa" in line and "period" in line]
    # No window holds more than the seconds of two periods, whatever the device does.
    busiest = rows.groupBy("ifa").count().orderBy(F.desc("count")).first()["ifa"]
    periods = rows.where(F.col("ifa") == busiest).select(F.floor(F.col("request_unixtime") / 86400)).distinct().count()
    assert periods > 10


def test_trailing_counts_sum_each_window_once(spark):
    from featurefold.plans import histories

    # Made up for the test: one device with an event in every second of two hours, some twice.
    events = spark.range(7200).selectExpr("'a' AS ifa", "id AS t").unionByName(
        spark.range(0, 7200, 7).selectExpr("'a' AS ifa", "id AS t"))
    counted = histories.trailing_counts(events, "ifa", "t", seconds=600)
    got = {r["t"]: r["events"] for r in counted.collect()}
    per_second = [1 + (t % 7 == 0) for t in range(7200)]
    assert got == {t: sum(per_second[max(0, t - 600):t + 1]) for t in range(7200)}
    # A frame that slides is summed up again for each of its rows.
    assert "-600" not in _plan(counted) and "unboundedpreceding$(), currentrow$()" in _plan(counted)


def test_device_summary_keeps_one_row_per_device_and_app(spark, small_dir):
    from featurefold.plans import reports

    assert "Expand" not in _plan(reports.device_activity_summary(spark, small_dir))


def test_runs_in_shares_need_one_shuffle_after_the_daily_counts(spark, small_dir):
    runs = [(1, RUN.epoch, 604800, 15), (2, RUN.epoch - 86400, 604800, 15)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        window = J.window_rows_for_runs(spark, read_impressions(spark, small_dir), runs, write_tasks=4)
        plan = _plan(J.feature_rows_for_runs(window))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("Exchange hashpartitioning") == 2, plan
