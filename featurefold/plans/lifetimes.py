"""Device time-to-live reports and the run-by-run TTL replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.operators import filters as Fl
from featurefold.operators import ttl as T
from featurefold.plans import impressions as J
from featurefold.plans.publishing import day_runs
from featurefold.plans.defaults import (DEFAULT_HORIZON, DEFAULT_TTL_INTERVAL_SECONDS,
                                        DEFAULT_TTL_NOW)
from featurefold.session import finished_numbers, fresh_folder, mark_done
from featurefold.sources import tables as Tb


def _devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fl.filter_device_id(Tb.read_impressions(spark, data_dir).select("ifa", "request_unixtime"))


def ttl_incremental(spark: SparkSession, data_dir: str, now: int = DEFAULT_TTL_NOW,
                    interval_seconds: int = DEFAULT_TTL_INTERVAL_SECONDS,
                    horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Per kept device: last seen and TTL, ``-2`` for devices idle in the last interval."""
    return T.ttl_per_entity(_devices(spark, data_dir), ["ifa"], "request_unixtime",
                            now, now - interval_seconds, horizon, full_window=False)


def ttl_full(spark: SparkSession, data_dir: str, now: int = DEFAULT_TTL_NOW,
             interval_seconds: int = DEFAULT_TTL_INTERVAL_SECONDS,
             horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Per kept device: last seen and its remaining TTL, idle devices included."""
    return T.ttl_per_entity(_devices(spark, data_dir), ["ifa"], "request_unixtime",
                            now, now - interval_seconds, horizon, full_window=True)


def ttl_case_counts(spark: SparkSession, data_dir: str, now: int = DEFAULT_TTL_NOW,
                    interval_seconds: int = DEFAULT_TTL_INTERVAL_SECONDS,
                    horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Devices per TTL case: active, idle, expired, future, undated."""
    return T.ttl_case_counts(_devices(spark, data_dir), ["ifa"], "request_unixtime",
                             now, now - interval_seconds, horizon)


ACTIVE_SCHEMA = "ifa string, last_active_run bigint, expires_at bigint"
#: Steps of a replay after which their records are merged into one table.
MERGE_AFTER = 96


def active_per_run(spark: SparkSession, raw: DataFrame, runs: list[int],
                   cfg: J.JobConfig = J.JobConfig()) -> DataFrame:
    """Per run and device active in it: ``run, ifa, last_active_run, expires_at``.

    One scan over all runs' intervals: valid rows are matched to the runs
    whose interval ``[R - interval, R]`` holds them by an equi-join on a short
    time slot, against a table whose size follows from the schedule.
    """
    interval = cfg.interval_min * 60
    pieces = [(r, *slot) for r in runs for slot in J.time_slots(r - interval, r)]
    intervals = F.broadcast(spark.createDataFrame(pieces, "run bigint, slot bigint, lo bigint, hi bigint"))
    valid = J.valid_impressions(raw, min(runs) - interval, max(runs), cfg.exchanges)
    latest = (valid.withColumn("slot", J.time_slot()).join(intervals, "slot")
              .where(F.col("request_unixtime").between(F.col("lo"), F.col("hi")))
              .groupBy("run", "ifa").agg(F.max("request_unixtime").alias("l")))
    return latest.select("run", "ifa", F.col("run").alias("last_active_run"),
                         (F.col("run") + T.remaining_ttl(F.col("l"), F.col("run"), cfg.horizon))
                         .cast("long").alias("expires_at"))


def _latest_active(records: DataFrame) -> DataFrame:
    """Each device's latest active run, with the expiry it got there."""
    return (records.groupBy("ifa").agg(F.max(F.struct("last_active_run", "expires_at")).alias("s"))
            .select("ifa", "s.last_active_run", "s.expires_at"))


def _ttl_state(spark: SparkSession, state_root: str, run: int) -> DataFrame:
    """Every device's record after ``run``: the last merged table and the steps since then."""
    merged = max((n for n in finished_numbers(spark, f"{state_root}/merged") if n <= run), default=-1)
    folders = [f"{state_root}/active/run={n}" for n in finished_numbers(spark, f"{state_root}/active") if merged < n <= run]
    folders += [f"{state_root}/merged/run={merged}"] if merged >= 0 else []
    return _latest_active(spark.read.schema(ACTIVE_SCHEMA).parquet(*folders))


def replay_ttl_runs(spark: SparkSession, raw: DataFrame, runs: list[int], state_root: str,
                    cfg: J.JobConfig = J.JobConfig()) -> DataFrame:
    """Replay refresh runs in time order, keeping each device's latest active run and expiry.

    Run ``R`` marks devices with a valid impression in its last interval
    ``[R - interval, R]`` (their latest valid time ``L`` is then in it) and
    gives them ``expires_at = R + ttl`` with ``ttl = horizon - (R - L)``; idle
    devices keep the expiry of their last active run. So a step, which is one
    run or several, writes only the devices active in it, and what earlier
    steps have written stays as it is. Readers take each device's latest
    record; every ``MERGE_AFTER`` steps these are merged into one table. A
    stopped replay resumes after the last completed step and a finished one
    can be given more runs; that step also adds what has since arrived for the
    earlier ones.
    """
    done = finished_numbers(spark, f"{state_root}/active")
    if not done or done[-1] < runs[-1]:
        step = f"{state_root}/active/run={runs[-1]}"
        _latest_active(active_per_run(spark, raw, runs, cfg)).write.mode("overwrite").parquet(step)
        mark_done(spark, step)
        if (len(done) + 1) % MERGE_AFTER == 0:
            merged = f"{state_root}/merged/run={runs[-1]}"
            _ttl_state(spark, state_root, runs[-1]).write.mode("overwrite").parquet(merged)
            mark_done(spark, merged)
    return _ttl_state(spark, state_root, runs[-1])


def incremental_ttl_refresh(spark: SparkSession, data_dir: str, day: str = "2026-02-20") -> DataFrame:
    """Replay the day's 15-minute runs; per device its last active run and final expiry."""
    runs = day_runs(spark, data_dir, day, 15)
    raw = Tb.read_impressions(spark, data_dir)
    return replay_ttl_runs(spark, raw, runs, fresh_folder(spark, "ttl-replay"))


_LAST_SEEN = """
SELECT ifa, max(request_unixtime) AS last_seen FROM impressions
WHERE ifa IS NOT NULL AND length(ifa) = 32 AND ifa <> repeat('0', 32) GROUP BY ifa"""
_NOW, _START, _H = DEFAULT_TTL_NOW, DEFAULT_TTL_NOW - DEFAULT_TTL_INTERVAL_SECONDS, DEFAULT_HORIZON

# Device TTLs with the default parameters (DuckDB), incremental and full-window modes.
TTL_INCREMENTAL_SQL = f"""
SELECT ifa, last_seen, CAST(CASE WHEN last_seen >= {_START} THEN {_H} - ({_NOW} - last_seen) ELSE -2 END AS BIGINT) AS ttl
FROM ({_LAST_SEEN}) WHERE last_seen <= {_NOW} AND {_H} - ({_NOW} - last_seen) > 0"""
TTL_FULL_SQL = f"""
SELECT ifa, last_seen, CAST({_H} - ({_NOW} - last_seen) AS BIGINT) AS ttl
FROM ({_LAST_SEEN}) WHERE last_seen <= {_NOW} AND {_H} - ({_NOW} - last_seen) > 0"""
TTL_CASES_SQL = f"""
SELECT case_name, count(*) AS devices FROM (
  SELECT CASE WHEN last_seen IS NULL THEN 'undated' WHEN last_seen > {_NOW} THEN 'future'
              WHEN {_H} - ({_NOW} - last_seen) <= 0 THEN 'expired'
              WHEN last_seen >= {_START} THEN 'active' ELSE 'idle' END AS case_name
  FROM ({_LAST_SEEN})) GROUP BY case_name"""
