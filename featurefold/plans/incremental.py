"""Run-by-run maintenance of the window table instead of recounting the week.

Between runs ``P`` and ``R`` the closed window ``[R - L, R]`` gains the
impressions of ``(P, R]`` and loses those of ``[P - L, R - L)``. The signed
daily counts of those slices are computed for all new runs in one scan and
appended to the state, partitioned by run. A run's table is the last full
table plus the changes up to that run, merged by the six-column key (a null
key is an ordinary group) when it is read. So a run writes no more than what
changed, and files of earlier runs stay as they are. After ``MERGE_AFTER``
runs the changes are merged into a new full table. A key's latest time only
leaves the window together with all of its rows, so ``max`` stays exact.

The state also says up to which arrival time impressions were read. When a
sequence resumes, impressions that arrived later are added to its next run,
and only those read before are taken off again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold import COUNT_METRIC
from featurefold.functions.runtime import run_time_from_epoch
from featurefold.operators import metrics as M
from featurefold.operators import ttl as T
from featurefold.plans import impressions as J
from featurefold.plans.publishing import day_runs
from featurefold.session import finished_numbers, fresh_folder, mark_done
from featurefold.sources import snapshots as S
from featurefold.sources import tables as Tb

_KEYS = list(M.WINDOW_KEYS)
# Counts per key and their latest time; with the run in the changes, as written by :func:`run_deltas`.
COUNT_SCHEMA = ("ifa string, exchange string, adunit string, activity string, app_id string, "
                "trunc_day_request_unixtime bigint, n bigint, m bigint")
DELTA_SCHEMA = f"{COUNT_SCHEMA}, through bigint, run bigint"
#: Runs after which the changes since the last full table are merged into a new one.
MERGE_AFTER = 96


def run_deltas(spark: SparkSession, raw: DataFrame, runs: list[int], read_before: int, read_now: int,
               cfg: J.JobConfig = J.JobConfig()) -> DataFrame:
    """Signed daily counts of every run after the first, from one scan.

    Run ``R`` (after ``P``) gains the rows of ``(P, R]`` (+1, with their time)
    and loses those of ``[P - L, R - L)`` (-1). The first run's table holds
    arrivals up to ``read_before``: the second run also gains what arrived
    since for ``[R - L, P]``, and loses only what the first one counted. Rows
    meet their slices by an equi-join on a short time slot; the slices follow
    from the schedule, not from the data.
    """
    lb = cfg.lookback_seconds
    slices = [(runs[1], 1, read_before, runs[1] - lb, runs[0])]
    for prev, run in zip(runs, runs[1:]):
        slices += [(run, 1, 0, prev + 1, run), (run, -1, 0, prev - lb, run - lb - 1)]
    pieces = [(run, sign, after, read_before if sign < 0 and run == runs[1] else read_now, *slot)
              for run, sign, after, lo, hi in slices for slot in J.time_slots(lo, hi)]
    at, arrived = F.col("request_unixtime"), F.col("ingest_unixtime")
    changed = (at > runs[0]) | (at < runs[-1] - lb) | (arrived > read_before)
    valid = J.valid_impressions(raw.where(changed), runs[0] - lb, runs[-1], cfg.exchanges,
                                extra=["ingest_unixtime"])
    matched = valid.withColumn("slot", J.time_slot()).join(F.broadcast(spark.createDataFrame(
        pieces, "run bigint, sign int, after bigint, through bigint, slot bigint, lo bigint, hi bigint")), "slot")
    return (matched.where(at.between(F.col("lo"), F.col("hi")))
            .where((arrived > F.col("after")) & (arrived <= F.col("through")))
            .groupBy("run", *_KEYS)
            .agg(F.sum("sign").cast("long").alias("n"), F.max(F.when(F.col("sign") > 0, at)).alias("m")))


def window_state(spark: SparkSession, state_root: str, run: int) -> DataFrame:
    """The counts per key after ``run``: the last full table and the changes since then."""
    full = max(n for n in finished_numbers(spark, f"{state_root}/full") if n <= run)
    counts = spark.read.schema(COUNT_SCHEMA).parquet(f"{state_root}/full/run={full}")
    steps = [n for n in finished_numbers(spark, f"{state_root}/changes") if n > full]
    if steps:
        changes = spark.read.schema(DELTA_SCHEMA).parquet(f"{state_root}/changes").where(
            F.col("through").isin(steps) & (F.col("run") > full) & (F.col("run") <= run))
        counts = counts.unionByName(changes.drop("through", "run"))
    return counts.groupBy(*_KEYS).agg(F.sum("n").alias("n"), F.max("m").alias("m")).where("n > 0")


def _write(df: DataFrame, path: str, *partitions: str) -> None:
    df.write.mode("overwrite").partitionBy(*partitions).parquet(path)
    mark_done(df.sparkSession, path)


def maintain_window(spark: SparkSession, raw: DataFrame, runs: list[int], state_root: str,
                    cfg: J.JobConfig = J.JobConfig()) -> DataFrame:
    """Keep the window table current over ``runs`` (in time order); return the last one.

    The first run is counted in full; the changes of all later ones are appended in one step. Runs
    already completed under ``state_root`` are skipped, so a stopped sequence resumes where it stopped
    and a finished one can be given more runs.
    """
    if not runs:
        raise ValueError("no runs given")
    full, steps = (finished_numbers(spark, f"{state_root}/{part}") for part in ("full", "changes"))
    done = max([*full, *steps], default=None)
    pending = [run for run in runs if done is None or run > done]
    if pending:
        read_now = raw.agg(F.max("ingest_unixtime")).first()[0] or 0
        raw = raw.where(F.col("ingest_unixtime") <= read_now)
        arrivals = spark.createDataFrame([(read_now,)], "read_through bigint")
        if done is None:
            done, read_before = pending.pop(0), read_now
            counted = M.daily_counts(J.valid_impressions(raw, done - cfg.lookback_seconds, done, cfg.exchanges))
            arrivals.write.mode("overwrite").parquet(f"{state_root}/arrivals/run={done}")
            _write(counted.select(*_KEYS, F.col(COUNT_METRIC).alias("n"), F.col("max_request_unixtime").alias("m")),
                   f"{state_root}/full/run={done}")
            full = [done]
        else:
            read_before = spark.read.parquet(f"{state_root}/arrivals/run={done}").first()[0]
    if pending:
        changes = S.spread(run_deltas(spark, raw, [done, *pending], read_before, read_now, cfg), ["run"], _KEYS)
        arrivals.write.mode("overwrite").parquet(f"{state_root}/arrivals/run={runs[-1]}")
        _write(changes, f"{state_root}/changes/through={runs[-1]}", "run")
        if len([run for run in runs if run > full[-1]]) >= MERGE_AFTER:
            _write(window_state(spark, state_root, runs[-1]), f"{state_root}/full/run={runs[-1]}")
    run = run_time_from_epoch(runs[-1])
    counts = window_state(spark, state_root, runs[-1]).select(
        *_KEYS, F.col("n").alias(COUNT_METRIC), F.col("m").alias("max_request_unixtime"))
    with_ttl = T.with_ttl_over_window(counts, ["ifa"], "max_request_unixtime", now=run.epoch,
                                      interval_start=run.epoch - cfg.lookback_seconds, horizon=cfg.horizon)
    return with_ttl.select(*J.WINDOW_COLUMNS)


def window_table_incremental_merge(spark: SparkSession, data_dir: str, day: str = "2026-02-20",
                                   state_root: str | None = None) -> DataFrame:
    """The window table maintained over the day's 15-minute runs, after the last one."""
    runs = day_runs(spark, data_dir, day, 15)
    raw = Tb.read_impressions(spark, data_dir)
    state_root = state_root or fresh_folder(spark, "window-merge")
    return J.to_output(maintain_window(spark, raw, runs, state_root))
