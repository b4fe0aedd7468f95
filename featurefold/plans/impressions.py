"""The impression feature job: the trailing-window table and the feature table.

For a run time ``T`` the job keeps valid in-app impressions of ``[T - L, T]``
(``L`` is the look-back, seven days by default), counts them per device,
exchange, ad unit, activity, app and UTC day, gives each device a TTL, and
folds the counts into one JSON document per device. Both results are
published as Parquet snapshots partitioned by the run minute.

Plan shape (see ``explain``): the scan reads the eleven needed columns with
the time range, device-id null check and exchange list pushed down; the daily
counts are partially aggregated before the first shuffle; the per-device TTL
window is the second and last shuffle, and its partitioning by device is
reused by the scalar metric and by every level of the fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from featurefold import COUNT_METRIC
from featurefold.functions import keys as K
from featurefold.functions import predicates as P
from featurefold.functions.predicates import DEFAULT_EXCHANGES
from featurefold.functions.runtime import PARTITION_COLUMNS, RunTime, parse_run_time
from featurefold.operators import columns as C
from featurefold.operators import filters as Fl
from featurefold.operators import metrics as M
from featurefold.operators import ttl as T
from featurefold.operators.specs import COLUMNAR, STRUCT_JSON, MetricSpec
from featurefold.sources import snapshots as S

WINDOW_TABLE_FOLDER = "sliding_window"
FEATURE_TABLE_FOLDER = "sliding_window_base_columns"
DOCUMENT_COLUMN = "amp_imp_data"
WINDOW_KEYS = M.WINDOW_KEYS
#: Two weeks: rows that arrive later are left out of reports on single events.
MAX_DELAY_SECONDS = 1_209_600
WINDOW_COLUMNS = (*WINDOW_KEYS, COUNT_METRIC, "max_request_unixtime", "ttl")

_PARTITION_FIELDS = [
    StructField("year", IntegerType()),
    StructField("month", StringType()),
    StructField("day", StringType()),
    StructField("hour", StringType()),
    StructField("minute", StringType()),
]
WINDOW_SCHEMA = StructType([
    *[StructField(c, StringType()) for c in WINDOW_KEYS[:-1]],
    StructField("trunc_day_request_unixtime", LongType()),
    StructField(COUNT_METRIC, LongType()),
    StructField("max_request_unixtime", LongType()),
    StructField("ttl", LongType()),
    *_PARTITION_FIELDS,
])
FEATURE_SCHEMA = StructType([
    StructField("ifa", StringType()),
    StructField("ttl", LongType()),
    StructField(DOCUMENT_COLUMN, StringType()),
    *_PARTITION_FIELDS,
])

# The two metrics of the feature document: the nested daily counts and the TTL.
FEATURE_SPECS = (
    MetricSpec(COUNT_METRIC, STRUCT_JSON, WINDOW_KEYS, (COUNT_METRIC,), "sum"),
    MetricSpec("ttl", COLUMNAR, ("ifa",), ("ttl",), "max"),
)


@dataclass(frozen=True)
class JobConfig:
    """Settings of one feature run."""

    lookback_seconds: int = T.DEFAULT_LOOKBACK_SECONDS
    interval_min: int = T.DEFAULT_INTERVAL_MIN
    exchanges: tuple[str, ...] = DEFAULT_EXCHANGES
    write_tasks: int | None = S.DEFAULT_WRITE_TASKS
    partition_lead_days: int | None = None

    @property
    def horizon(self) -> int:
        return T.horizon_seconds(self.lookback_seconds, self.interval_min)


def _keyed_columns() -> list[Column]:
    """The job columns with the derived ad-unit, activity and day keys."""
    return [F.col("ifa"), F.col("exchange"),
            K.composite_key("ad_placement", "ad_format_type").alias("adunit"),
            K.composite_key("activity", "traffic_type").alias("activity"),
            F.col("app_id"), F.col("request_unixtime"), F.col("publisher_type"), F.col("os"),
            K.day_bucket("request_unixtime").alias("trunc_day_request_unixtime")]


def keyed_impressions(raw: DataFrame) -> DataFrame:
    """The job columns with the derived ad-unit, activity and day keys."""
    return raw.select(*_keyed_columns())


def valid_impressions(raw: DataFrame, start: int, end: int,
                      exchanges: Sequence[str] = DEFAULT_EXCHANGES,
                      partition_lead_days: int | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Valid in-app impressions of ``[start, end]`` with the derived keys.

    The same rules as the filter operators, applied as one predicate and one
    projection (a short plan to analyse, which matters when a sequence of
    runs builds many of them). ``extra`` names further input columns to keep.
    ``partition_lead_days`` (off by default) also skips storage-date
    partitions the window cannot need; see ``filters.partition_floor``.
    """
    keep = P.in_trailing_window("request_unixtime", start, end)
    rule = keep & P.is_in_app() & P.is_valid_device_id() & P.is_allowed_exchange(allowed=exchanges)
    if partition_lead_days is not None:
        rule = rule & (F.col("partition_date") >= Fl.partition_floor(start, partition_lead_days))
    return raw.where(rule).select(*_keyed_columns(), *extra)


def timely_impressions(raw: DataFrame, exchanges: Sequence[str] = DEFAULT_EXCHANGES,
                       max_delay: int = MAX_DELAY_SECONDS) -> DataFrame:
    """Valid in-app impressions of any time that arrived at most ``max_delay`` seconds after their event.

    Rows without event time, or with one after their arrival, are left out. All columns stay.
    """
    delay = F.col("ingest_unixtime") - F.col("request_unixtime")
    return raw.where(P.is_in_app() & P.is_valid_device_id() & P.is_allowed_exchange(allowed=exchanges)
                     & delay.between(0, max_delay))


def valid_for_run(raw: DataFrame, run: RunTime, cfg: JobConfig = JobConfig()) -> DataFrame:
    return valid_impressions(raw, run.epoch - cfg.lookback_seconds, run.epoch, cfg.exchanges,
                             partition_lead_days=cfg.partition_lead_days)


def window_rows(raw: DataFrame, run: RunTime, cfg: JobConfig = JobConfig()) -> DataFrame:
    """Daily counts per six-column key with the device TTL (no partition columns)."""
    start = run.epoch - cfg.lookback_seconds
    counts = M.daily_counts(valid_for_run(raw, run, cfg))
    T.check_interval(start, run.epoch)
    with_ttl = T.with_ttl_over_window(counts, ["ifa"], "max_request_unixtime",
                                      now=run.epoch, interval_start=start, horizon=cfg.horizon)
    return with_ttl.select(*WINDOW_COLUMNS)


def window_table(raw: DataFrame, run: RunTime, cfg: JobConfig = JobConfig()) -> DataFrame:
    """The published window table of a run: window rows plus the run's partition columns."""
    return C.run_partition_columns(window_rows(raw, run, cfg), run)


def feature_metrics(window: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per device: the nested count object (native map) and the greatest TTL."""
    return M.multi_metric(window, FEATURE_SPECS, by, unique_paths=WINDOW_KEYS)


def feature_rows(window: DataFrame, run: RunTime) -> DataFrame:
    """One row per device: ``ifa, ttl, amp_imp_data``."""
    return C.feature_document(feature_metrics(window), [COUNT_METRIC], run.millis,
                              out=DOCUMENT_COLUMN)


def feature_table(window: DataFrame, run: RunTime) -> DataFrame:
    return C.run_partition_columns(feature_rows(window, run), run)


def publish(spark: SparkSession, df: DataFrame, root: str, table: str | None,
            partitions: Sequence[dict[str, object]], write_tasks: int | None) -> None:
    """Write a snapshot and register its partitions in ``table`` (if given)."""
    S.write_snapshot(df, root, PARTITION_COLUMNS, write_tasks)
    if table:
        S.register_partitions(spark, table,
                              [(v, S.partition_location(root, v)) for v in partitions])


def ensure_tables(spark: SparkSession, prefix: str, window_table_name: str,
                  feature_table_name: str) -> None:
    """Create the two catalog tables over their folders when they do not exist yet."""
    S.create_snapshot_table(spark, window_table_name, WINDOW_SCHEMA, PARTITION_COLUMNS,
                            f"{prefix}/{WINDOW_TABLE_FOLDER}")
    S.create_snapshot_table(spark, feature_table_name, FEATURE_SCHEMA, PARTITION_COLUMNS,
                            f"{prefix}/{FEATURE_TABLE_FOLDER}")


def refresh(spark: SparkSession, raw: DataFrame, run_time: str, prefix: str,
            window_table_name: str | None, feature_table_name: str | None,
            cfg: JobConfig = JobConfig()) -> DataFrame:
    """One feature run: validate ``run_time``, publish the window table, then the feature table.

    A malformed run time raises before anything is read. The window table is
    persisted (memory and disk, recomputable from lineage if an executor is
    lost) because both writes use it, and released afterwards. Returns one
    row per published table: ``table, rows, partition``.
    """
    run = parse_run_time(run_time)
    window = window_table(raw, run, cfg).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        window_root = f"{prefix}/{WINDOW_TABLE_FOLDER}"
        feature_root = f"{prefix}/{FEATURE_TABLE_FOLDER}"
        publish(spark, window, window_root, window_table_name, [run.partition_values],
                cfg.write_tasks)
        features = feature_table(window.drop(*PARTITION_COLUMNS), run)
        publish(spark, features, feature_root, feature_table_name, [run.partition_values],
                cfg.write_tasks)
    finally:
        window.unpersist()
    counts = []
    for name, root, schema in ((WINDOW_TABLE_FOLDER, window_root, WINDOW_SCHEMA),
                               (FEATURE_TABLE_FOLDER, feature_root, FEATURE_SCHEMA)):
        part = S.partition_location(root, run.partition_values)
        n = spark.read.schema(StructType(schema.fields[:-5])).parquet(part).count()
        counts.append((name, n, run.partition_path))
    return spark.createDataFrame(counts, "table string, rows bigint, partition string")


# ---------------------------------------------------------------------------
# Several runs computed together (backfills, snapshot series).


SLOT_SECONDS = 900


def time_slots(lo: int, hi: int) -> list[tuple[int, int, int]]:
    """``[lo, hi]`` cut into slots of the clock: each one's start, and its first and last second inside."""
    return [(slot, max(lo, slot), min(hi, slot + SLOT_SECONDS - 1))
            for slot in range(lo - lo % SLOT_SECONDS, hi + 1, SLOT_SECONDS)]


def time_slot(time: str | Column = "request_unixtime") -> Column:
    """The start of the slot that holds ``time``."""
    t = F.col(time) if isinstance(time, str) else time
    return t - F.pmod(t, F.lit(SLOT_SECONDS))


#: Column that deals the devices of a run over the tasks that compute and write it.
SHARE = "share"
#: Runs computed together. Their rows are on disk at the same time, so this bounds the space a backfill takes.
RUNS_AT_ONCE = 24


def in_batches(runs: Sequence[tuple[int, int, int, int]],
               size: int = RUNS_AT_ONCE) -> list[list[tuple[int, int, int, int]]]:
    """``runs`` in groups of neighbours in time, whose windows overlap most."""
    ordered = sorted(runs, key=lambda run: (run[1], run[0]))
    return [ordered[i:i + size] for i in range(0, len(ordered), size)]


def in_shares(rows: DataFrame, tasks: int = S.DEFAULT_WRITE_TASKS) -> DataFrame:
    """Deal the rows of each run over ``tasks`` tasks by device, in a column that later steps keep as a key.

    Every step per run and device, and the write itself, then works without another shuffle.
    """
    return (rows.withColumn(SHARE, F.pmod(F.xxhash64("ifa"), F.lit(tasks)).cast("int"))
            .repartition("run_id", SHARE))


def share_key(rows: DataFrame) -> list[str]:
    return [SHARE] if SHARE in rows.columns else []


def run_days(spark: SparkSession, runs: Sequence[tuple[int, int, int, int]]) -> DataFrame:
    """Every day a run's window touches: ``run_id, run_unixtime, window_start, horizon,
    trunc_day_request_unixtime, lo, hi``.

    ``[lo, hi]`` is the part of the day inside the window. Built on the driver from the schedule.
    """
    rows = []
    for run_id, epoch, lookback, interval_min in runs:
        start = epoch - lookback
        horizon = T.horizon_seconds(lookback, interval_min)
        for day in range(start - start % 86400, epoch - epoch % 86400 + 1, 86400):
            rows.append((run_id, epoch, start, horizon, day, max(day, start), min(day + 86399, epoch)))
    schema = ("run_id bigint, run_unixtime bigint, window_start bigint, horizon bigint, "
              "trunc_day_request_unixtime bigint, lo bigint, hi bigint")
    return spark.createDataFrame(rows, schema)


def counts_for_runs(spark: SparkSession, raw: DataFrame,
                    runs: Sequence[tuple[int, int, int, int]],
                    exchanges: Sequence[str] = DEFAULT_EXCHANGES,
                    write_tasks: int | None = None) -> DataFrame:
    """The daily counts of several runs at once, keyed by ``run_id``.

    ``runs`` holds ``(run_id, run_unixtime, lookback_seconds, interval_min)``
    (a schedule: configuration-sized). The input is scanned and aggregated
    once over the union of the windows. A window covers whole UTC days except
    at its two ends, so rows are counted per day, and per second on days that
    some window covers only in part. The counts then go to every run whose
    window holds them, by an equi-join on the day with the run-by-day table,
    whose size follows from the schedule and not from the data. With
    ``write_tasks`` they come in shares; see :func:`in_shares`.
    """
    if not runs:
        raise ValueError("no runs given")
    for _, epoch, lookback, _ in runs:
        T.check_interval(epoch - lookback, epoch)
    lo = min(e - lb for _, e, lb, _ in runs)
    hi = max(e for _, e, _, _ in runs)
    day = F.col("trunc_day_request_unixtime")
    second = F.when(day.isin(edge_days(runs)), F.col("request_unixtime"))
    counted = M.daily_counts(valid_impressions(raw, lo, hi, exchanges).withColumn("second", second),
                             [*WINDOW_KEYS, "second"])
    rows = (counted.join(F.broadcast(run_days(spark, runs)), "trunc_day_request_unixtime")
            .where(F.col("second").isNull() | F.col("second").between(F.col("lo"), F.col("hi"))))
    if write_tasks:
        rows = in_shares(rows, write_tasks)
    return (rows.groupBy("run_id", *share_key(rows), "run_unixtime", "window_start", "horizon", *WINDOW_KEYS)
            .agg(F.sum(COUNT_METRIC).alias(COUNT_METRIC),
                 F.max("max_request_unixtime").alias("max_request_unixtime")))


def window_rows_for_runs(spark: SparkSession, raw: DataFrame,
                         runs: Sequence[tuple[int, int, int, int]],
                         exchanges: Sequence[str] = DEFAULT_EXCHANGES,
                         write_tasks: int | None = None) -> DataFrame:
    """Window rows of several runs at once, keyed by ``run_id``: their daily counts with the device TTL."""
    counts = counts_for_runs(spark, raw, runs, exchanges, write_tasks)
    with_ttl = T.with_ttl_over_window(
        counts, ["run_id", *share_key(counts), "ifa"], "max_request_unixtime", now=F.col("run_unixtime"),
        interval_start=F.col("window_start"), horizon=F.col("horizon"))
    return with_ttl.select("run_id", *share_key(counts), "run_unixtime", *WINDOW_COLUMNS)


def edge_days(runs: Sequence[tuple[int, int, int, int]]) -> list[int]:
    """Days that some run's window covers only in part."""
    out = set()
    for _, epoch, lookback, _ in runs:
        start = epoch - lookback
        if start % 86400:
            out.add(start - start % 86400)
        if epoch % 86400 != 86399:
            out.add(epoch - epoch % 86400)
    return sorted(out)


def feature_rows_for_runs(window: DataFrame) -> DataFrame:
    """Feature rows of several runs: ``run_id, run_unixtime, ifa, ttl, amp_imp_data``.

    ``run_unixtime`` depends on ``run_id`` alone, so carrying it as a key keeps
    the window's partitioning by ``(run_id, ifa)`` valid for the whole fold.
    """
    metrics = feature_metrics(window, by=["run_id", *share_key(window), "run_unixtime"])
    return C.feature_document(metrics, [COUNT_METRIC],
                              F.col("run_unixtime") * 1000, out=DOCUMENT_COLUMN,
                              keep=("run_id", "run_unixtime", "ifa", "ttl"))


def to_output(window: DataFrame) -> DataFrame:
    """Window rows with the count column under its short output name."""
    return window.withColumnRenamed(COUNT_METRIC, "impression_count")


def metric_tree(column: str | Column = DOCUMENT_COLUMN) -> Column:
    """The count object of a feature document, parsed back into native maps."""
    c = F.col(column) if isinstance(column, str) else column
    schema = (f"struct<{COUNT_METRIC}: map<string, map<string, map<string, "
              "map<string, map<string, bigint>>>>>>")
    return F.from_json(c, schema)[COUNT_METRIC]


def publish_window_table(spark: SparkSession, window: DataFrame, run: RunTime, prefix: str,
                         table: str | None, cfg: JobConfig = JobConfig()) -> str:
    """Publish window rows of one run; returns the snapshot root."""
    root = f"{prefix}/{WINDOW_TABLE_FOLDER}"
    publish(spark, C.run_partition_columns(window, run), root, table, [run.partition_values],
            cfg.write_tasks)
    return root


def publish_feature_table(spark: SparkSession, window: DataFrame, run: RunTime, prefix: str,
                          table: str | None, cfg: JobConfig = JobConfig()) -> str:
    """Publish the feature rows built from ``window``; returns the snapshot root."""
    root = f"{prefix}/{FEATURE_TABLE_FOLDER}"
    publish(spark, feature_table(window, run), root, table, [run.partition_values],
            cfg.write_tasks)
    return root


def partition_filter(run: RunTime) -> Column:
    cond = F.lit(True)
    for k, v in run.partition_values.items():
        cond = cond & (F.col(k) == F.lit(v))
    return cond
