"""Metric queries: scalar and nested metrics, their merge, and the feature document.

Metrics are configured by the ``metric_specs`` table (see
``featurefold.operators.specs``). Queries over the window table checkpoint it
first: every metric is a separate branch over the same rows, and the
checkpoint both cuts the lineage and keeps its partitioning by device, so no
branch recomputes or reshuffles the daily counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold import COUNT_METRIC
from featurefold.functions.runtime import parse_run_time
from featurefold.operators import metrics as M
from featurefold.operators import specs as Sp
from featurefold.operators.specs import STRUCT_JSON, MetricSpec
from featurefold.plans import impressions as J
from featurefold.plans.defaults import DEFAULT_LOOKBACK, DEFAULT_RUN_TIME
from featurefold.plans.defaults import WINDOW_ROWS_SQL
from featurefold.session import shared_root
from featurefold.sources import tables as S

APP_DAY_METRIC = "impressions__app_day_counts"
LATEST_SIGNALS = MetricSpec("latest_signals", STRUCT_JSON, ("ifa", "signal"),
                            ("value", "observed_unixtime"), "max_by")
EARLIEST_SIGNALS = MetricSpec("earliest_signals", STRUCT_JSON, ("ifa", "signal"),
                              ("value", "observed_unixtime"), "min_by")
LAST_SEEN_TREE = MetricSpec("last_seen_tree", STRUCT_JSON, M.WINDOW_KEYS,
                            ("max_request_unixtime",), None)

# Averages and distinct counts, given as functions. The sketch stays small for devices with few apps.
CUSTOM_METRICS = (
    MetricSpec("mean_count", Sp.COLUMNAR, ("ifa",), (COUNT_METRIC,), F.avg),
    MetricSpec("apps_approx", Sp.COLUMNAR, ("ifa",), ("app_id",), lambda app: F.hll_sketch_estimate(
        F.hll_sketch_agg(F.when(app.isNotNull(), F.xxhash64(app)), 13))),
    MetricSpec("mean_count_per_exch", STRUCT_JSON, ("ifa", "exchange"), (COUNT_METRIC,), F.avg),
    MetricSpec("app_days_per_exch", STRUCT_JSON, ("ifa", "exchange"),
               ("app_id", "trunc_day_request_unixtime"), F.count_distinct),
)


def checkpointed_window(spark: SparkSession, data_dir: str,
                        run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Window rows of a run, checkpointed to the shared folder (eagerly)."""
    shared_root(spark)
    raw = S.read_impressions(spark, data_dir)
    return J.window_rows(raw, parse_run_time(run_time)).checkpoint(eager=True)


def _specs(spark: SparkSession, data_dir: str, agg_type: str | None = None) -> list[MetricSpec]:
    return Sp.load_specs(S.read_table(spark, data_dir, "metric_specs"), True, agg_type)


def json_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Serialise map columns to JSON text; other columns pass through."""
    return df.withColumns({n: F.to_json(n) for n in names})


def scalar_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enabled scalar metrics per device over the window table, in one aggregate."""
    window = J.window_rows(S.read_impressions(spark, data_dir), parse_run_time(DEFAULT_RUN_TIME))
    return M.scalar_metrics(window, _specs(spark, data_dir, Sp.COLUMNAR))


def nested_metric(spark: SparkSession, data_dir: str, metric: str = APP_DAY_METRIC) -> DataFrame:
    """One configured nested metric per device as JSON text (app, then day, by default)."""
    spec = Sp.specs_by_name(_specs(spark, data_dir), metric)[0]
    window = J.window_rows(S.read_impressions(spark, data_dir), parse_run_time(DEFAULT_RUN_TIME))
    return json_columns(M.nested_metric(window, spec), [spec.name])


def nested_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: its latest reported value per signal, with deterministic ties."""
    sig = S.read_table(spark, data_dir, "device_signals")
    return json_columns(M.nested_metric(sig, LATEST_SIGNALS), [LATEST_SIGNALS.name])


def nested_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: its earliest reported value per signal, with deterministic ties."""
    sig = S.read_table(spark, data_dir, "device_signals")
    return json_columns(M.nested_metric(sig, EARLIEST_SIGNALS), [EARLIEST_SIGNALS.name])


def nested_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: last-seen time nested by exchange, ad unit, activity, app and day."""
    window = J.window_rows(S.read_impressions(spark, data_dir), parse_run_time(DEFAULT_RUN_TIME))
    return json_columns(M.nested_metric(window, LAST_SEEN_TREE), [LAST_SEEN_TREE.name])


def multi_metric_native(spark: SparkSession, data_dir: str,
                        run_time: str = DEFAULT_RUN_TIME) -> tuple[DataFrame, list[MetricSpec]]:
    """All enabled, accepted metrics per device with nested metrics as native maps."""
    specs = _specs(spark, data_dir)
    window = checkpointed_window(spark, data_dir, run_time)
    return M.multi_metric(window, specs), specs


def multi_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enabled, accepted metric per device; nested metrics as JSON text."""
    df, specs = multi_metric_native(spark, data_dir)
    nested = [s.name for s in specs if s.agg_type == STRUCT_JSON]
    return json_columns(df, nested).withColumnRenamed(COUNT_METRIC, "impression_count")


def custom_aggregate_metrics(spark: SparkSession, data_dir: str,
                             metrics: Sequence[MetricSpec] = CUSTOM_METRICS) -> DataFrame:
    """Metrics per device from aggregates the caller supplies; nested metrics as JSON text."""
    df = M.multi_metric(checkpointed_window(spark, data_dir), metrics)
    return json_columns(df, [m.name for m in metrics if m.agg_type == STRUCT_JSON])


def metric_spec_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each metric specification with whether it is accepted and why not."""
    return Sp.validate_specs(S.read_table(spark, data_dir, "metric_specs"))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scalar TTL rows stacked with nested app-day rows, matched by column name.

    Both metrics come from one pass over the window rows.
    """
    specs = Sp.specs_by_name(_specs(spark, data_dir), "ttl", APP_DAY_METRIC)
    window = J.window_rows(S.read_impressions(spark, data_dir), parse_run_time(DEFAULT_RUN_TIME))
    metrics = json_columns(M.multi_metric(window, specs), [APP_DAY_METRIC])
    return M.stacked(metrics, ["ifa"], ["ttl", APP_DAY_METRIC])


def coalesce_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked metric rows merged into one row per device."""
    return M.coalesce_per_entity(union_by_name(spark, data_dir), ["ifa"], ["ttl", APP_DAY_METRIC])


def top1_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """One window row per device and exchange: most recent, then busiest."""
    window = J.window_rows(S.read_impressions(spark, data_dir), parse_run_time(DEFAULT_RUN_TIME))
    rows = window.select(*M.WINDOW_KEYS, COUNT_METRIC, "max_request_unixtime")
    top = M.top1_per_group(rows, ["ifa", "exchange"], ["max_request_unixtime", COUNT_METRIC])
    return J.to_output(top)


def feature_document(spark: SparkSession, data_dir: str,
                     run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Per device: all metrics but ``ttl`` and the update time packed into one JSON document.

    Members are named as the columns of :func:`multi_metric` (the count tree
    as ``impression_count``), in that order; nested metrics are objects.
    """
    df, specs = multi_metric_native(spark, data_dir, run_time)
    df = df.withColumnRenamed(COUNT_METRIC, "impression_count")
    metrics = [c for c in df.columns if c not in ("ifa", "ttl")]
    doc = F.to_json(F.struct(*[F.col(m) for m in metrics],
                             F.lit(parse_run_time(run_time).millis).alias("updated_at")))
    return df.select("ifa", "ttl", doc.alias("feature_doc"))


def _sum_values(m: Column, depth: int, leaf) -> Column:
    """Fold nested map values ``depth`` levels down, applying ``leaf`` at the bottom."""
    if depth == 0:
        return leaf(m)
    return F.aggregate(F.map_values(m), F.lit(0).cast("long"),
                       lambda acc, x: acc + _sum_values(x, depth - 1, leaf))


def tree_leaf_count(tree: Column) -> Column:
    """Number of day-count leaves in a five-level count object."""
    return _sum_values(tree, 4, lambda days: F.size(days).cast("long"))


def tree_leaf_total(tree: Column) -> Column:
    """Sum of the day-count leaves of a five-level count object."""
    return _sum_values(tree, 4, lambda days: F.aggregate(
        F.map_values(days), F.lit(0).cast("long"), lambda a, v: a + F.coalesce(v, F.lit(0))))


def tree_path_count(tree: Column) -> Column:
    """App objects under each activity object, an empty activity object counting once."""
    return _sum_values(tree, 3, lambda apps: F.greatest(F.size(apps), F.lit(1)).cast("long"))


def feature_document_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: document length, day-count leaves and app paths of its feature document."""
    window = checkpointed_window(spark, data_dir)
    metrics = J.feature_metrics(window)
    run = parse_run_time(DEFAULT_RUN_TIME)
    tree = F.col(COUNT_METRIC)
    doc = F.to_json(F.struct(tree, F.lit(run.millis).alias("updated_at")))
    return metrics.select(
        "ifa", F.length(doc).cast("long").alias("doc_chars"),
        tree_leaf_count(tree).alias("leaves"), tree_path_count(tree).alias("paths"))


def window_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: window count total, its null-app part, and the leaf total of its document.

    The document total is read back from the published JSON text, so the
    check covers serialisation as well as the fold.
    """
    window = checkpointed_window(spark, data_dir)
    run = parse_run_time(DEFAULT_RUN_TIME)
    totals = window.groupBy("ifa").agg(
        F.sum(COUNT_METRIC).alias("window_total"),
        F.coalesce(F.sum(F.when(F.col("app_id").isNull(), F.col(COUNT_METRIC))),
                   F.lit(0)).cast("long").alias("null_app_total"))
    docs = J.feature_rows(window, run).select(
        "ifa", tree_leaf_total(J.metric_tree(J.DOCUMENT_COLUMN)).alias("doc_total"))
    return totals.join(docs, "ifa", "left")


def feature_churn(spark: SparkSession, data_dir: str,
                  previous_run: str = "2026-02-19T07:50:00",
                  current_run: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Devices new, kept and dropped between two runs, and kept devices whose counts changed.

    Both runs are computed in one scan; the comparison is one ``groupBy`` on
    the device over digests of both runs' count objects (no join).
    """
    r0, r1 = parse_run_time(previous_run), parse_run_time(current_run)
    raw = S.read_impressions(spark, data_dir)
    runs = [(0, r0.epoch, DEFAULT_LOOKBACK, 15), (1, r1.epoch, DEFAULT_LOOKBACK, 15)]
    # Dealt by run and device once, the counts need no further shuffle for the levels of the object.
    counts = J.counts_for_runs(spark, raw, runs).repartition("run_id", "ifa")
    metrics = M.nested_metric(counts, J.FEATURE_SPECS[0], by=["run_id"], unique_paths=True)
    doc = F.sha2(F.to_json(COUNT_METRIC), 256)
    per_device = metrics.groupBy("ifa").agg(
        F.max(F.when(F.col("run_id") == 0, doc)).alias("d0"),
        F.max(F.when(F.col("run_id") == 1, doc)).alias("d1"))
    d0, d1 = F.col("d0"), F.col("d1")
    summary = per_device.agg(
        F.count(F.when(d0.isNull() & d1.isNotNull(), 1)).alias("new"),
        F.count(F.when(d0.isNotNull() & d1.isNull(), 1)).alias("dropped"),
        F.count(F.when(d0.isNotNull() & d1.isNotNull(), 1)).alias("kept"),
        F.count(F.when(d0.isNotNull() & d1.isNotNull() & (d0 != d1), 1)).alias("changed"))
    return summary.select(F.expr(
        "stack(3, 'new', new, 0L, 'dropped', dropped, 0L, 'kept', kept, changed) "
        "AS (status, devices, changed)"))


def combined_device_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active device: its count tree, its latest signals (or null) and the update time."""
    window = checkpointed_window(spark, data_dir)
    run = parse_run_time(DEFAULT_RUN_TIME)
    metrics = J.feature_metrics(window)
    signals = M.nested_metric(S.read_table(spark, data_dir, "device_signals"), LATEST_SIGNALS)
    joined = metrics.join(signals, "ifa", "left")
    doc = F.to_json(F.struct(F.col(COUNT_METRIC), F.col("latest_signals").alias("signals"),
                             F.lit(run.millis).alias("updated_at")),
                    {"ignoreNullFields": "false"})
    return joined.select("ifa", "ttl", doc.alias("profile_doc"))


def json_levels_sql(source: str, keys: list[str], value: str, name: str) -> str:
    """DuckDB SQL folding ``value`` per full key path into sorted JSON text levels."""
    sql = source
    current = value
    for i in range(len(keys) - 1, 0, -1):
        prefix = ", ".join(keys[:i])
        k = keys[i]
        out = name if i == 1 else f"lvl{i}"
        sql = (f"SELECT {prefix}, '{{' || coalesce(string_agg(CAST(to_json(CAST({k} AS VARCHAR)) AS VARCHAR)"
               f" || ':' || {current}, ',' ORDER BY CAST({k} AS VARCHAR)) FILTER (WHERE {k} IS NOT NULL), '')"
               f" || '}}' AS {out} FROM ({sql}) GROUP BY ALL")
        current = out
    return sql


_WINDOW = f"({WINDOW_ROWS_SQL})"

SCALAR_METRICS_SQL = f"""
SELECT ifa, max(ttl) AS ttl, CAST(sum(impression_count) AS BIGINT) AS impressions__count_7d,
       count(DISTINCT trunc_day_request_unixtime) AS impressions__days_active_7d
FROM {_WINDOW} GROUP BY ifa"""
APP_DAY_COUNTS_SQL = json_levels_sql(
    f"SELECT ifa, app_id, trunc_day_request_unixtime, CAST(CAST(sum(impression_count) AS BIGINT) AS VARCHAR) AS v "
    f"FROM {_WINDOW} GROUP BY ALL",
    ["ifa", "app_id", "trunc_day_request_unixtime"], "v", "impressions__app_day_counts")
STACKED_METRICS_SQL = f"""
SELECT ifa, ttl, NULL AS impressions__app_day_counts FROM ({SCALAR_METRICS_SQL})
UNION ALL SELECT ifa, NULL, impressions__app_day_counts FROM ({APP_DAY_COUNTS_SQL})"""
MERGED_METRICS_SQL = f"""
SELECT ifa, max(ttl) AS ttl, max(impressions__app_day_counts) AS impressions__app_day_counts
FROM ({STACKED_METRICS_SQL}) GROUP BY ifa"""
LAST_SEEN_TREE_SQL = json_levels_sql(
    f"SELECT *, CAST(max_request_unixtime AS VARCHAR) AS v FROM {_WINDOW}",
    list(M.WINDOW_KEYS), "v", "last_seen_tree")
METRIC_SPEC_CHECKS_SQL = """
SELECT metric_name, reason IS NULL AS accepted, reason FROM (
  SELECT metric_name, CASE
    WHEN agg_type IS NULL OR agg_type NOT IN ('struct_json', 'columnar') THEN 'unknown_agg_type'
    WHEN group_cols IS NULL OR len(group_cols) = 0 THEN 'no_group_cols'
    WHEN agg_type = 'struct_json' AND len(group_cols) < 2 THEN 'no_nesting_level'
    WHEN metric_cols IS NULL OR len(metric_cols) = 0 THEN 'no_metric_cols'
    WHEN agg_func IS NULL OR agg_func NOT IN ('sum', 'max', 'min', 'max_by', 'min_by', 'count_distinct') THEN 'unknown_agg_func'
    WHEN agg_func IN ('max_by', 'min_by') AND len(metric_cols) <> 2 THEN 'bad_arity'
    WHEN agg_type = 'columnar' AND len(group_cols) <> 1 THEN 'not_per_entity'
  END AS reason FROM metric_specs)"""
TOP_ROW_PER_DEVICE_EXCHANGE_SQL = f"""
SELECT ifa, exchange, adunit, activity, app_id, trunc_day_request_unixtime, impression_count, max_request_unixtime
FROM {_WINDOW}
QUALIFY row_number() OVER (PARTITION BY ifa, exchange
   ORDER BY max_request_unixtime DESC NULLS LAST, impression_count DESC NULLS LAST,
            adunit DESC, activity DESC, app_id DESC NULLS LAST, trunc_day_request_unixtime DESC) = 1"""
LATEST_SIGNALS_SQL = json_levels_sql(
    "SELECT ifa, signal, CASE WHEN value IS NULL THEN 'null' ELSE CAST(to_json(value) AS VARCHAR) END AS v "
    "FROM device_signals QUALIFY row_number() OVER (PARTITION BY ifa, signal "
    "ORDER BY observed_unixtime DESC NULLS LAST, value DESC NULLS LAST) = 1",
    ["ifa", "signal"], "v", "latest_signals")
EARLIEST_SIGNALS_SQL = json_levels_sql(
    "SELECT ifa, signal, CASE WHEN value IS NULL THEN 'null' ELSE CAST(to_json(value) AS VARCHAR) END AS v "
    "FROM device_signals QUALIFY row_number() OVER (PARTITION BY ifa, signal "
    "ORDER BY observed_unixtime ASC NULLS LAST, value ASC NULLS LAST) = 1",
    ["ifa", "signal"], "v", "earliest_signals")
RECONCILED_TOTALS_SQL = f"""
SELECT ifa, CAST(sum(impression_count) AS BIGINT) AS window_total,
       CAST(coalesce(sum(impression_count) FILTER (WHERE app_id IS NULL), 0) AS BIGINT) AS null_app_total,
       CAST(coalesce(sum(impression_count) FILTER (WHERE app_id IS NOT NULL), 0) AS BIGINT) AS doc_total
FROM {_WINDOW} GROUP BY ifa"""
