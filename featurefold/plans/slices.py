"""Row-level slices of the impression table: projections, filters and derived keys.

Each function reads the tables under ``data_dir`` and returns a lazy
DataFrame; filters keep every column and every repeated row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurefold.functions import keys as K
from featurefold.operators import filters as Fl
from featurefold.operators import metrics as M
from featurefold.operators import ttl as T
from featurefold.plans import impressions as J
from featurefold.plans.defaults import DEFAULT_LOOKBACK, DEFAULT_RUN, DEFAULT_RUN_TIME
from featurefold.plans.defaults import VALID_IMPRESSIONS_SQL
from featurefold.functions.runtime import parse_run_time
from featurefold.sources import tables as S

IMPRESSIONS_TABLE = "impressions"


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The impression table read through the catalog by name, all 13 columns as stored."""
    S.register_path_view(spark, IMPRESSIONS_TABLE, S.table_path(data_dir, IMPRESSIONS_TABLE))
    return S.catalog_scan(spark, IMPRESSIONS_TABLE)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven columns the feature job needs, in its order."""
    return Fl.project_columns(S.read_impressions(spark, data_dir))


def filter_trailing_window(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME,
                           lookback_seconds: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Impressions whose event time lies in ``[T - lookback, T]``."""
    run = parse_run_time(run_time)
    return Fl.filter_trailing_window(S.read_impressions(spark, data_dir),
                                     run.epoch - lookback_seconds, run.epoch)


def filter_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-app impressions: publisher type null or ``app`` in any case."""
    return Fl.filter_publisher(S.read_impressions(spark, data_dir))


def filter_device_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions with a present, 32-character, not-all-zero device id."""
    return Fl.filter_device_id(S.read_impressions(spark, data_dir))


def filter_allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions from the exchanges enabled in the ``exchange_list`` table."""
    allowed = Fl.enabled_exchanges(S.read_table(spark, data_dir, "exchange_list"))
    return Fl.filter_allow_list(S.read_impressions(spark, data_dir), allowed)


def composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-unit and activity keys of every impression."""
    return S.read_impressions(spark, data_dir).select(
        "impression_id", "ingest_unixtime",
        K.composite_key("ad_placement", "ad_format_type").alias("adunit"),
        K.composite_key("activity", "traffic_type").alias("activity"))


def day_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC day start of every impression's event time."""
    return S.read_impressions(spark, data_dir).select(
        "impression_id", "ingest_unixtime", "request_unixtime",
        K.day_bucket("request_unixtime").alias("trunc_day_request_unixtime"))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and latest time per six-column key over every row, unfiltered."""
    keyed = J.keyed_impressions(S.read_impressions(spark, data_dir))
    return J.to_output(M.daily_counts(keyed))


def minimum_slice_counts(spark: SparkSession, data_dir: str,
                         run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Valid in-app impressions per device, exchange, ad unit, activity, app and day."""
    raw = S.read_impressions(spark, data_dir)
    return J.to_output(M.daily_counts(J.valid_for_run(raw, parse_run_time(run_time))))


def entity_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every impression with its device's latest event time over the whole table."""
    raw = S.read_impressions(spark, data_dir).select(
        "impression_id", "ingest_unixtime", "ifa", "request_unixtime")
    return T.attach_last_seen(raw, ["ifa"], "request_unixtime").drop("request_unixtime")


def running_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every impression with its device's latest event time among rows arrived by then.

    Rows are first reduced to one per device and arrival second (partially
    aggregated, so a hot device shrinks to its distinct arrival seconds); a
    running maximum over those is joined back on ``(ifa, ingest_unixtime)``,
    a key that spreads even the hottest device over many tasks.
    """
    raw = S.read_impressions(spark, data_dir).select(
        "impression_id", "ingest_unixtime", "ifa", "request_unixtime")
    per_second = raw.groupBy("ifa", "ingest_unixtime").agg(F.max("request_unixtime").alias("m"))
    w = (Window.partitionBy("ifa").orderBy("ingest_unixtime")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    running = per_second.select(F.col("ifa").alias("r_ifa"), F.col("ingest_unixtime").alias("r_ingest"),
                                F.max("m").over(w).alias("running_last_seen"))
    cond = [raw["ifa"].eqNullSafe(running["r_ifa"]), raw["ingest_unixtime"] == running["r_ingest"]]
    return raw.join(running, cond, "left").select(
        "impression_id", "ingest_unixtime", "ifa", "running_last_seen")


_T = DEFAULT_RUN.epoch

PROJECTED_COLUMNS_SQL = "SELECT " + ", ".join(Fl.IMPRESSION_COLUMNS) + " FROM impressions"
TRAILING_WINDOW_ROWS_SQL = (
    f"SELECT * FROM impressions WHERE request_unixtime BETWEEN {_T - DEFAULT_LOOKBACK} AND {_T}")
IN_APP_ROWS_SQL = "SELECT * FROM impressions WHERE publisher_type IS NULL OR lower(publisher_type) = 'app'"
VALID_DEVICE_ID_ROWS_SQL = (
    "SELECT * FROM impressions WHERE ifa IS NOT NULL AND length(ifa) = 32 AND ifa <> repeat('0', 32)")
ALLOWED_EXCHANGE_ROWS_SQL = (
    "SELECT * FROM impressions WHERE exchange IN (SELECT exchange FROM exchange_list WHERE enabled)")
COMPOSITE_KEYS_SQL = """
SELECT impression_id, ingest_unixtime,
       concat_ws('__', ad_placement, ad_format_type) AS adunit,
       concat_ws('__', activity, traffic_type) AS activity
FROM impressions"""
DAY_BUCKETS_SQL = """
SELECT impression_id, ingest_unixtime, request_unixtime,
       request_unixtime - ((request_unixtime % 86400) + 86400) % 86400 AS trunc_day_request_unixtime
FROM impressions"""
UNFILTERED_DAILY_COUNTS_SQL = """
SELECT ifa, exchange, concat_ws('__', ad_placement, ad_format_type) AS adunit,
       concat_ws('__', activity, traffic_type) AS activity, app_id,
       request_unixtime - ((request_unixtime % 86400) + 86400) % 86400 AS trunc_day_request_unixtime,
       CAST(count(*) AS BIGINT) AS impression_count, max(request_unixtime) AS max_request_unixtime
FROM impressions GROUP BY ALL"""
VALID_DAILY_COUNTS_SQL = f"""
SELECT ifa, exchange, adunit, activity, app_id, trunc_day_request_unixtime,
       CAST(count(*) AS BIGINT) AS impression_count, max(request_unixtime) AS max_request_unixtime
FROM ({VALID_IMPRESSIONS_SQL}) GROUP BY ALL"""
DEVICE_LAST_SEEN_SQL = """
SELECT impression_id, ingest_unixtime, ifa,
       max(request_unixtime) OVER (PARTITION BY ifa) AS last_seen
FROM impressions"""
RUNNING_LAST_SEEN_SQL = """
SELECT impression_id, ingest_unixtime, ifa,
       max(request_unixtime) OVER (PARTITION BY ifa ORDER BY ingest_unixtime
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_last_seen
FROM impressions"""
