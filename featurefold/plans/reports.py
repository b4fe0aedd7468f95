"""Reports over the valid impressions of a run and over the raw tables.

They answer operational questions around the feature job: reach per app and
exchange, how heavy the heaviest devices are, how late data arrives, how
much each validity rule removes, and how clean the ids and signals are.
Exact distinct counts use Spark's two-phase distinct aggregation; the
``approx_*`` reports trade exactness for a fixed-size sketch per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurefold.functions import predicates as P
from featurefold.functions.runtime import parse_run_time
from featurefold.plans import impressions as J
from featurefold.plans.defaults import DEFAULT_LOOKBACK, DEFAULT_RUN, DEFAULT_RUN_TIME
from featurefold.plans.defaults import VALID_IMPRESSIONS_SQL
from featurefold.sources import tables as S

# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
APPROX_DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketches: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10000
# Devices the frequent-items sketch tracks at a time.
HEAVY_HITTER_ITEMS = 10000


def _valid(spark: SparkSession, data_dir: str, run_time: str) -> DataFrame:
    raw = S.read_impressions(spark, data_dir)
    return J.valid_for_run(raw, parse_run_time(run_time))


def device_activity_summary(spark: SparkSession, data_dir: str,
                            run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Per device: valid impressions, distinct apps, exchanges and days, first and last seen.

    Impressions are first summed up per device and app. The few exchanges and
    days of a window are bits of a number, so tasks hold and shuffle one row
    for each device and app, instead of one for each distinct value as well.
    """
    run = parse_run_time(run_time)
    start = run.epoch - DEFAULT_LOOKBACK
    day = (F.col("trunc_day_request_unixtime") - (start - start % 86400)) / 86400
    exchange = F.array_position(F.array(*map(F.lit, P.DEFAULT_EXCHANGES)), F.col("exchange"))
    per_app = _valid(spark, data_dir, run_time).groupBy("ifa", "app_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        _bits(exchange).alias("exchanges"),
        _bits(day).alias("days"),
        F.min("request_unixtime").alias("first_seen"),
        F.max("request_unixtime").alias("last_seen"),
    )
    return per_app.groupBy("ifa").agg(
        F.sum("impressions").alias("impressions"),
        F.count("app_id").alias("apps"),
        F.bit_count(F.bit_or("exchanges")).cast("long").alias("exchanges"),
        F.bit_count(F.bit_or("days")).cast("long").alias("days"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _bits(number: Column) -> Column:
    """The small numbers of a group as the bits of one number."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), number.cast("int")))


def exchange_daily_volume(spark: SparkSession, data_dir: str,
                          run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Valid impressions and distinct devices per exchange and UTC day."""
    v = _valid(spark, data_dir, run_time)
    return v.groupBy("exchange", "trunc_day_request_unixtime").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_distinct("ifa").alias("devices"))


def app_reach(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Valid impressions and distinct devices per app (exact text, null one group)."""
    v = _valid(spark, data_dir, run_time)
    return v.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_distinct("ifa").alias("devices"))


def approx_app_reach(spark: SparkSession, data_dir: str,
                     run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Valid impressions (exact) and estimated distinct devices per app, in one aggregate."""
    v = _valid(spark, data_dir, run_time)
    return v.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.approx_count_distinct("ifa", APPROX_DISTINCT_RSD).alias("devices_approx"))


def approx_exchange_daily_reach(spark: SparkSession, data_dir: str,
                                run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Valid impressions (exact) and estimated distinct devices per exchange and day."""
    v = _valid(spark, data_dir, run_time)
    return v.groupBy("exchange", "trunc_day_request_unixtime").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.approx_count_distinct("ifa", APPROX_DISTINCT_RSD).alias("devices_approx"))


def impression_frequency_quantiles(spark: SparkSession, data_dir: str,
                                   run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Per exchange: devices, approximate p50/p90/p99 and exact max of per-device counts."""
    v = _valid(spark, data_dir, run_time)
    per_device = v.groupBy("exchange", "ifa").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (per_device.groupBy("exchange")
            .agg(F.count(F.lit(1)).alias("devices"), q.alias("q"), F.max("n").alias("max"))
            .select("exchange", "devices",
                    F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"),
                    F.col("q")[2].cast("long").alias("p99"),
                    F.col("max").cast("long").alias("max")))


def heavy_devices(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME,
                  top: int = 100) -> DataFrame:
    """The ``top`` devices by valid impressions, ties by id, with their share of all rows.

    The top-k is a ``TakeOrderedAndProject`` (a bounded heap per task); the
    ranking window then runs over those ``top`` rows only, and the total is a
    scalar subquery over the same per-device counts (one shuffle, reused).
    """
    v = _valid(spark, data_dir, run_time)
    per_device = v.groupBy("ifa").agg(F.count(F.lit(1)).alias("impressions"))
    total = per_device.select(F.sum("impressions")).scalar()
    head = per_device.orderBy(F.desc("impressions"), F.asc("ifa")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("impressions"), F.asc("ifa")))
    return head.select(rank.cast("int").alias("rank"), "ifa", "impressions",
                       (F.col("impressions") / total).cast("double").alias("share"))


def approx_top_devices(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME,
                       support: float = 0.01, limit: int = 50) -> DataFrame:
    """Devices above ``support`` of valid impressions, from one pass over them.

    A frequent-items sketch tracks HEAVY_HITTER_ITEMS devices at a time beside the total count.
    Devices whose estimate exceeds ``0.75 * support`` of the total are reported: all devices above
    ``support`` are kept and none below half of it.
    """
    found = _valid(spark, data_dir, run_time).agg(
        F.expr(f"approx_top_k(ifa, {int(2 / support)}, {HEAVY_HITTER_ITEMS})").alias("top"),
        F.count(F.lit(1)).alias("total"))
    return (found.select("total", F.inline("top").alias("ifa", "impressions_approx"))
            .where(F.col("impressions_approx") > F.lit(0.75 * support) * F.col("total"))
            .select("ifa", "impressions_approx")
            .orderBy(F.desc("impressions_approx"), F.asc("ifa")).limit(limit))


def multi_window_counts(spark: SparkSession, data_dir: str,
                        run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Per device and exchange: valid impressions of the last one, three and seven days."""
    run = parse_run_time(run_time)
    v = _valid(spark, data_dir, run_time)
    t = F.col("request_unixtime")

    def within(seconds: int):
        return F.count(F.when(t >= run.epoch - seconds, 1))

    return v.groupBy("ifa", "exchange").agg(
        within(86400).alias("impressions_1d"),
        within(259200).alias("impressions_3d"),
        within(604800).alias("impressions_7d"))


def late_impression_report(spark: SparkSession, data_dir: str,
                           run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Per exchange: valid rows that arrived by the run time, after it, and the worst delay."""
    run = parse_run_time(run_time)
    raw = S.read_impressions(spark, data_dir)
    valid = raw.where(
        P.in_trailing_window("request_unixtime", run.epoch - DEFAULT_LOOKBACK, run.epoch)
        & P.is_in_app() & P.is_valid_device_id() & P.is_allowed_exchange())
    ing = F.col("ingest_unixtime")
    return valid.groupBy("exchange").agg(
        F.count(F.when(ing <= run.epoch, 1)).alias("on_time"),
        F.count(F.when(ing > run.epoch, 1)).alias("late"),
        F.max(F.when(ing > run.epoch, ing - run.epoch)).alias("max_lateness"))


def quality_reason(run_epoch: int, lookback: int = DEFAULT_LOOKBACK):
    """The first feature-job rule a raw impression fails, or ``valid``."""
    t = F.col("request_unixtime")
    return (F.when(t.isNull(), "no_time")
            .when(~t.between(run_epoch - lookback, run_epoch), "outside_window")
            .when(~P.is_in_app(), "publisher")
            .when(~P.is_valid_device_id(), "device_id")
            .when(~F.coalesce(P.is_allowed_exchange(), F.lit(False)), "exchange")
            .otherwise("valid"))


def impression_quality_report(spark: SparkSession, data_dir: str,
                              run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Raw impressions counted by the first rule they fail."""
    run = parse_run_time(run_time)
    raw = S.read_impressions(spark, data_dir)
    return (raw.select(quality_reason(run.epoch).alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))


def device_id_shape(ifa) -> object:
    """Shape class of a raw device id, first match wins."""
    c = F.col(ifa) if isinstance(ifa, str) else ifa
    return (F.when(c.isNull(), "null")
            .when(c == "", "empty")
            .when(c == "0" * 32, "zeros")
            .when(c == "00000000-0000-0000-0000-000000000000", "zero_uuid")
            .when(c.rlike(r"\A[0-9a-f]{32}\z"), "hex_lower")
            .when(c.rlike(r"\A[0-9a-fA-F]{32}\z"), "hex_mixed")
            .when(c.rlike(r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"),
                  "uuid")
            .otherwise("other"))


def device_id_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw impressions and distinct ids per device-id shape."""
    raw = S.read_impressions(spark, data_dir)
    return (raw.select(device_id_shape("ifa").alias("shape"), "ifa")
            .groupBy("shape").agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_distinct("ifa").alias("ids")))


def repeated_impression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange: rows, distinct rows, and impression ids delivered at several times.

    Distinct rows come from one aggregate over all 13 columns (partially
    aggregated, so exact repeats collapse before the shuffle); redelivered ids
    from ``(exchange, impression_id)`` groups. Both results have one row per
    exchange and are joined null-safely.
    """
    raw = S.read_impressions(spark, data_dir)
    distinct_rows = (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
                     .groupBy("exchange").agg(F.sum("n").alias("rows"),
                                              F.count(F.lit(1)).alias("distinct_rows")))
    redelivered = (raw.groupBy("exchange", "impression_id")
                   .agg(F.count_distinct("ingest_unixtime").alias("k"))
                   .groupBy("exchange").agg(F.count(F.when(F.col("k") > 1, 1)).alias("redelivered_ids")))
    joined = distinct_rows.join(redelivered,
                                distinct_rows["exchange"].eqNullSafe(redelivered["exchange"]), "left")
    return joined.select(distinct_rows["exchange"], F.col("rows").cast("long").alias("rows"),
                         "distinct_rows", F.coalesce("redelivered_ids", F.lit(0)).alias("redelivered_ids"))


def partition_date_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per storage date partition and lag in days behind the rows' event day."""
    raw = S.read_impressions(spark, data_dir)
    lag = (F.unix_date(F.try_to_date(F.col("partition_date"))).cast("long")
           - F.floor(F.col("request_unixtime") / 86400).cast("long"))
    return (raw.select("partition_date", lag.alias("lag_days"))
            .groupBy("partition_date", "lag_days").agg(F.count(F.lit(1)).alias("rows")))


def signal_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signal: groups of one device, signal and time reporting different values."""
    sig = S.read_table(spark, data_dir, "device_signals")
    groups = sig.groupBy("ifa", "signal", "observed_unixtime").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("value").alias("values"))
    conflict = F.col("observed_unixtime").isNotNull() & (F.col("values") >= 2)
    return groups.groupBy("signal").agg(
        F.count(F.when(conflict, 1)).alias("conflicting_groups"),
        F.coalesce(F.sum(F.when(conflict, F.col("rows"))), F.lit(0)).cast("long").alias("conflicting_rows"))


_T = DEFAULT_RUN.epoch
_V = VALID_IMPRESSIONS_SQL

DEVICE_ACTIVITY_SQL = f"""
SELECT ifa, count(*) AS impressions, count(DISTINCT app_id) AS apps,
       count(DISTINCT exchange) AS exchanges, count(DISTINCT trunc_day_request_unixtime) AS days,
       min(request_unixtime) AS first_seen, max(request_unixtime) AS last_seen
FROM ({_V}) GROUP BY ifa"""
EXCHANGE_DAILY_VOLUME_SQL = f"""
SELECT exchange, trunc_day_request_unixtime, count(*) AS impressions, count(DISTINCT ifa) AS devices
FROM ({_V}) GROUP BY ALL"""
APP_REACH_SQL = f"""
SELECT app_id, count(*) AS impressions, count(DISTINCT ifa) AS devices FROM ({_V}) GROUP BY ALL"""
HEAVY_DEVICES_SQL = f"""
WITH c AS (SELECT ifa, count(*) AS impressions FROM ({_V}) GROUP BY ifa),
t AS (SELECT sum(impressions) AS total FROM c)
SELECT CAST(row_number() OVER (ORDER BY impressions DESC, ifa) AS INTEGER) AS rank, ifa, impressions,
       impressions / total AS share
FROM c, t ORDER BY impressions DESC, ifa LIMIT 100"""
MULTI_WINDOW_COUNTS_SQL = f"""
SELECT ifa, exchange,
       count(*) FILTER (WHERE request_unixtime >= {_T - 86400}) AS impressions_1d,
       count(*) FILTER (WHERE request_unixtime >= {_T - 259200}) AS impressions_3d,
       count(*) AS impressions_7d
FROM ({_V}) GROUP BY ALL"""
LATE_IMPRESSIONS_SQL = f"""
SELECT exchange, count(*) FILTER (WHERE ingest_unixtime <= {_T}) AS on_time,
       count(*) FILTER (WHERE ingest_unixtime > {_T}) AS late,
       max(ingest_unixtime - {_T}) FILTER (WHERE ingest_unixtime > {_T}) AS max_lateness
FROM ({_V}) GROUP BY ALL"""
QUALITY_REASONS_SQL = f"""
SELECT reason, count(*) AS rows FROM (
  SELECT CASE
    WHEN request_unixtime IS NULL THEN 'no_time'
    WHEN request_unixtime NOT BETWEEN {_T - DEFAULT_LOOKBACK} AND {_T} THEN 'outside_window'
    WHEN NOT (publisher_type IS NULL OR lower(publisher_type) = 'app') THEN 'publisher'
    WHEN NOT (ifa IS NOT NULL AND length(ifa) = 32 AND ifa <> repeat('0', 32)) THEN 'device_id'
    WHEN exchange IS NULL OR exchange NOT IN ({", ".join(repr(e) for e in P.DEFAULT_EXCHANGES)}) THEN 'exchange'
    ELSE 'valid' END AS reason
  FROM impressions) GROUP BY reason"""
DEVICE_ID_SHAPES_SQL = """
SELECT shape, count(*) AS rows, count(DISTINCT ifa) AS ids FROM (
  SELECT ifa, CASE
    WHEN ifa IS NULL THEN 'null'
    WHEN ifa = '' THEN 'empty'
    WHEN ifa = repeat('0', 32) THEN 'zeros'
    WHEN ifa = '00000000-0000-0000-0000-000000000000' THEN 'zero_uuid'
    WHEN regexp_full_match(ifa, '[0-9a-f]{32}') THEN 'hex_lower'
    WHEN regexp_full_match(ifa, '[0-9a-fA-F]{32}') THEN 'hex_mixed'
    WHEN regexp_full_match(ifa, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'uuid'
    ELSE 'other' END AS shape
  FROM impressions) GROUP BY shape"""
REPEATED_ROWS_SQL = """
WITH r AS (SELECT exchange, sum(n) AS rows, count(*) AS distinct_rows FROM (
        SELECT exchange, count(*) AS n FROM impressions
        GROUP BY impression_id, ifa, exchange, ad_placement, ad_format_type, app_id, activity,
                 traffic_type, request_unixtime, publisher_type, os, ingest_unixtime, partition_date)
      GROUP BY exchange),
k AS (SELECT exchange, count(*) FILTER (WHERE c > 1) AS redelivered_ids FROM (
        SELECT exchange, impression_id, count(DISTINCT ingest_unixtime) AS c FROM impressions GROUP BY ALL)
      GROUP BY exchange)
SELECT r.exchange, CAST(r.rows AS BIGINT) AS rows, r.distinct_rows, coalesce(k.redelivered_ids, 0) AS redelivered_ids
FROM r LEFT JOIN k ON r.exchange IS NOT DISTINCT FROM k.exchange"""
PARTITION_DATE_LAG_SQL = """
SELECT partition_date,
       CAST(date_diff('day', DATE '1970-01-01', CAST(partition_date AS DATE)) - floor(request_unixtime / 86400) AS BIGINT) AS lag_days,
       count(*) AS rows
FROM impressions GROUP BY ALL"""
SIGNAL_CONFLICTS_SQL = """
WITH g AS (SELECT signal, observed_unixtime, count(*) AS rows, count(DISTINCT value) AS vals
           FROM device_signals GROUP BY ifa, signal, observed_unixtime)
SELECT signal,
       count(*) FILTER (WHERE observed_unixtime IS NOT NULL AND vals >= 2) AS conflicting_groups,
       CAST(coalesce(sum(rows) FILTER (WHERE observed_unixtime IS NOT NULL AND vals >= 2), 0) AS BIGINT) AS conflicting_rows
FROM g GROUP BY signal"""


def exchange_overlap(spark: SparkSession, data_dir: str,
                     run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Devices and their valid impressions by the number of exchanges that reached them.

    Shows how much of the audience is bought on several exchanges in the
    trailing week, which is what cross-exchange frequency features serve.
    """
    v = _valid(spark, data_dir, run_time)
    per_device = v.groupBy("ifa").agg(F.count_distinct("exchange").alias("exchanges"),
                                      F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("exchanges").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("n").alias("impressions"))


EXCHANGE_OVERLAP_SQL = f"""
SELECT exchanges, count(*) AS devices, CAST(sum(n) AS BIGINT) AS impressions FROM (
  SELECT ifa, count(DISTINCT exchange) AS exchanges, count(*) AS n FROM ({_V}) GROUP BY ifa)
GROUP BY exchanges"""
