"""What held when: signal values as intervals of time, and ads shown within the day before each impression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurefold.plans import impressions as J
from featurefold.plans.defaults import TIMELY_SQL
from featurefold.sources import tables as Tb

DAY = 86_400


def value_intervals(reports: DataFrame, entity: list[str], value: str, time: str) -> DataFrame:
    """Repeated reports turned into the longest intervals of one value: ``valid_from`` to ``valid_to``.

    Reports of the same time count as one with the greatest non-null value; null is a value too. An
    interval ends where the next one begins, and the last one has no end. Reports without time are
    left out. One row per entity and second is what reaches a task at most, however often it repeats.
    """
    at = reports.where(F.col(time).isNotNull()).groupBy(*entity, time).agg(F.max(value).alias(value))
    order = Window.partitionBy(*entity).orderBy(time)
    changed = F.lag(time).over(order).isNull() | ~F.col(value).eqNullSafe(F.lag(value).over(order))
    starts = at.withColumn("changed", changed).where("changed")
    return starts.select(*entity, value, F.col(time).alias("valid_from"), F.lead(time).over(order).alias("valid_to"))


def signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which value each signal of a device had from when to when."""
    return value_intervals(Tb.read_table(spark, data_dir, "device_signals"), ["ifa", "signal"], "value",
                           "observed_unixtime")


def trailing_counts(events: DataFrame, entity: str, time: str, seconds: int = DAY, name: str = "events") -> DataFrame:
    """For each entity and time with events, how many it had in the closed interval of ``seconds`` up to it.

    Events are first counted per second. Time is then cut into periods as long as the interval, so what a
    period needs lies in it and in the one before. Each count goes to its own period and to the next, and
    every period of an entity is a window of its own: a busy entity spreads over as many tasks as it has
    periods, and no window holds more than two of them. A period starts from all of the one before, whose
    events leave again as the interval passes them. So each window is summed up once, in order of time.
    """
    counts = events.groupBy(entity, time).agg(F.count("*").alias("n"))
    period = F.floor(F.col(time) / seconds)
    placed = counts.select(entity, F.inline(F.array(
        F.struct(period.alias("period"), F.col(time), F.col("n").alias("change"), F.lit(0).cast("long").alias("before")),
        F.struct((period + 1).alias("period"), (F.col(time) + seconds + 1).alias(time), (-F.col("n")).alias("change"),
                 F.col("n").alias("before")))))
    in_order = Window.partitionBy(entity, "period").orderBy(time)
    at_start = F.sum("before").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    since = F.sum("change").over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.withColumn(name, at_start + since).where("change > 0").select(entity, time, name)


def sliding_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each impression with the number of ads its device was shown in the 24 hours up to it."""
    rows = J.timely_impressions(Tb.read_impressions(spark, data_dir)).select(
        "impression_id", "ingest_unixtime", "ifa", "request_unixtime")
    # Joined by device and second, so that the rows of a busy device spread as well.
    return rows.join(trailing_counts(rows, "ifa", "request_unixtime", name="impressions_24h"),
                     ["ifa", "request_unixtime"]).select(*rows.columns, "impressions_24h")


# The same by plain window functions (DuckDB).
SIGNAL_HISTORY_SQL = """
WITH reports AS (
  SELECT ifa, signal, observed_unixtime AS t, max(value) AS value FROM device_signals
  WHERE observed_unixtime IS NOT NULL GROUP BY ALL),
starts AS (
  SELECT * FROM reports
  WINDOW w AS (PARTITION BY ifa, signal ORDER BY t)
  QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w)
SELECT ifa, signal, value, t AS valid_from, lead(t) OVER (PARTITION BY ifa, signal ORDER BY t) AS valid_to FROM starts"""
DAY_UP_TO_IMPRESSION_SQL = f"""
SELECT impression_id, ingest_unixtime, ifa, request_unixtime,
       count(*) OVER (PARTITION BY ifa ORDER BY request_unixtime RANGE BETWEEN {DAY} PRECEDING AND CURRENT ROW) AS impressions_24h
FROM ({TIMELY_SQL})"""
