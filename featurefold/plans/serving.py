"""Replaying ad requests against the feature records the store held at the time.

An impression counts in every run from its arrival until it leaves the trailing window. So it changes
a device's record at two runs only, and records follow from running totals over these changes. No
impression is compared with every run, and a record is made only for the runs that requests ask for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurefold.functions import predicates as P
from featurefold.plans import impressions as J
from featurefold.plans import publishing
from featurefold.plans.defaults import DEFAULT_HORIZON, DEFAULT_LOOKBACK, VALID_ANY_TIME_SQL
from featurefold.sources import tables as Tb


def _with_run(df: DataFrame, time: Column, spans: Sequence[tuple[int, int, int]], out: str) -> DataFrame:
    """Add the run of the span (first second, last second, run) that holds ``time``, or null.

    The spans are cut into clock slots to join on; their number follows from the schedule.
    """
    rows = [(*slot, run) for first, last, run in spans for slot in J.time_slots(first, last)]
    table = df.sparkSession.createDataFrame(rows, f"slot long, first long, last long, {out} long")
    same = (J.time_slot(time) == F.col("slot")) & time.between(F.col("first"), F.col("last"))
    return df.join(F.broadcast(table), same, "left").drop("slot", "first", "last")


def record_changes(raw: DataFrame, runs: Sequence[int]) -> DataFrame:
    """The runs at which each device's record changes: ``ifa, run, n, before, seen``.

    From ``run`` on, the window holds ``n`` impressions of the device (``before`` until then), the latest
    at ``seen``. There are at most two changes for an impression, however many runs there are.
    """
    # The first span reaches back to the earliest time that the first run's window holds.
    starts = [runs[0] - DEFAULT_LOOKBACK, *[r + 1 for r in runs[:-1]]]
    until = list(zip(starts, runs, runs))
    time, ingest = F.col("request_unixtime"), F.col("ingest_unixtime")
    rows = J.valid_impressions(raw, runs[0] - DEFAULT_LOOKBACK, runs[-1], extra=["ingest_unixtime"])
    rows = _with_run(rows.select("ifa", "request_unixtime", "ingest_unixtime"), F.greatest(time, ingest), until, "enters")
    rows = _with_run(rows, time + DEFAULT_LOOKBACK + 1, until, "leaves")
    counted = (rows.where("enters < leaves OR enters IS NOT NULL AND leaves IS NULL")
               .groupBy("ifa", "enters", "leaves").agg(F.count("*").alias("n"), F.max(time).alias("seen")))
    changes = counted.select("ifa", F.inline(F.array(
        F.struct(F.col("enters").alias("run"), F.col("n").alias("change"), F.col("seen")),
        F.struct(F.col("leaves").alias("run"), (-F.col("n")).alias("change"), F.lit(None).cast("long").alias("seen")),
    ))).where("run IS NOT NULL").groupBy("ifa", "run").agg(F.sum("change").alias("change"), F.max("seen").alias("seen"))
    order = Window.partitionBy("ifa").orderBy("run")
    states = changes.select("ifa", "run", F.sum("change").over(order).alias("n"), F.max("seen").over(order).alias("seen"))
    return states.withColumn("before", F.lag("n").over(order))


def served_records(changes: DataFrame, asked: DataFrame, runs: Sequence[int]) -> DataFrame:
    """The record that the store holds after each asked run: ``ifa, run, run_unixtime, impressions_7d, expiry``.

    ``asked`` has ``ifa`` and ``run``. Each of them takes the device's last change up to that run, so
    records exist only where they are asked for. ``run_unixtime`` is the run that wrote the record:
    ``run`` itself, or the last one before the window of the device became empty.
    """
    wanted = asked.where("run IS NOT NULL").select("ifa", "run").distinct()
    state = F.struct(F.col("run").alias("since"), "n", "before", "seen")
    both = changes.select("ifa", "run", state.alias("state")).unionByName(
        wanted.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    # Of a change and a question at the same run, the change comes first: a range frame takes both.
    order = Window.partitionBy("ifa").orderBy("run").rangeBetween(Window.unboundedPreceding, 0)
    known = both.withColumn("state", F.max("state").over(order)).where("asked AND state IS NOT NULL").select("ifa", "run", "state.*")
    gone, schedule = F.col("n") == 0, F.array(*[F.lit(r).cast("long") for r in runs])
    written = F.array_max(F.filter(schedule, lambda r: r < F.col("since")))
    return known.select("ifa", "run", F.when(gone, written).otherwise(F.col("run")).alias("run_unixtime"),
                        F.when(gone, F.col("before")).otherwise(F.col("n")).alias("impressions_7d"),
                        (F.col("seen") + DEFAULT_HORIZON).alias("expiry"))


def feature_serving_replay(spark: SparkSession, data_dir: str, interval_min: int = 15) -> DataFrame:
    """Each valid ad request with the device record that the store would have served then."""
    raw = Tb.read_impressions(spark, data_dir)
    schedule = publishing.validated_runs(Tb.read_table(spark, data_dir, "job_runs"))
    runs = sorted(r[0] for r in schedule.where(F.col("accepted") & (F.col("interval_min") == interval_min))
                  .select("run_unixtime").distinct().collect())
    time = F.col("request_unixtime")
    requests = raw.where(time.isNotNull() & P.is_in_app() & P.is_valid_device_id() & P.is_allowed_exchange()).select(
        "impression_id", "ingest_unixtime", "ifa", "request_unixtime")
    if not runs:
        return requests.selectExpr("*", "CAST(NULL AS BIGINT) AS run_unixtime", "CAST(NULL AS BIGINT) AS impressions_7d")
    ends = [*[r - 1 for r in runs[1:]], runs[-1] + DEFAULT_HORIZON]
    asked = _with_run(requests, time, list(zip(runs, ends, runs)), "run")
    served = F.col("request_unixtime") < F.col("expiry")
    records = served_records(record_changes(raw, runs), asked, runs)
    return asked.join(records, ["ifa", "run"], "left").select(
        *requests.columns, F.when(served, F.col("run_unixtime")).alias("run_unixtime"),
        F.when(served, F.col("impressions_7d")).alias("impressions_7d"))


# The record served to each request (DuckDB): every run's records in full, then the latest one.
SERVED_REQUESTS_SQL = f"""
WITH valid AS ({VALID_ANY_TIME_SQL}),
runs AS (
  SELECT DISTINCT c.run_unixtime
  FROM ({publishing.RUN_TIME_CHECKS_SQL}) c JOIN job_runs j ON j.run_id = c.run_id
  WHERE c.accepted AND j.interval_min = 15),
records AS (
  SELECT run_unixtime, ifa, count(*) AS impressions_7d, max(request_unixtime) + {DEFAULT_HORIZON} AS expiry
  FROM runs JOIN valid ON request_unixtime BETWEEN run_unixtime - {DEFAULT_LOOKBACK} AND run_unixtime
   AND ingest_unixtime <= run_unixtime
  GROUP BY ALL)
SELECT v.impression_id, v.ingest_unixtime, v.ifa, v.request_unixtime,
       CASE WHEN v.request_unixtime < r.expiry THEN r.run_unixtime END AS run_unixtime,
       CASE WHEN v.request_unixtime < r.expiry THEN r.impressions_7d END AS impressions_7d
FROM valid v ASOF LEFT JOIN records r ON v.ifa = r.ifa AND v.request_unixtime >= r.run_unixtime"""
