"""Devices as an audience: reach over any range of days, retention by cohort, and a sample to estimate from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurefold.functions import keys as K
from featurefold.functions.runtime import parse_run_time
from featurefold.plans import impressions as J
from featurefold.plans.defaults import DEFAULT_RUN_TIME, TIMELY_SQL
from featurefold.session import fresh_folder
from featurefold.sources import tables as Tb

DAY = 86_400
ALL_EXCHANGES = "all"
#: Sketches have 2^14 buckets: a standard error below one percent, in at most 16 KiB.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "exchange string, day bigint, devices binary"


def daily_summaries(rows: DataFrame) -> DataFrame:
    """One distinct-device sketch per exchange and UTC day of the event, and one per day for all exchanges."""
    day = K.day_bucket("request_unixtime").alias("day")
    each = rows.groupBy("exchange", day).agg(F.hll_sketch_agg("ifa", SKETCH_BITS).alias("devices"))
    every = F.array(F.col("exchange"), F.lit(ALL_EXCHANGES))
    return each.select(F.explode(every).alias("exchange"), "day", "devices").groupBy("exchange", "day").agg(
        F.hll_union_agg("devices").alias("devices"))


def store_summaries(rows: DataFrame, folder: str) -> None:
    """Add the summaries of newly arrived rows to the stored ones.

    Earlier summaries stay as they are: those of the same exchange and day are merged when they are read,
    and a row that is added twice counts once.
    """
    daily_summaries(rows).write.mode("append").parquet(folder)


def reach_over_days(summaries: DataFrame, windows: dict[str, int]) -> DataFrame:
    """Estimated distinct devices per exchange and day over each number of days that ends with it.

    ``windows`` maps column names to numbers of days. Only stored summaries are read.
    """
    stored = summaries.groupBy("exchange", "day").agg(F.hll_union_agg("devices").alias("devices"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(windows.values()) - 1)))
    spread = stored.select("exchange", F.col("day").alias("from_day"), "devices", ahead.alias("after"))
    placed = spread.select("exchange", (F.col("from_day") + F.col("after") * DAY).alias("day"), "after", "devices")
    merged = placed.groupBy("exchange", "day").agg(
        F.max(F.col("after") == 0).alias("seen"),
        *[F.hll_union_agg(F.when(F.col("after") < days, F.col("devices"))).alias(name) for name, days in windows.items()])
    return merged.where("seen").select("exchange", "day", *[F.hll_sketch_estimate(name).alias(name) for name in windows])


def rolling_reach(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Estimated devices each exchange reached on the last day, 7 and 28 days, for every day."""
    folder = folder or fresh_folder(spark, "reach-summaries")
    store_summaries(J.timely_impressions(Tb.read_impressions(spark, data_dir)), folder)
    return reach_over_days(spark.read.schema(SUMMARY_SCHEMA).parquet(folder),
                           {"reach_1d": 1, "reach_7d": 7, "reach_28d": 28})


def retention(rows: DataFrame) -> DataFrame:
    """Per cohort (devices by their first day) and days since then: how many were active, and their share.

    A device becomes one row with the set of its active days before anything is shuffled as a whole, so
    a busy device weighs no more than others.
    """
    day = K.day_bucket("request_unixtime")
    devices = rows.select("ifa", day.alias("day")).groupBy("ifa").agg(
        F.min("day").alias("cohort_day"), F.collect_set("day").alias("days"))
    since = ((F.col("day") - F.col("cohort_day")) / DAY).cast("int")
    active = (devices.select("cohort_day", F.explode("days").alias("day"))
              .groupBy("cohort_day", since.alias("days_since")).agg(F.count("*").alias("active_devices")))
    cohort = F.max("active_devices").over(Window.partitionBy("cohort_day"))  # all of it is active on the first day
    return active.withColumn("share", F.col("active_devices") / cohort)


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the devices first seen on a day come back on each later day."""
    return retention(J.timely_impressions(Tb.read_impressions(spark, data_dir)))


def priority_sample(devices: DataFrame, size: int, seed: int) -> DataFrame:
    """The ``size + 1`` devices of highest priority: ``ifa``, ``impressions`` and ``priority``.

    A device's priority is its number of impressions divided by a random number from 0 to 1, which a hash
    of its id and the seed gives. One device more than wanted is kept: its priority is the threshold that
    weights depend on, and it lets samples be merged.
    """
    chance = (F.shiftrightunsigned(F.xxhash64("ifa", F.lit(seed)), 11) + 1) / F.lit(float(1 << 53))
    return _highest(devices.select("ifa", "impressions", (F.col("impressions") / chance).alias("priority")), size)


def _highest(devices: DataFrame, size: int) -> DataFrame:
    return devices.orderBy(F.desc("priority"), "ifa").limit(size + 1)


def merge_samples(one: DataFrame, other: DataFrame, size: int) -> DataFrame:
    """The priority sample of two separate sets of devices together, from a sample of each."""
    return _highest(one.unionByName(other), size)


def sample_weights(sample: DataFrame, size: int) -> DataFrame:
    """The sampled devices with the impressions each stands for; sums of them are unbiased estimates."""
    place = F.row_number().over(Window.orderBy(F.desc("priority"), "ifa"))  # size + 1 rows at most
    ranked = sample.withColumn("place", place)
    threshold = F.max(F.when(F.col("place") > size, F.col("priority"))).over(Window.partitionBy())
    return (ranked.withColumn("weight", F.greatest(F.col("impressions").cast("double"), threshold))
            .where(F.col("place") <= size).select("ifa", "impressions", "weight"))


def weighted_device_sample(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME, size: int = 1000,
                           seed: int = 1) -> DataFrame:
    """A sample of devices, busier ones likelier, to estimate the impressions of any group of devices from."""
    valid = J.valid_for_run(Tb.read_impressions(spark, data_dir), parse_run_time(run_time))
    devices = valid.groupBy("ifa").agg(F.count("*").alias("impressions"))
    return sample_weights(priority_sample(devices, size, seed), size)


# Retention by self-joins (DuckDB).
RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT ifa, trunc_day_request_unixtime AS day FROM ({TIMELY_SQL})),
cohorts AS (SELECT ifa, min(day) AS cohort_day FROM active GROUP BY ifa),
sizes AS (SELECT cohort_day, count(*) AS devices FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, CAST((day - cohort_day) // {DAY} AS INT) AS days_since, count(*) AS active_devices,
       count(*) / any_value(devices) AS share
FROM active JOIN cohorts USING (ifa) JOIN sizes USING (cohort_day) GROUP BY ALL"""
