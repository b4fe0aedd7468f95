"""How likely each device is to be seen again within a day, learned from earlier runs.

For a run, each device of its window is described by what had arrived by then: how long it has been idle,
how much and on how many days it was active. Earlier runs, a whole number of days before, are described in
the same way, and for them it is known whether the device came back. A logistic regression learns from
these and is saved, so that later runs can score their devices without fitting again.

All runs are described in one pass. An impression counts for every run between its arrival and the end of
the look-back after it. So impressions are first counted per device, day and range of runs, and only
these few rows per device are handed to each of their runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.functions.runtime import parse_run_time
from featurefold.plans import impressions as J
from featurefold.plans.defaults import DEFAULT_LOOKBACK, DEFAULT_RUN_TIME
from featurefold.session import fresh_folder
from featurefold.sources import tables as Tb

DAY = 86_400
EARLIER_RUNS = 14
TRAITS = ("idle_days", "log_idle", "log_impressions", "log_last_day", "active_days", "known_days")


def described_devices(raw: DataFrame, now: int, earlier_runs: int = EARLIER_RUNS,
                      lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """One row for each device of the run at ``now`` and of the daily runs before it.

    Columns: ``days_ago`` (0 for the run at ``now``), ``ifa``, the traits, and ``returned``, which is 1.0 if
    the device has an impression in the day after that run, as far as known at ``now``.
    """
    rows = J.valid_impressions(raw.where(F.col("ingest_unixtime") <= now), now - earlier_runs * DAY - lookback, now,
                               extra=["ingest_unixtime"])
    time = F.col("request_unixtime")
    known = F.floor((now - F.greatest(time, "ingest_unixtime")) / DAY)
    counted = rows.groupBy(
        "ifa", F.floor((now - time) / DAY).alias("day"),
        F.greatest(F.ceil((now - time - lookback) / DAY), F.lit(0)).alias("latest"),
        F.least(known, F.lit(earlier_runs)).alias("earliest"),
    ).agg(F.count("*").alias("n"), F.min(time).alias("first"), F.max(time).alias("last"))
    # Each row describes the runs that knew it, and answers for the run of the day before.
    described = F.when(F.col("earliest") >= F.col("latest"), F.sequence("latest", "earliest"))
    runs = F.concat(F.coalesce(described, F.array().cast("array<bigint>")), F.array(F.lit(-1).cast("bigint")))
    dealt = counted.withColumn("run", F.explode(runs)).withColumn("answers", F.col("run") == -1).withColumn(
        "days_ago", F.when(F.col("answers"), F.col("day") + 1).otherwise(F.col("run")))

    def of_run(value: str):
        return F.when(~F.col("answers"), F.col(value))

    per_run = dealt.where(F.col("days_ago") <= earlier_runs).groupBy("days_ago", "ifa").agg(
        F.sum(of_run("n")).alias("n"), F.min(of_run("first")).alias("first"), F.max(of_run("last")).alias("last"),
        F.sum(F.when(F.col("day") == F.col("days_ago"), of_run("n")).otherwise(0)).alias("last_day"),
        F.count_distinct(of_run("day")).cast("double").alias("active_days"),
        F.max(F.col("answers").cast("double")).alias("returned")).where("n IS NOT NULL")
    run_time = F.lit(now) - F.col("days_ago") * DAY
    idle = (run_time - F.col("last")) / DAY
    return per_run.select(
        "days_ago", "ifa", idle.alias("idle_days"), F.log(idle + 1 / 24).alias("log_idle"),
        F.log1p("n").alias("log_impressions"), F.log1p(F.coalesce("last_day", F.lit(0))).alias("log_last_day"),
        "active_days", ((run_time - F.col("first")) / DAY).alias("known_days"), "returned")


def fit_returns(described: DataFrame) -> PipelineModel:
    """Learn from the earlier runs of :func:`described_devices`; without any there is a ``ValueError``."""
    earlier = described.where("days_ago > 0")
    if earlier.isEmpty():
        raise ValueError("no device was seen in an earlier run, so there is nothing to learn from")
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(TRAITS), outputCol="traits"),
        LogisticRegression(featuresCol="traits", labelCol="returned", family="binomial", regParam=1e-4),
    ]).fit(earlier)


def score_returns(described: DataFrame, model: PipelineModel) -> DataFrame:
    """``ifa, p_return`` for the devices of the run itself."""
    return model.transform(described.where("days_ago = 0")).select(
        "ifa", vector_to_array("probability")[1].alias("p_return"))


def device_return_scores(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME,
                         model_dir: str | None = None, fitted_dir: str | None = None) -> DataFrame:
    """Each device of a run's feature table with its chance to be seen again within a day.

    The model is fitted and saved to ``model_dir``, which must not exist yet, or read from ``fitted_dir``,
    where an earlier run saved it. Only what had arrived by the run time is used.
    """
    now = parse_run_time(run_time).epoch
    raw = Tb.read_impressions(spark, data_dir)
    if fitted_dir:
        return score_returns(described_devices(raw, now, earlier_runs=0), PipelineModel.load(fitted_dir))
    folder = fresh_folder(spark, "described-devices")
    described_devices(raw, now).write.partitionBy("days_ago").parquet(folder)
    described = spark.read.parquet(folder)
    model_dir = model_dir or fresh_folder(spark, "return-model")
    fit_returns(described).save(model_dir)
    return score_returns(described, PipelineModel.load(model_dir))
