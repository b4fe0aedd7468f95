"""Trailing-window daily counts maintained from the impression stream.

For a fixed run time the window's keys are fixed, so the streaming
aggregation needs no watermark: late rows, however late, update their key.
Every micro-batch emits the keys it changed (update mode) with their full
current count, which are added as new versions of these keys (see
``featurefold.streaming.versions``). The current table is the newest version
of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from featurefold.functions import predicates as P
from featurefold.functions.runtime import parse_run_time
from featurefold.operators import metrics as M
from featurefold.plans import impressions as J
from featurefold.plans.defaults import DEFAULT_RUN_TIME
from featurefold.session import fresh_folder
from featurefold.streaming.ingest import impression_file_stream
from featurefold.streaming.versions import add_version, newest_rows


COUNT_SCHEMA = StructType([*J.WINDOW_SCHEMA.fields[:8]])
DROP_KEYS = ("exchange", "window_start")
DROP_SCHEMA = StructType([StructField("exchange", StringType()), StructField("window_start", LongType()),
                          StructField("impressions", LongType())])


def stream_window_counts(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                         run_time: str = DEFAULT_RUN_TIME,
                         cfg: J.JobConfig = J.JobConfig()) -> None:
    """Count the valid impressions of the run's window from the stream of files available now."""
    run = parse_run_time(run_time)
    stream = impression_file_stream(spark, source_dir)
    valid = J.valid_impressions(stream, run.epoch - cfg.lookback_seconds, run.epoch, cfg.exchanges)
    counts = M.daily_counts(valid)
    q = (counts.writeStream.outputMode("update")
         .foreachBatch(lambda changed, number: add_version(changed, number, root, M.WINDOW_KEYS))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def current_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every key written by :func:`stream_window_counts`."""
    return J.to_output(newest_rows(spark, root, M.WINDOW_KEYS, COUNT_SCHEMA))


def window_table_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Daily window counts for the default run, maintained from the impression stream."""
    root = root or fresh_folder(spark, "window-stream")
    checkpoint = checkpoint or f"{root}-checkpoint"
    stream_window_counts(spark, data_dir, root, checkpoint)
    return current_window_counts(spark, root)


def stream_late_drop_counts(spark: SparkSession, data_dir: str, lateness_seconds: int = 7200,
                            root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Valid impressions per exchange and 15-minute event window, dropping rows that arrive too late.

    A row is too late if it arrived more than ``lateness_seconds`` after the end of its window. That
    depends on the row alone, not on how files fall into micro-batches, and every window is reported,
    the newest included. A row claiming an event after its own arrival has no real event time and is
    left out.
    """
    root = root or fresh_folder(spark, "late-drop-counts")
    checkpoint = checkpoint or f"{root}-checkpoint"
    start = F.col("request_unixtime") - F.pmod("request_unixtime", F.lit(900))
    counts = (impression_file_stream(spark, data_dir)
              .where(P.is_in_app() & P.is_valid_device_id() & P.is_allowed_exchange()
                     & (F.col("request_unixtime") <= F.col("ingest_unixtime")))
              .withColumn("window_start", start)
              .where(F.col("ingest_unixtime") <= F.col("window_start") + 900 + lateness_seconds)
              .groupBy("exchange", "window_start").agg(F.count(F.lit(1)).alias("impressions")))
    q = (counts.writeStream.outputMode("update").foreachBatch(lambda changed, number: add_version(changed, number, root, DROP_KEYS))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return newest_rows(spark, root, DROP_KEYS, DROP_SCHEMA).select(
        "exchange", "window_start", (F.col("window_start") + 900).alias("window_end"), "impressions")
