"""Keeping the store's feature documents current from the impression stream.

Each micro-batch (triggered every 15 minutes in production):

1. lands its valid in-app impressions into an append-only table, in a
   folder named by the batch id (overwritten on a replay, so idempotent);
2. takes the run time ``R`` as the 15-minute boundary at or after the
   batch's latest arrival time;
3. recomputes the window rows and feature documents of only the devices the
   batch touched, over everything landed so far, for ``R``;
4. adds the new records of these devices to the store (see
   ``featurefold.streaming.versions``); those of other devices stay as they
   are and are not written again.

A restart replays at most the unfinished batch, which rewrites the same
folders from the same inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from featurefold.functions import predicates as P
from featurefold.functions.runtime import run_time_from_epoch
from featurefold.plans import impressions as J
from featurefold.plans.store import upsert_features
from featurefold.session import fresh_folder
from featurefold.sources import tables as Tb
from featurefold.streaming.ingest import impression_file_stream
from featurefold.streaming.versions import add_version, newest_rows

REFRESH_SECONDS = 900
STORE_SCHEMA = StructType([
    StructField("ifa", StringType()), StructField("ttl", LongType()), StructField("expires_at", LongType()),
    StructField("updated_at_ms", LongType()), StructField("generation", IntegerType()),
    StructField(J.DOCUMENT_COLUMN, StringType())])


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str,
                  initial_store: DataFrame, cfg: J.JobConfig = J.JobConfig()) -> None:
    """Land one micro-batch and refresh the documents of the devices it touched."""
    landed_root = f"{root}/landed"
    valid = batch.where(P.is_in_app() & P.is_valid_device_id()
                        & P.is_allowed_exchange(allowed=cfg.exchanges))
    event_day = F.floor(F.col("request_unixtime") / 86400)
    (valid.withColumn("event_day", event_day).write.mode("overwrite").partitionBy("event_day")
     .parquet(f"{landed_root}/batch_id={batch_id}"))
    newest = batch.agg(F.max("ingest_unixtime")).first()[0]
    if newest is not None:
        # The end of the interval under way, so that no impression of the batch lies after it.
        run = run_time_from_epoch(newest + -newest % REFRESH_SECONDS)
        schema = StructType([*Tb.IMPRESSION_SCHEMA, StructField("batch_id", LongType()),
                             StructField("event_day", LongType())])
        first_day = (run.epoch - cfg.lookback_seconds) // 86400
        landed = (spark.read.schema(schema).parquet(landed_root)
                  .where(F.col("event_day").between(first_day, run.epoch // 86400))
                  .drop("batch_id", "event_day"))
        touched = valid.select("ifa").distinct()
        rows = landed.join(touched, "ifa", "left_semi")
        features = J.feature_rows(J.window_rows(rows, run, cfg), run)
        # A replayed batch starts from the records before it, so its own earlier result does not count.
        before = current_store(spark, root, initial_store, before=batch_id).join(touched, "ifa", "left_semi")
        add_version(upsert_features(before, features, run.epoch), batch_id, f"{root}/store", ["ifa"])


def stream_store_updates(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                         initial_store: DataFrame, trigger_seconds: int | None = None) -> None:
    """Run the store refresh over the impression file stream.

    With ``trigger_seconds`` the query keeps running on that processing-time
    trigger; without it, it processes the files available now and stops.
    """
    stream = impression_file_stream(spark, source_dir)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: refresh_batch(spark, df, bid, root, initial_store))
              .option("checkpointLocation", checkpoint))
    if trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if not trigger_seconds:
        q.awaitTermination()


def current_store(spark: SparkSession, root: str, initial_store: DataFrame, before: int | None = None) -> DataFrame:
    """The store's records: the newest one of each device that a batch touched, the initial one of others."""
    updated = newest_rows(spark, f"{root}/store", ["ifa"], STORE_SCHEMA, before)
    untouched = initial_store.select(*STORE_SCHEMA.names).join(updated, "ifa", "left_anti")
    return untouched.unionByName(updated)


def feature_stream_upsert(spark: SparkSession, data_dir: str, root: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """The store state after refreshing documents from the impression stream of ``data_dir``."""
    root = root or fresh_folder(spark, "stream-store")
    checkpoint = checkpoint or f"{root}-checkpoint"
    initial = Tb.read_table(spark, data_dir, "device_profiles")
    stream_store_updates(spark, data_dir, root, checkpoint, initial)
    return current_store(spark, root, initial)
