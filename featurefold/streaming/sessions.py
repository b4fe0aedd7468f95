"""Usage sessions per device, from a table or from the impression stream.

Impressions of a device within one slot of the clock as long as the allowed gap always belong together.
So they are first counted per device and slot, which leaves a busy device with a few rows a day. These
pieces are then joined into sessions where no more than the gap lies between them.

A session is itself such a piece, only longer, and that is how the stream keeps its state. Each
micro-batch appends its pieces to those that are open. When arrivals have moved on by a day, the open pieces are
joined: sessions that no accepted impression can still reach are written off for good, and the
others become the new open pieces. So a micro-batch writes no more than it brings, and the state holds
the sessions of the accepted delay. All folders are named by micro-batch, so a replay rewrites its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurefold.plans import impressions as J
from featurefold.plans.defaults import TIMELY_SQL
from featurefold.session import finished_numbers, fresh_folder, mark_done
from featurefold.sources import tables as Tb
from featurefold.streaming.ingest import impression_file_stream

GAP_SECONDS = 1800
SETTLE_SECONDS = 86_400
PIECE_SCHEMA = "ifa string, first bigint, last bigint, impressions bigint, app_ids array<string>"


def session_pieces(rows: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Impressions per device and slot of ``gap`` seconds: first and last time, number, and apps."""
    slot = F.floor(F.col("request_unixtime") / gap)
    return rows.groupBy("ifa", slot.alias("slot")).agg(
        F.min("request_unixtime").alias("first"), F.max("request_unixtime").alias("last"),
        F.count("*").alias("impressions"), F.collect_set("app_id").alias("app_ids")).drop("slot")


def join_pieces(pieces: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """The pieces of each device joined where at most ``gap`` seconds lie between them."""
    order = Window.partitionBy("ifa").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(before.isNull() | (F.col("first") - before > gap), 1).otherwise(0)
    numbered = pieces.withColumn("begins", begins).withColumn("session", F.sum("begins").over(
        order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("ifa", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("impressions").alias("impressions"),
        F.array_distinct(F.flatten(F.collect_list("app_ids"))).alias("app_ids")).drop("session")


def _sessions(joined: DataFrame) -> DataFrame:
    return joined.select("ifa", F.col("first").alias("session_start"), F.col("last").alias("session_end"),
                         "impressions", F.size("app_ids").cast("long").alias("apps"))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's usage sessions: runs of impressions with at most half an hour between them."""
    return _sessions(join_pieces(session_pieces(J.timely_impressions(Tb.read_impressions(spark, data_dir)))))


def _open_pieces(spark: SparkSession, root: str, settled: list[int], number: int) -> DataFrame:
    """What is open after micro-batch ``number``: sessions of the last settlement in ``settled``, and pieces since."""
    last = max(settled, default=-1)
    folders = [f"{root}/pieces/batch={n}" for n in finished_numbers(spark, f"{root}/pieces") if last < n <= number]
    folders += [f"{root}/settled/batch={last}/open"] if settled else []
    return spark.read.schema(PIECE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], PIECE_SCHEMA)


def add_batch(batch: DataFrame, number: int, root: str, gap: int = GAP_SECONDS) -> None:
    """Add a micro-batch of impressions to the sessions under ``root``, and settle them once a day."""
    spark = batch.sparkSession
    folder = f"{root}/pieces/batch={number}"
    session_pieces(J.timely_impressions(batch), gap).write.mode("overwrite").parquet(folder)
    mark_done(spark, folder)
    newest = batch.agg(F.max("ingest_unixtime")).first()[0]
    settled = [n for n in finished_numbers(spark, f"{root}/settled") if n < number]
    last = spark.read.parquet(f"{root}/settled/batch={settled[-1]}/newest").first()[0] if settled else None
    if newest is None or (last is not None and newest < last + SETTLE_SECONDS):
        return
    joined = join_pieces(_open_pieces(spark, root, settled, number), gap).persist()
    out = f"{root}/settled/batch={number}"
    # A later arrival is accepted only for events from here on.
    over = F.col("last") + gap < newest - J.MAX_DELAY_SECONDS
    joined.where(over).write.mode("overwrite").parquet(f"{out}/closed")
    joined.where(~over).write.mode("overwrite").parquet(f"{out}/open")
    spark.createDataFrame([(newest,)], "newest bigint").write.mode("overwrite").parquet(f"{out}/newest")
    joined.unpersist()
    mark_done(spark, out)


def stream_sessions(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Add the impression files available now, which come in order of arrival, and stop."""
    query = (impression_file_stream(spark, source_dir, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, number: add_batch(batch, number, root))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_sessions(spark: SparkSession, root: str) -> DataFrame:
    """All sessions so far, the closed ones and those that may still change."""
    done, batches = (finished_numbers(spark, f"{root}/{part}") for part in ("settled", "pieces"))
    sessions = join_pieces(_open_pieces(spark, root, done, max(batches, default=-1)))
    if done:
        closed = spark.read.schema(PIECE_SCHEMA).parquet(*[f"{root}/settled/batch={n}/closed" for n in done])
        sessions = sessions.unionByName(closed)
    return _sessions(sessions)


def streamed_sessions(spark: SparkSession, data_dir: str, root: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """The same sessions as :func:`device_sessions`, from the impression stream."""
    root = root or fresh_folder(spark, "sessions")
    stream_sessions(spark, data_dir, root, checkpoint or f"{root}-checkpoint")
    return current_sessions(spark, root)


# Sessions by comparing each impression with the one before (DuckDB).
SESSIONS_SQL = f"""
WITH steps AS (
  SELECT ifa, app_id, request_unixtime AS t,
         CASE WHEN t - lag(t) OVER w <= {GAP_SECONDS} THEN 0 ELSE 1 END AS begins
  FROM ({TIMELY_SQL}) WINDOW w AS (PARTITION BY ifa ORDER BY request_unixtime)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY ifa ORDER BY t, begins DESC ROWS UNBOUNDED PRECEDING) AS session FROM steps)
SELECT ifa, min(t) AS session_start, max(t) AS session_end, count(*) AS impressions, count(DISTINCT app_id) AS apps
FROM numbered GROUP BY ifa, session"""
