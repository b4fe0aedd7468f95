"""Devices whose store record expires, reported once each while impressions stream in.

A record expires a fixed time after the device's latest impression. Spark's state holds the latest
impression of each device so far, a group of devices at a time, with a timer for the group's next expiry.
An impression that arrives in time puts its device's expiry off; one that arrives later finds the record
expired and starts a new one. Once expired, nothing is kept of a device, as an old impression can't bring
its record back.

Time is arrival time, so the result depends on neither the size of micro-batches nor restarts. The state
lives in the query's checkpoint, and the file sink takes each micro-batch once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from featurefold.functions import predicates as P
from featurefold.plans.defaults import DEFAULT_HORIZON, VALID_ANY_TIME_SQL
from featurefold.session import fresh_folder
from featurefold.streaming.ingest import impression_file_stream

EXPIRY_SCHEMA = "ifa string, expired_at bigint, last_seen bigint"
#: Groups of devices that share one state. A checkpoint belongs to the number it was written with.
DEVICE_GROUPS = 16_384


def _rises(device: np.ndarray, arrived: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The impressions that were their device's latest when they arrived, by device and arrival."""
    number = pd.factorize(device)[0]
    order = np.lexsort((seen, arrived, number))
    device, arrived, seen, number = device[order], arrived[order], seen[order], number[order]
    # Each device's times lie above those of the devices before it, so one running maximum serves them all.
    above = seen - seen.min()
    rise = np.diff(np.maximum.accumulate(above + number * (above.max() + 1)), prepend=-1) > 0
    return device[rise], arrived[rise], seen[rise]


def _track(horizon: int):
    def track(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] < 0:  # impressions that count for no device
            return
        # The watermark stays a second behind the latest arrival of earlier micro-batches.
        now = state.getCurrentWatermarkMs() // 1000 + 1
        parts = []
        if state.exists:
            devices, latest = state.get
            parts.append((np.array(devices, dtype=object), np.zeros(len(latest), dtype="int64"), np.array(latest)))
        for frame in frames:
            if len(frame):
                parts.append(_rises(*(frame[c].to_numpy() for c in ("device", "arrived", "seen"))))
                now = max(now, int(frame["arrived"].max()))
        device, arrived, seen = _rises(*map(np.concatenate, zip(*parts)))
        last = np.append(device[1:] != device[:-1], True)
        # A record holds until a later impression puts its expiry off, or still holds now.
        until = np.where(last, now, np.append(arrived[1:], now))
        expired, held = seen + horizon <= until, last & (seen + horizon > now)
        if held.any():
            state.update((device[held].tolist(), seen[held].tolist()))
            # The watermark has to pass the timer.
            state.setTimeoutTimestamp((int(seen[held].min()) + horizon - 1) * 1000 - 1)
        elif state.exists:
            state.remove()
        if expired.any():
            yield pd.DataFrame({"ifa": device[expired], "expired_at": seen[expired] + horizon, "last_seen": seen[expired]})

    return track


def expiring_devices(impressions: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """The expiries in a stream of impressions that come in order of arrival."""
    # An impression that arrives when its own record would have expired changes nothing.
    delay = F.col("ingest_unixtime") - F.col("request_unixtime")
    counts = (P.is_in_app() & P.is_valid_device_id() & P.is_allowed_exchange()
              & (delay >= 0) & (delay < horizon))
    # The others are kept, as their arrival moves time on. They are dealt over a few groups without devices.
    group = (F.when(counts, F.pmod(F.xxhash64("ifa"), F.lit(DEVICE_GROUPS)))
             .otherwise(-1 - F.pmod("ingest_unixtime", F.lit(64))))
    return (impressions.withColumn("arrived_at", F.timestamp_seconds("ingest_unixtime"))
            .withWatermark("arrived_at", "1 second")
            .select(group.alias("devices"), "arrived_at", F.col("ifa").alias("device"),
                    F.col("ingest_unixtime").alias("arrived"), F.col("request_unixtime").alias("seen"))
            .groupBy("devices")
            .applyInPandasWithState(_track(horizon), EXPIRY_SCHEMA, "devices array<string>, seen array<bigint>",
                                    "append", GroupStateTimeout.EventTimeTimeout))


def stream_expiries(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Report the expiries up to the latest arrival in the files available now, and stop."""
    query = (expiring_devices(impression_file_stream(spark, source_dir, max_files_per_trigger))
             .writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(target))
    query.awaitTermination()


def store_expiry_stream(spark: SparkSession, data_dir: str, target: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Each device whose store record expires, once per expiry, from the impression stream."""
    target = target or fresh_folder(spark, "expiries")
    stream_expiries(spark, data_dir, target, checkpoint or f"{target}-checkpoint")
    return spark.read.schema(EXPIRY_SCHEMA).parquet(target)


# Expiries from running maxima over arrival time (DuckDB).
EXPIRIES_SQL = f"""
WITH valid AS (SELECT * FROM ({VALID_ANY_TIME_SQL}) WHERE request_unixtime <= ingest_unixtime),
arrivals AS (SELECT ifa, ingest_unixtime AS t, max(request_unixtime) AS seen FROM valid GROUP BY ALL),
latest AS (SELECT ifa, t, max(seen) OVER (PARTITION BY ifa ORDER BY t) AS last_seen FROM arrivals),
held AS (SELECT ifa, last_seen, min(t) AS since FROM latest GROUP BY ALL),
spans AS (SELECT *, lead(since) OVER (PARTITION BY ifa ORDER BY since) AS until FROM held)
SELECT ifa, last_seen + {DEFAULT_HORIZON} AS expired_at, last_seen FROM spans
WHERE since < last_seen + {DEFAULT_HORIZON} AND (until IS NULL OR until >= last_seen + {DEFAULT_HORIZON})
  AND last_seen + {DEFAULT_HORIZON} <= (SELECT max(ingest_unixtime) FROM impressions)"""
