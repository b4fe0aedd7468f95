"""Erasing devices from tables on request of their owners, however their id is spelled there."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.functions.predicates import DEVICE_ID_LENGTH


def device_name(ifa: str | Column) -> Column:
    """A device id without outer spaces and dashes, in lower case; equal for all spellings of a device."""
    # What has no counterpart in the second list is removed.
    return F.translate(F.trim(ifa), f"{string.ascii_uppercase}-", string.ascii_lowercase)


def requested_devices(requests: DataFrame) -> DataFrame:
    """The distinct devices (``device``) that the requests' ``ifa`` name.

    Ids that name no single device, such as nulls, zeros and free text, erase nothing.
    """
    name = F.col("device")
    proper = name.rlike(rf"\A[0-9a-f]{{{DEVICE_ID_LENGTH}}}\z") & (name != "0" * DEVICE_ID_LENGTH)
    return requests.select(device_name("ifa").alias("device")).where(proper).distinct()


def without_devices(table: DataFrame, devices: DataFrame) -> DataFrame:
    """The rows of other devices, and those without an id; all columns stay."""
    return table.join(devices, device_name(table["ifa"]) == devices["device"], "left_anti")


def erase_devices(spark: SparkSession, tables: Mapping[str, DataFrame], requests: DataFrame, target: str,
                  partitions: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Write every table without the requested devices, and report ``table_name, rows_before, rows_erased``.

    The cleaned tables go to ``<target>/<name>.parquet``, partitioned by the columns that ``partitions``
    names for them. The tables given stay as they are, so a stopped run can be repeated; replace them once
    the report is there.
    """
    devices = requested_devices(requests).persist()
    report = []
    try:
        for name, table in tables.items():
            path = f"{target}/{name}.parquet"
            without_devices(table, devices).write.mode("overwrite").partitionBy(*(partitions or {}).get(name, ())).parquet(path)
            before, after = table.count(), spark.read.schema(table.schema).parquet(path).count()
            report.append((name, before, before - after))
    finally:
        devices.unpersist()
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_erased bigint")
