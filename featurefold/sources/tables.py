"""Reading input tables by path or by catalog name, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

IMPRESSION_SCHEMA = StructType([
    StructField("impression_id", LongType()),
    StructField("ifa", StringType()),
    StructField("exchange", StringType()),
    StructField("ad_placement", StringType()),
    StructField("ad_format_type", StringType()),
    StructField("app_id", StringType()),
    StructField("activity", StringType()),
    StructField("traffic_type", StringType()),
    StructField("request_unixtime", LongType()),
    StructField("publisher_type", StringType()),
    StructField("os", StringType()),
    StructField("ingest_unixtime", LongType()),
    StructField("partition_date", StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<data_dir>/<name>.parquet`` (file or folder)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The impression table with its declared schema (no inference pass)."""
    return spark.read.schema(IMPRESSION_SCHEMA).parquet(table_path(data_dir, "impressions"))


def register_path_view(spark: SparkSession, name: str, path: str) -> None:
    """Expose a Parquet path under a catalog name for the session."""
    spark.read.parquet(path).createOrReplaceTempView(name)


def catalog_scan(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a table by its catalog name, all columns, nothing filtered or cast."""
    return spark.table(table_name)
