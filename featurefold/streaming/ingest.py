"""Landing raw impression files that arrive as a stream, exactly once.

The file source reads new files with the declared schema (no inference), the
Parquet file sink writes them partitioned by ``partition_date``, and the
checkpoint plus the sink's commit log make a restart neither lose nor repeat
a file. Readers of the landed folder see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurefold.session import fresh_folder
from featurefold.sources.tables import IMPRESSION_SCHEMA, table_path


def impression_file_stream(spark: SparkSession, source_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The impression table of ``source_dir`` as a stream, with the declared schema.

    ``impressions.parquet`` may be a folder of part files or one file. A folder without it is taken
    as the folder of part files itself, whatever their names.
    """
    reader = spark.readStream.schema(IMPRESSION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = table_path(source_dir, "impressions")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return reader.parquet(source_dir)
    if fs.getFileStatus(path).isDirectory():
        return reader.parquet(table)
    return reader.option("pathGlobFilter", path.getName()).parquet(source_dir)


def land_impressions(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Process every file available now into ``target`` and stop (restartable)."""
    q = (impression_file_stream(spark, source_dir, max_files_per_trigger)
         .writeStream.format("parquet")
         .option("checkpointLocation", checkpoint)
         .partitionBy("partition_date")
         .trigger(availableNow=True)
         .start(target))
    q.awaitTermination()


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """The landed table with the declared schema (partition values kept as text)."""
    return spark.read.schema(IMPRESSION_SCHEMA).parquet(target)


def impression_stream_ingest(spark: SparkSession, data_dir: str, target: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Land the impression files of ``data_dir`` and return the landed table."""
    target = target or fresh_folder(spark, "landed-impressions")
    checkpoint = checkpoint or f"{target}-checkpoint"
    land_impressions(spark, data_dir, target, checkpoint)
    return read_landed(spark, target)
