"""A table kept current by micro-batches: each one adds the rows it changed, and nothing is rewritten.

The newest version of a key counts. After ``merge_after`` micro-batches, the newest versions are merged
into one table, and the older ones are no longer read. Folders are named by micro-batch and count once
they are complete, so a replayed micro-batch replaces its own rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurefold.session import finished_numbers, mark_done

MERGE_AFTER = 96


def _write(rows: DataFrame, folder: str) -> None:
    rows.write.mode("overwrite").parquet(folder)
    mark_done(rows.sparkSession, folder)


def add_version(rows: DataFrame, number: int, root: str, keys: Sequence[str], merge_after: int = MERGE_AFTER) -> None:
    """Add the changed rows of micro-batch ``number``, one for each key."""
    _write(rows, f"{root}/changes/batch={number}")
    if (number + 1) % merge_after == 0:
        _write(newest_rows(rows.sparkSession, root, keys, rows.schema), f"{root}/merged/batch={number}")


def newest_rows(spark: SparkSession, root: str, keys: Sequence[str], schema: StructType, before: int | None = None) -> DataFrame:
    """The newest version of every key, of micro-batches before the given one if there is one."""
    changes, merged = ([n for n in finished_numbers(spark, f"{root}/{part}") if before is None or n < before]
                       for part in ("changes", "merged"))
    last = max(merged, default=-1)
    versions = [(n, f"{root}/changes/batch={n}") for n in changes if n > last]
    rows = spark.read.schema(schema).parquet(f"{root}/merged/batch={last}") if merged else spark.createDataFrame([], schema)
    rows = rows.withColumn("version", F.lit(-1))
    if versions:
        # The folder's name tells the micro-batch, as a table of all folders would also hold unfinished ones.
        number = F.regexp_extract("_metadata.file_path", r"/changes/batch=(\d+)/", 1).cast("int")
        later = spark.read.schema(schema).parquet(*[path for _, path in versions])
        rows = rows.unionByName(later.select("*", number.alias("version")))
    others = [c for c in schema.names if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "version").alias("newest")).select(
        *[F.col(c) if c in keys else F.col("newest")[c].alias(c) for c in schema.names])
