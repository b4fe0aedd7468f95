"""Publishing partitioned Parquet snapshots and registering them in the catalog.

A snapshot write replaces only the partitions present in the data (dynamic
partition overwrite, set per write rather than on the session) and leaves no
success marker or summary files. An empty result therefore overwrites
nothing: the old rows of its partition stay, and that is documented
behaviour, not an accident.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurefold.functions.runtime import PARTITION_COLUMNS

DEFAULT_WRITE_TASKS = 4


def spread(df: DataFrame, partition_cols: Sequence[str], values: Sequence[str],
           tasks: int = DEFAULT_WRITE_TASKS) -> DataFrame:
    """Deal the rows of each partition over up to ``tasks`` write tasks by a hash of ``values``."""
    return df.repartition(*partition_cols, F.pmod(F.xxhash64(*values), F.lit(tasks)))


def write_snapshot(df: DataFrame, path: str,
                   partition_cols: Sequence[str] = PARTITION_COLUMNS,
                   write_tasks: int | None = DEFAULT_WRITE_TASKS) -> None:
    """Write ``df`` as Parquet under ``path``, partitioned by ``partition_cols``.

    ``write_tasks`` spreads the rows of each partition over that many write tasks, so each
    partition gets at most that many files and many partitions are written by many tasks;
    ``None`` or 0 keeps the upstream partitioning (and file count). Files are
    compressed with Zstandard, as snapshots repeat most of their text.
    """
    out = df
    if write_tasks:
        values = [c for c in df.columns if c not in partition_cols]
        out = spread(df, partition_cols, values, write_tasks)
    (out.write
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .option("parquet.enable.summary-metadata", "false")
        .option("compression", "zstd")
        .partitionBy(*partition_cols)
        .parquet(path))


def partition_spec_sql(values: Mapping[str, object]) -> str:
    parts = []
    for k, v in values.items():
        lit = str(v) if isinstance(v, int) else "'" + str(v).replace("'", "\\'") + "'"
        parts.append(f"{k}={lit}")
    return ", ".join(parts)


def create_snapshot_table(spark: SparkSession, table: str, schema: StructType,
                          partition_cols: Sequence[str], location: str) -> None:
    """Create (if missing) an external Parquet table over ``location`` with no partitions."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(partition_cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
              f"PARTITIONED BY ({parts}) LOCATION '{location}'")


def register_partition(spark: SparkSession, table: str, values: Mapping[str, object],
                       location: str) -> None:
    """Make a written partition visible in an existing catalog table.

    Registering an existing partition is a no-op (it keeps its location);
    any other failure, such as a missing table, raises.
    """
    register_partitions(spark, table, [(values, location)])


def register_partitions(spark: SparkSession, table: str,
                        partitions: Sequence[tuple[Mapping[str, object], str]],
                        per_statement: int = 200) -> None:
    """Register several partitions with few catalog calls (one statement per chunk)."""
    for i in range(0, len(partitions), per_statement):
        chunk = partitions[i:i + per_statement]
        specs = " ".join(f"PARTITION ({partition_spec_sql(v)}) LOCATION '{loc}'" for v, loc in chunk)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")


def partition_location(root: str, values: Mapping[str, object]) -> str:
    return root.rstrip("/") + "/" + "/".join(f"{k}={v}" for k, v in values.items())


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a snapshot folder with an explicit schema.

    Partition values come back with the declared types, so ``month=02`` stays
    the text ``'02'`` instead of being inferred as a number.
    """
    return spark.read.schema(schema).parquet(path)


def data_file_counts(spark: SparkSession, path: str,
                     partition_cols: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Data files and rows per partition folder of a snapshot, from file metadata."""
    df = spark.read.parquet(path).select(*partition_cols, F.col("_metadata.file_path").alias("f"))
    path_col = F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string"))
                                  for c in partition_cols])
    return df.groupBy(path_col.alias("partition")).agg(
        F.count_distinct("f").alias("data_files"), F.count(F.lit(1)).alias("rows"))


def has_marker_files(spark: SparkSession, path: str) -> bool:
    """Whether a ``_SUCCESS`` marker or Parquet summary file exists anywhere under ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if name in ("_SUCCESS", "_metadata", "_common_metadata"):
            return True
    return False
