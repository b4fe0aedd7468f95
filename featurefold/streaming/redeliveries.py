"""Landing each impression once, whatever is delivered again later.

The first delivery of an impression stays, all others go, however late they come. Spark's state holds the
ids seen so far, eight bytes each. They stay in RocksDB on the executors' disks rather than in memory, as
ids are never forgotten, and a micro-batch looks up only its own.

Within a micro-batch Spark's own removal of duplicates keeps any of the deliveries. So the rows of each id
are first brought together and cut down to the earliest one. Rows are cut down before the shuffle too,
which leaves little of an id that is delivered over and over.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from featurefold.session import fresh_folder
from featurefold.streaming.ingest import impression_file_stream, read_landed

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MERGE_ROWS = 100_000


def earliest_rows(rows: pa.Table) -> pa.Table:
    """The row of each impression_id with the least ingest_unixtime."""
    rows = rows.take(pc.sort_indices(rows, [("impression_id", "ascending"), ("ingest_unixtime", "ascending")]))
    ids = rows["impression_id"].combine_chunks()
    if len(ids) < 2:
        return rows
    new = pc.not_equal(ids[1:], ids[:-1])
    return rows.filter(pa.concat_arrays([pa.array([True]), new]))


def _earliest_of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from earliest_rows(pa.Table.from_batches([batch])).to_batches()


def _earliest_of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept, waiting, rows = [], [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        # Merging only when the new rows match the kept ones in number keeps the work in proportion.
        if rows >= max(MERGE_ROWS, sum(b.num_rows for b in kept)):
            kept, waiting, rows = earliest_rows(pa.Table.from_batches(kept + waiting)).to_batches(), [], 0
    if kept or waiting:
        yield from earliest_rows(pa.Table.from_batches(kept + waiting)).to_batches()


def first_deliveries(impressions: DataFrame) -> DataFrame:
    """The first delivery of each impression_id in a stream whose files come in order of arrival."""
    return (impressions.mapInArrow(_earliest_of_batch, impressions.schema)
            .repartition("impression_id")
            .mapInArrow(_earliest_of_partition, impressions.schema)
            .dropDuplicates(["impression_id"]))


def land_first_deliveries(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Land the impressions of the files available now that have not landed before, and stop.

    The table is partitioned by ``partition_date``. Ids seen and files read are part of ``checkpoint``, so
    a later call goes on where this one stopped, also after a failure.
    """
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:  # a query keeps the settings it was started with
        query = (first_deliveries(impression_file_stream(spark, source_dir, max_files_per_trigger))
                 .writeStream.format("parquet").option("checkpointLocation", checkpoint)
                 .partitionBy("partition_date").trigger(availableNow=True).start(target))
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)
    query.awaitTermination()


def redelivery_stream(spark: SparkSession, data_dir: str, target: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Every impression once, as first delivered, from the impression stream."""
    target = target or fresh_folder(spark, "first-deliveries")
    land_first_deliveries(spark, data_dir, target, checkpoint or f"{target}-checkpoint")
    return read_landed(spark, target)


# The first delivery of each impression (DuckDB). Deliveries that arrive together are copies.
FIRST_DELIVERIES_SQL = """
SELECT * FROM impressions
QUALIFY row_number() OVER (PARTITION BY impression_id ORDER BY ingest_unixtime) = 1"""
