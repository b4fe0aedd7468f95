"""Each impression lands once, as first delivered, for any cut into files and across restarts."""

from __future__ import annotations

import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from featurefold.streaming import redeliveries
from featurefold.streaming.ingest import read_landed


def as_rows(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


def first_ones(path: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW impressions AS SELECT * FROM read_parquet('{path}')")
    return as_rows(con.sql(redeliveries.FIRST_DELIVERIES_SQL).fetchall())


def land_in_parts(spark, rows: pa.Table, folder: str, parts: int, files_per_batch: int) -> list[tuple]:
    """Land ``rows`` from files in order of arrival, with a stop and a restart after half of them."""
    source, target, checkpoint = f"{folder}/arrivals", f"{folder}/landed", f"{folder}/checkpoint"
    os.makedirs(source)
    rows = rows.sort_by("ingest_unixtime")
    size = -(-rows.num_rows // parts)
    for n in range(parts):
        part = rows.slice(n * size, size)
        path = f"{source}/impressions_{n}.parquet"
        pq.write_table(part.take(list(reversed(range(part.num_rows)))), path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
        if n == parts // 2:
            redeliveries.land_first_deliveries(spark, source, target, checkpoint, files_per_batch)
    for _ in range(2):  # the second call finds nothing new
        redeliveries.land_first_deliveries(spark, source, target, checkpoint, files_per_batch)
    return as_rows(read_landed(spark, target).collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_first_deliveries_equal_sql(spark, data_root, scratch_dir, name):
    path = f"{data_root}/{name}/impressions.parquet"
    want = first_ones(path)
    assert as_rows(redeliveries.redelivery_stream(spark, f"{data_root}/{name}").collect()) == want
    rows = pq.read_table(path)
    assert len(want) < rows.num_rows
    assert land_in_parts(spark, rows, scratch_dir, parts=5, files_per_batch=2) == want


def test_changed_redeliveries_are_dropped_however_late(spark, small_dir, scratch_dir):
    rows = pq.read_table(f"{small_dir}/impressions.parquet").slice(0, 40)
    # Made up for the test: every impression comes again a year later from another exchange.
    again = rows.set_column(rows.schema.get_field_index("ingest_unixtime"), "ingest_unixtime", pa.array(
        [t + 31_536_000 for t in rows["ingest_unixtime"].to_pylist()]))
    again = again.set_column(rows.schema.get_field_index("exchange"), "exchange", pa.array(["other"] * 40))
    got = land_in_parts(spark, pa.concat_tables([rows, again]), scratch_dir, parts=4, files_per_batch=1)
    pq.write_table(rows, f"{scratch_dir}/first.parquet")
    assert got == first_ones(f"{scratch_dir}/first.parquet")


def test_a_partition_comes_down_to_the_earliest_rows(monkeypatch):
    monkeypatch.setattr(redeliveries, "MERGE_ROWS", 3)
    ids, times = [5, 1, 5, 2, 1, 5, 2, 9], [7, 3, 6, 9, 4, 8, 1, 2]
    batches = pa.table({"impression_id": ids, "ingest_unixtime": times}).to_batches(max_chunksize=2)
    got = pa.Table.from_batches(redeliveries._earliest_of_partition(iter(batches))).to_pydict()
    assert got == {"impression_id": [1, 2, 5, 9], "ingest_unixtime": [3, 1, 6, 2]}
    assert list(redeliveries._earliest_of_partition(iter([]))) == []
