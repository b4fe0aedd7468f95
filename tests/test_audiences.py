"""Reach from stored summaries, device samples, and sessions from a stream, against exact results."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from featurefold.plans import audiences
from featurefold.plans.defaults import TIMELY_SQL, VALID_IMPRESSIONS_SQL
from featurefold.sources.tables import read_impressions
from featurefold.streaming import expiries, sessions

NAMES = {"reach_1d": 1, "reach_7d": 7, "reach_28d": 28}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW impressions AS SELECT * FROM read_parquet('{folder}/impressions.parquet')")
    return con


def exact_reach(folder: str) -> dict[tuple, list[int]]:
    spans = ", ".join(f"count(DISTINCT r.ifa) FILTER (r.day > k.day - {n * 86400}) AS {name}" for name, n in NAMES.items())
    return {(r[0], r[1]): r[2:] for r in duck(folder).sql(f"""
        WITH rows AS (SELECT DISTINCT ifa, unnest([exchange, 'all']) AS exchange, trunc_day_request_unixtime AS day
                      FROM ({TIMELY_SQL})),
        days AS (SELECT DISTINCT exchange, day FROM rows)
        SELECT k.exchange, k.day, {spans} FROM days k JOIN rows r
          ON r.exchange = k.exchange AND r.day BETWEEN k.day - {27 * 86400} AND k.day GROUP BY ALL""").fetchall()}


def assert_near(rows, exact) -> None:
    assert {(r.exchange, r.day) for r in rows} == set(exact) and len(rows) == len(exact)
    for r in rows:
        for name, want in zip(NAMES, exact[r.exchange, r.day]):
            assert 0 <= abs(r[name] - want) <= 0.05 * want + 3, (r, name, want)


def test_reach_is_near_the_exact_one(spark, folder):
    assert_near(audiences.rolling_reach(spark, folder).collect(), exact_reach(folder))


def test_reach_takes_new_arrivals_without_the_old_ones(spark, small_dir, scratch_dir):
    from featurefold.plans.impressions import timely_impressions

    rows = timely_impressions(read_impressions(spark, small_dir))
    middle = rows.approxQuantile("ingest_unixtime", [0.5], 0.0)[0]
    early, late = rows.where(F.col("ingest_unixtime") <= middle), rows.where(F.col("ingest_unixtime") > middle)
    for part in (early, late, late):  # added twice by mistake, rows still count once
        audiences.store_summaries(part, f"{scratch_dir}/summaries")
    stored = spark.read.schema(audiences.SUMMARY_SCHEMA).parquet(f"{scratch_dir}/summaries")
    assert_near(audiences.reach_over_days(stored, NAMES).collect(), exact_reach(small_dir))


def test_sample_estimates_are_unbiased_and_merge(spark, small_dir):
    exact = dict(duck(small_dir).sql(f"SELECT ifa, count(*) FROM ({VALID_IMPRESSIONS_SQL}) GROUP BY ifa").fetchall())
    whole = {r.ifa: (r.impressions, r.weight) for r in audiences.weighted_device_sample(spark, small_dir, size=10**6).collect()}
    assert whole == {ifa: (n, float(n)) for ifa, n in exact.items()}
    devices = spark.createDataFrame([*exact.items()], "ifa string, impressions long").repartition(3).persist()
    size, group = 40, {ifa for ifa in exact if ifa < "8"}
    one, other = (devices.where(f"{test} (ifa < '8')") for test in ("", "NOT"))
    total = 0.0
    for seed in range(60):
        sample = audiences.priority_sample(devices, size, seed)
        rows = audiences.sample_weights(sample, size).collect()
        assert len(rows) == size and all(r.impressions == exact[r.ifa] and r.weight >= r.impressions for r in rows)
        total += sum(r.weight for r in rows if r.ifa in group)
        if seed < 3:
            merged = audiences.merge_samples(*(audiences.priority_sample(d, size, seed) for d in (one, other)), size)
            assert sorted(merged.collect()) == sorted(sample.collect())
    want = sum(exact[ifa] for ifa in group)
    assert abs(total / 60 - want) < 0.1 * want


def test_records_expire_once_however_files_arrive(spark, small_dir, scratch_dir):
    import os

    import pyarrow.parquet as pq

    raw = read_impressions(spark, small_dir)
    cuts = [0, *raw.approxQuantile("ingest_unixtime", [0.3, 0.6, 0.8], 0.0), 2**40]
    source, target, checkpoint = (f"{scratch_dir}/{name}" for name in ("arrivals", "expiries", "checkpoint"))
    os.makedirs(source)
    for i, (after, until) in enumerate(zip(cuts, cuts[1:])):
        rows = raw.where((F.col("ingest_unixtime") > after) & (F.col("ingest_unixtime") <= until))
        pq.write_table(rows.toArrow(), f"{source}/impressions_{i}.parquet")
        if i % 2:  # two files for each run of the stream, one for each micro-batch
            expiries.stream_expiries(spark, source, target, checkpoint, max_files_per_trigger=1)
    want = sorted(map(tuple, duck(small_dir).sql(expiries.EXPIRIES_SQL).fetchall()))
    got = spark.read.schema(expiries.EXPIRY_SCHEMA).parquet(target).collect()
    assert want and sorted(map(tuple, got)) == want


def test_many_devices_share_a_state(spark, small_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(expiries, "DEVICE_GROUPS", 2)
    got = expiries.store_expiry_stream(spark, small_dir, f"{scratch_dir}/expiries").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, duck(small_dir).sql(expiries.EXPIRIES_SQL).fetchall()))


def test_sessions_from_many_files_and_restarts(spark, small_dir, scratch_dir):
    import os

    import pyarrow.parquet as pq

    raw = read_impressions(spark, small_dir)
    cuts = [0, *raw.approxQuantile("ingest_unixtime", [0.2, 0.21, 0.5, 0.8, 0.9], 0.0), 2**40]
    source, root, checkpoint = (f"{scratch_dir}/{name}" for name in ("arrivals", "sessions", "checkpoint"))
    os.makedirs(source)
    for i, (after, until) in enumerate(zip(cuts, cuts[1:])):
        rows = raw.where((F.col("ingest_unixtime") > after) & (F.col("ingest_unixtime") <= until))
        pq.write_table(rows.toArrow(), f"{source}/impressions_{i}.parquet")
        if i % 2:  # two files for each run of the stream, one for each micro-batch
            sessions.stream_sessions(spark, source, root, checkpoint, max_files_per_trigger=1)
    want = sorted(map(tuple, duck(small_dir).sql(sessions.SESSIONS_SQL).fetchall()))
    assert sorted(map(tuple, sessions.current_sessions(spark, root).collect())) == want
    # A replayed micro-batch rewrites its own files only.
    sessions.add_batch(rows, i, root)
    assert sorted(map(tuple, sessions.current_sessions(spark, root).collect())) == want
    closed = spark.read.schema(sessions.PIECE_SCHEMA).parquet(f"{root}/settled/*/closed")
    assert closed.count() > 0  # sessions that no accepted row can reach have left the state
