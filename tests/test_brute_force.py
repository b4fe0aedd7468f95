"""Queries without a SQL statement, checked against brute-force computations on small tables."""

from __future__ import annotations

import glob
import json
import os

import duckdb
import pytest
from featurefold.plans import features, incremental, lifetimes, reports
from featurefold.plans.defaults import VALID_IMPRESSIONS_SQL
from featurefold.streaming import window_counts

TABLES = ("impressions", "device_signals", "device_profiles", "metric_specs", "exchange_list",
          "job_runs")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(small_dir):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return c


def _dict(rows, key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in rows}


def test_approx_reach_within_bounds(spark, small_dir, con):
    exact = {r[0]: r[2] for r in con.sql(
        f"SELECT app_id, count(*), count(DISTINCT ifa) FROM ({VALID_IMPRESSIONS_SQL}) GROUP BY ALL").fetchall()}
    got = reports.approx_app_reach(spark, small_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        d = exact[r["app_id"]]
        assert r["devices_approx"] >= 0 and abs(r["devices_approx"] - d) <= 0.05 * d + 3
    daily = {(r[0], r[1]): r[2] for r in con.sql(
        f"SELECT exchange, trunc_day_request_unixtime, count(DISTINCT ifa) FROM ({VALID_IMPRESSIONS_SQL}) GROUP BY ALL").fetchall()}
    for r in reports.approx_exchange_daily_reach(spark, small_dir).collect():
        d = daily[(r["exchange"], r["trunc_day_request_unixtime"])]
        assert abs(r["devices_approx"] - d) <= 0.05 * d + 3


def test_quantile_ranks(spark, small_dir, con):
    counts = {}
    for ex, n in con.sql(f"SELECT exchange, count(*) FROM ({VALID_IMPRESSIONS_SQL}) GROUP BY exchange, ifa").fetchall():
        counts.setdefault(ex, []).append(n)
    for r in reports.impression_frequency_quantiles(spark, small_dir).collect():
        values = sorted(counts[r["exchange"]])
        n = len(values)
        assert r["devices"] == n and r["max"] == values[-1]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_approx_top_devices(spark, small_dir, con):
    total = con.sql(f"SELECT count(*) FROM ({VALID_IMPRESSIONS_SQL})").fetchall()[0][0]
    exact = dict(con.sql(f"SELECT ifa, count(*) FROM ({VALID_IMPRESSIONS_SQL}) GROUP BY ifa").fetchall())
    got = {r["ifa"]: r["impressions_approx"] for r in reports.approx_top_devices(spark, small_dir).collect()}
    assert len(got) <= 50
    for ifa, n in exact.items():
        if n > 0.01 * total:
            assert ifa in got
    for ifa, est in got.items():
        assert exact[ifa] >= 0.005 * total and abs(est - exact[ifa]) <= 0.001 * total


def test_union_and_coalesce(spark, small_dir):
    u = features.union_by_name(spark, small_dir)
    devices = features.scalar_metric(spark, small_dir).count()
    assert u.count() == 2 * devices
    assert u.where("ttl IS NULL").count() == devices
    c = features.coalesce_per_entity(spark, small_dir).collect()
    assert len(c) == devices and all(r["ttl"] is not None and r[features.APP_DAY_METRIC] for r in c)


def test_incremental_runs_match_batch(spark, small_dir, scratch_dir):
    from featurefold.plans import impressions as J
    from featurefold.sources.tables import read_impressions
    raw = read_impressions(spark, small_dir)
    runs = [1771545600, 1771546500, 1771547400, 1771548300]
    got = incremental.maintain_window(spark, raw, runs, f"{scratch_dir}/m")
    want = J.window_rows(raw, J.parse_run_time("2026-02-20T00:45:00"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    again = incremental.maintain_window(spark, raw, runs, f"{scratch_dir}/m")
    assert again.count() == want.count()
    step = incremental.maintain_window(spark, raw, runs[:2], f"{scratch_dir}/two")
    one = J.window_rows(raw, J.parse_run_time("2026-02-20T00:15:00"))
    assert sorted(map(tuple, step.collect()), key=str) == sorted(map(tuple, one.collect()), key=str)
    state = lifetimes.replay_ttl_runs(spark, raw, runs, f"{scratch_dir}/t").collect()
    valid = J.valid_impressions(raw, runs[0] - 900, runs[-1]).collect()
    expect = {}
    for r in runs:
        for v in valid:
            if r - 900 <= v["request_unixtime"] <= r:
                best = expect.get(v["ifa"])
                cand = (r, v["request_unixtime"])
                if best is None or cand > best:
                    expect[v["ifa"]] = cand
    assert {s["ifa"]: (s["last_active_run"], s["expires_at"]) for s in state} == {
        k: (r, t + 605820) for k, (r, t) in expect.items()}


def _files(folder: str) -> dict[str, int]:
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{folder}/**/*.parquet", recursive=True) if os.path.isfile(path)}


def test_finished_sequences_take_more_runs_and_late_rows(spark, small_dir, scratch_dir, monkeypatch):
    from pyspark.sql import functions as F

    from featurefold.functions.runtime import run_time_from_epoch
    from featurefold.plans import impressions as J
    from featurefold.sources.tables import read_impressions
    raw = read_impressions(spark, small_dir)
    runs = [1771545600 + 21600 * i for i in range(5)]
    before: dict[str, int] = {}
    monkeypatch.setattr(incremental, "MERGE_AFTER", 3)
    for so_far in (2, 3, 5):
        arrived = raw.where(F.col("ingest_unixtime") <= runs[so_far - 1])
        got = incremental.maintain_window(spark, arrived, runs[:so_far], f"{scratch_dir}/window")
        want = J.window_rows(arrived, run_time_from_epoch(runs[so_far - 1]))
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
        files = _files(scratch_dir)
        assert before.items() <= files.items()  # earlier runs' files stay as they were
        before = files
        state = lifetimes.replay_ttl_runs(spark, arrived, runs[:so_far], f"{scratch_dir}/ttl")
        afresh = lifetimes.replay_ttl_runs(spark, arrived, runs[:so_far], f"{scratch_dir}/ttl-{so_far}")
        assert sorted(map(tuple, state.collect())) == sorted(map(tuple, afresh.collect()))


def test_streaming_late_drop_counts(spark, small_dir, con):
    got = window_counts.stream_late_drop_counts(spark, small_dir).collect()
    valid = """FROM impressions
        WHERE (publisher_type IS NULL OR lower(publisher_type) = 'app')
          AND ifa IS NOT NULL AND length(ifa) = 32 AND ifa <> repeat('0', 32)
          AND exchange IN ('ironsource','vungle','unity','applovin','fyber','chartboost','adx')
          AND request_unixtime <= ingest_unixtime
          AND ingest_unixtime <= request_unixtime - request_unixtime % 900 + 900 + 7200"""
    want = dict(((r[0], r[1]), r[2]) for r in con.sql(
        f"SELECT exchange, request_unixtime - request_unixtime % 900 AS w, count(*) {valid} "
        "GROUP BY exchange, w").fetchall())
    assert {(r["exchange"], r["window_start"]): r["impressions"] for r in got} == want
    assert all(r["window_end"] - r["window_start"] == 900 for r in got)
