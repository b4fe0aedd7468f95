"""Return scores: devices and traits against plain Python, errors against later impressions."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from featurefold.plans import returns
from featurefold.plans.defaults import DEFAULT_LOOKBACK, DEFAULT_RUN, VALID_ANY_TIME_SQL
from featurefold.sources.tables import read_impressions

NOW, DAY = DEFAULT_RUN.epoch, returns.DAY


def valid_times(folder: str) -> list[tuple[str, int, int]]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW impressions AS SELECT * FROM read_parquet('{folder}/impressions.parquet')")
    return con.sql(f"SELECT ifa, request_unixtime, ingest_unixtime FROM ({VALID_ANY_TIME_SQL})").fetchall()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_described_devices_equal_plain_python(spark, data_root, name):
    rows = [r for r in valid_times(f"{data_root}/{name}") if r[2] <= NOW]
    want = {}
    for ago in range(4):
        run = NOW - ago * DAY
        back = {ifa for ifa, seen, _ in rows if run < seen <= min(run + DAY, NOW)}
        seen_by = {}
        for ifa, seen, arrived in rows:
            if run - DEFAULT_LOOKBACK <= seen <= run and arrived <= run:
                seen_by.setdefault(ifa, []).append(seen)
        for ifa, times in seen_by.items():
            want[ago, ifa] = (run - max(times), run - min(times), len(times),
                              sum(t > run - DAY for t in times), len({(NOW - t) // DAY for t in times}), ifa in back)
    described = returns.described_devices(read_impressions(spark, f"{data_root}/{name}"), NOW, earlier_runs=3)
    seconds = [F.round(F.col(c) * DAY).cast("int") for c in ("idle_days", "known_days")]
    counts = [F.round(F.expm1(c)).cast("int") for c in ("log_impressions", "log_last_day")]
    got = described.select("days_ago", "ifa", *seconds, *counts, "active_days", "returned").collect()
    assert want and len(got) == len(want)
    assert {(r[0], r[1]): (*r[2:7], r[7] == 1.0) for r in got} == want


def test_scores_predict_returns_and_ignore_later_arrivals(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.01"
    model = f"{scratch_dir}/model"
    scores = {r.ifa: r.p_return for r in returns.device_return_scores(spark, folder, model_dir=model).collect()}
    rows = valid_times(folder)
    assert set(scores) == {ifa for ifa, seen, arrived in rows if NOW - DEFAULT_LOOKBACK <= seen <= NOW and arrived <= NOW}
    back = {ifa for ifa, seen, _ in rows if NOW < seen <= NOW + DAY}
    share = sum(ifa in back for ifa in scores) / len(scores)
    error = sum((p - (ifa in back)) ** 2 for ifa, p in scores.items()) / len(scores)
    assert len(scores) >= 500 and error <= 0.85 * share * (1 - share), (error, share * (1 - share))

    known = f"{scratch_dir}/known"
    os.makedirs(known)
    read_impressions(spark, folder).where(F.col("ingest_unixtime") <= NOW).write.parquet(f"{known}/impressions.parquet")
    for again in (returns.device_return_scores(spark, known),
                  returns.device_return_scores(spark, known, fitted_dir=model)):
        assert {r.ifa: r.p_return for r in again.collect()} == pytest.approx(scores, abs=1e-4)


def test_nothing_to_learn_from_is_an_error(spark, small_dir):
    with pytest.raises(ValueError, match="nothing to learn"):
        returns.fit_returns(returns.described_devices(read_impressions(spark, small_dir).limit(0), NOW))
