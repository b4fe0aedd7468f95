"""The impression job on a hand-built table covering each rule and window end."""

from __future__ import annotations

import json

import pytest

from featurefold import COUNT_METRIC
from featurefold.functions.runtime import parse_run_time
from featurefold.plans import impressions as J
from featurefold.sources.tables import IMPRESSION_SCHEMA

# Device ids below are made up for the test.
A, B, C, Z = "a" * 32, "b" * 32, "c" * 32, "0" * 32
U = "123e4567-e89b-12d3-a456-426614174000"
RUN = "2025-01-05T07:50:00"


def _row(i, ifa, ex, pl, fmt, app, act, tt, t, pub):
    return (i, ifa, ex, pl, fmt, app, act, tt, t, pub, "ios", 1736070000, "2025-01-05")


ROWS = [
    _row(1, A, "unity", "top", "banner", "app1", "ua", "paid", 1736063400, "app"),
    _row(2, A, "unity", "top", "banner", "app1", "ua", "paid", 1736035200, "APP"),
    _row(3, A, "unity", "top", "banner", "app1", "ua", "paid", 1736035199, None),
    _row(4, A, "adx", None, "video", "app2", None, None, 1735900000, "app"),
    _row(5, B, "vungle", "top", "banner", None, "rt", "paid", 1735458600, "app"),
    _row(6, B, "vungle", "top", "banner", "app1", "rt", "paid", 1735458599, "app"),
    _row(7, A, "unity", "top", "banner", "app1", "ua", "paid", 1736063401, "app"),
    _row(8, C, "unity", "top", "banner", "app1", "ua", "paid", None, "app"),
    _row(9, C, "unity", "top", "banner", "app1", "ua", "paid", 1736000000, "site"),
    _row(10, C, "unity", "top", "banner", "app1", "ua", "paid", 1736000000, ""),
    _row(11, C, "Unity", "top", "banner", "app1", "ua", "paid", 1736000000, "app"),
    _row(12, C, None, "top", "banner", "app1", "ua", "paid", 1736000000, "app"),
    _row(13, Z, "unity", "top", "banner", "app1", "ua", "paid", 1736000000, "app"),
    _row(14, U, "unity", "top", "banner", "app1", "ua", "paid", 1736000000, "app"),
    _row(15, None, "unity", "top", "banner", "app1", "ua", "paid", 1736000000, "app"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, IMPRESSION_SCHEMA)


def test_window_table(raw):
    run = parse_run_time(RUN)
    rows = J.window_table(raw, run).collect()
    got = sorted((r["ifa"], r["exchange"], r["adunit"], r["activity"], r["app_id"],
                  r["trunc_day_request_unixtime"], r[COUNT_METRIC], r["max_request_unixtime"],
                  r["ttl"]) for r in rows)
    assert got == sorted([
        (A, "adx", "video", "", "app2", 1735862400, 1, 1735900000, 605820),
        (A, "unity", "top__banner", "ua__paid", "app1", 1735948800, 1, 1736035199, 605820),
        (A, "unity", "top__banner", "ua__paid", "app1", 1736035200, 2, 1736063400, 605820),
        (B, "vungle", "top__banner", "rt__paid", None, 1735430400, 1, 1735458600, 1020),
    ])
    parts = {(r["year"], r["month"], r["day"], r["hour"], r["minute"]) for r in rows}
    assert parts == {(2025, "01", "05", "07", "50")}


def test_feature_table(raw):
    run = parse_run_time(RUN)
    rows = {r["ifa"]: r for r in J.feature_table(J.window_rows(raw, run), run).collect()}
    assert rows[A]["ttl"] == 605820 and rows[B]["ttl"] == 1020
    assert rows[A]["amp_imp_data"] == (
        '{"' + COUNT_METRIC + '":{"adx":{"video":{"":{"app2":{"1735862400":1}}}},'
        '"unity":{"top__banner":{"ua__paid":{"app1":{"1735948800":1,"1736035200":2}}}}},'
        '"updated_at":1736063400000}')
    assert rows[B]["amp_imp_data"] == (
        '{"' + COUNT_METRIC + '":{"vungle":{"top__banner":{"rt__paid":{}}}},"updated_at":1736063400000}')
    assert set(rows) == {A, B}


def test_awkward_keys_stay_valid_json(spark):
    run = parse_run_time(RUN)
    keys = ['my "app"', "{APP_ID}", "a\\b", "ünï"]
    rows = [_row(i, A, "unity", "top", "banner", k, "ua", "paid", 1736000000, "app")
            for i, k in enumerate(keys)]
    raw = spark.createDataFrame(rows, IMPRESSION_SCHEMA)
    doc = J.feature_rows(J.window_rows(raw, run), run).collect()[0]["amp_imp_data"]
    apps = json.loads(doc)[COUNT_METRIC]["unity"]["top__banner"]["ua__paid"]
    assert list(apps) == sorted(keys)


def test_bad_run_time_fails_before_reading(spark):
    with pytest.raises(ValueError):
        J.refresh(spark, None, "2025-01-05 07:50:00", "/nonexistent", None, None)
