"""TTL cases of entities at fixed ages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from featurefold.operators import ttl as T

NOW = 1736063400


@pytest.fixture(scope="module")
def ages(spark):
    rows = [("e1", 0), ("e2", 900), ("e3", 901), ("e4", 605819), ("e5", 605820),
            ("e6", -1), ("e6", 60), ("e7", None), ("e8", 700000), ("e8", 60)]
    data = [(e, None if a is None else NOW - a) for e, a in rows]
    return spark.createDataFrame(data, "ifa string, max_timestamp bigint")


@pytest.mark.parametrize("full, expected", [
    (False, {"e1": 605820, "e2": 604920, "e3": -2, "e4": -2, "e8": 605760}),
    (True, {"e1": 605820, "e2": 604920, "e3": 604919, "e4": 1, "e8": 605760}),
])
def test_ttl_modes(ages, full, expected):
    out = T.ttl_per_entity(ages, ["ifa"], "max_timestamp", NOW, NOW - 900, 605820, full)
    assert {r["ifa"]: r["ttl"] for r in out.collect()} == expected


def test_ttl_attached_to_every_row(ages):
    out = T.with_ttl_over_window(ages, ["ifa"], "max_timestamp", NOW, NOW - 900, 605820)
    got = sorted((r["ifa"], r["ttl"]) for r in out.collect())
    assert got == [("e1", 605820), ("e2", 604920), ("e3", -2), ("e4", -2),
                   ("e8", 605760), ("e8", 605760)]


def test_case_counts(ages):
    out = T.ttl_case_counts(ages, ["ifa"], "max_timestamp", NOW, NOW - 900, 605820)
    assert {r["case_name"]: r["devices"] for r in out.collect()} == {
        "active": 3, "idle": 2, "expired": 1, "future": 1, "undated": 1}


def test_interval_must_start_before_now(ages):
    with pytest.raises(ValueError):
        T.ttl_per_entity(ages, ["ifa"], "max_timestamp", NOW, NOW, 605820)


def test_horizon_default():
    assert T.horizon_seconds() == 605820
    assert T.horizon_seconds(86400, 15) == 87420


def test_last_seen_joined_back_null_safe(spark):
    df = spark.createDataFrame([(None, 5), (None, 9), ("x", None), ("x", 3)], "ifa string, t bigint")
    out = T.attach_last_seen(df, ["ifa"], "t").collect()
    assert sorted((r["ifa"] or "", r["t"] or 0, r["last_seen"]) for r in out) == [
        ("", 5, 9), ("", 9, 9), ("x", 0, 3), ("x", 3, 3)]


def test_rows_of_a_busy_entity_spread_over_tasks(spark):
    rows = [("hot", t) for t in range(500)] + [("cold", 7), (None, 3), (None, None)]
    df = spark.createDataFrame(rows, "ifa string, t bigint")
    joined = T.attach_last_seen(df, ["ifa"], "t")
    out = joined.collect()
    assert len(out) == len(rows)
    assert {(r["ifa"], r["last_seen"]) for r in out} == {("hot", 499), ("cold", 7), (None, 3)}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        shuffled = T.attach_last_seen(df, ["ifa"], "t").where("ifa = 'hot'")
        tasks = shuffled.select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert tasks > 2
