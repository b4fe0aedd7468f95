"""Run-time parsing on the driver and as a column expression agree."""

from __future__ import annotations

import pytest

from featurefold.functions.runtime import (parse_run_time, parsed_run_epoch,
                                          partition_columns_from_epoch)

CASES = [
    ("2026-02-20T07:50:00", 1771573800),
    ("2026-2-20T7:50:00", 1771573800),
    ("2026-02-20T07:50:30", 1771573830),
    ("2024-02-29T00:00:00", 1709164800),
    ("2026-02-21", None),
    ("2026-02-20T07:50:00Z", None),
    ("2026-02-20 12:00:00", None),
    ("yesterday", None),
    ("2026-02-31T16:00:00", None),
    ("2026-02-20T24:00:00", None),
    ("2026-02-20T07:60:00", None),
    (" 2026-02-20T07:50:00", None),
    (None, None),
]


@pytest.mark.parametrize("text, epoch", CASES)
def test_driver_parse(text, epoch):
    if epoch is None:
        with pytest.raises(ValueError):
            parse_run_time(text)
    else:
        assert parse_run_time(text).epoch == epoch


def test_column_parse_matches(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r["e"] for r in df.select(parsed_run_epoch("t").alias("e")).collect()]
    assert got == [e for _, e in CASES]


def test_partition_values_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1771573800,)], "e bigint")
        row = df.select(*[v.alias(k) for k, v in partition_columns_from_epoch("e").items()]).first()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert tuple(row) == (2026, "02", "20", "07", "50")
    assert parse_run_time("2026-02-20T07:50:00").partition_path == \
        "year=2026/month=02/day=20/hour=07/minute=50"


def test_both_parsers_reject_line_feeds_and_year_zero(spark):
    from featurefold.functions.runtime import parse_run_time, parsed_run_epoch

    texts = ["2026-02-20T07:50:00\n", "\n2026-02-20T07:50:00", "0000-01-01T00:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parsed_run_epoch("t").alias("e")).collect()
    assert [r.e for r in rows] == [None] * 3
    for text in texts:
        try:
            parse_run_time(text)
        except ValueError:
            continue
        raise AssertionError(text)
