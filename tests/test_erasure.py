"""Erasure finds every spelling of a device and leaves all other rows as they are."""

from __future__ import annotations

from featurefold.plans.erasure import erase_devices

GONE, KEPT = "0a1b" * 8, "ffee" * 8
DASHED = f" {GONE[:8]}-{GONE[8:12]}-{GONE[12:16]}-{GONE[16:20]}-{GONE[20:]} ".upper()


def test_all_spellings_go_and_nothing_else(spark, scratch_dir):
    # Made up for the test: ids in several spellings, and requests that name no device.
    rows = [(GONE, 1), (DASHED, 2), (GONE.upper(), 3), (GONE, 1), (KEPT, 4), (None, 5), ("", 6), ("0" * 32, 7),
            (f"{GONE}\n", 8), (KEPT, 4), ("é" * 32, 9)]
    table = spark.createDataFrame(rows, "ifa string, device int")
    other = spark.createDataFrame([(KEPT, "2026"), (GONE, "2026"), (KEPT, "2025")], "ifa string, year string")
    requests = spark.createDataFrame([(DASHED,), (GONE,), (None,), ("",), ("0" * 32,), (f"{KEPT}\n",), ("é" * 32,)], "ifa string")
    report = erase_devices(spark, {"raw": table, "published": other}, requests, scratch_dir, {"published": ["year"]})
    assert sorted(map(tuple, report.collect())) == [("published", 3, 1), ("raw", len(rows), 4)]
    raw = spark.read.parquet(f"{scratch_dir}/raw.parquet")
    assert sorted(map(tuple, raw.collect()), key=str) == sorted(
        (r for r in rows if r[1] not in (1, 2, 3)), key=str)
    again = erase_devices(spark, {"raw": raw}, requests, f"{scratch_dir}/again").first()
    assert again.rows_erased == 0 and again.rows_before == len(rows) - 4


def test_no_requests_erase_nothing(spark, scratch_dir):
    table = spark.createDataFrame([(GONE,), (None,)], "ifa string")
    assert erase_devices(spark, {"t": table}, table.limit(0), scratch_dir).first().rows_erased == 0
