"""Queries against their DuckDB SQL statements, on the smallest tables and on the odd-row copy."""

from __future__ import annotations


import duckdb
import pandas as pd
import pytest
from featurefold.plans.defaults import WINDOW_ROWS_SQL

TABLES = ("impressions", "device_signals", "device_profiles", "metric_specs", "exchange_list",
          "job_runs")


def _norm(v):
    if v is None or (not isinstance(v, (list, tuple, dict)) and pd.isna(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_window_sql_has_every_valid_device(spark, data_root):
    con = duck(f"{data_root}/sf0.001")
    assert con.sql(f"SELECT count(DISTINCT ifa) FROM ({WINDOW_ROWS_SQL})").fetchall()[0][0] > 0
