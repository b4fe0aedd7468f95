"""Row filters and projections of the impression feature job."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefold.functions import predicates as P

# The impression columns the feature job reads, in the order it selects them.
IMPRESSION_COLUMNS = (
    "ifa", "exchange", "ad_placement", "ad_format_type", "app_id", "activity",
    "traffic_type", "request_unixtime", "publisher_type", "os", "partition_date",
)


def project_columns(df: DataFrame, columns: Iterable[str] = IMPRESSION_COLUMNS) -> DataFrame:
    """Keep only the named columns, in the given order (prunes the scan)."""
    return df.select(*columns)


def filter_trailing_window(df: DataFrame, start: int | Column, end: int | Column,
                           time_col: str = "request_unixtime") -> DataFrame:
    """Keep rows whose time lies in the closed window ``[start, end]``."""
    return df.where(P.in_trailing_window(time_col, start, end))


def partition_floor(start: int, lead_days: int) -> str:
    """Earliest storage date a window starting at ``start`` can need.

    Storage dates are arrival dates, and arrival follows the event; a row's
    event time may still claim up to ``lead_days`` days after its arrival
    (clock errors), so the floor goes back that far.
    """
    day = datetime.fromtimestamp(start - lead_days * 86400, tz=timezone.utc)
    return day.strftime("%Y-%m-%d")


def filter_partition_floor(df: DataFrame, start: int, lead_days: int,
                           col: str = "partition_date") -> DataFrame:
    """Skip storage partitions older than the window can need (partition pruning)."""
    return df.where(F.col(col) >= F.lit(partition_floor(start, lead_days)))


def filter_publisher(df: DataFrame, col: str = "publisher_type") -> DataFrame:
    """Keep in-app rows: publisher type null or ``app`` in any letter case."""
    return df.where(P.is_in_app(col))


def filter_device_id(df: DataFrame, col: str = "ifa") -> DataFrame:
    """Keep rows whose device id is present, 32 characters long and not all zeros."""
    return df.where(P.is_valid_device_id(col))


def filter_allow_list(df: DataFrame, allowed: Iterable[str] = P.DEFAULT_EXCHANGES,
                      col: str = "exchange") -> DataFrame:
    """Keep rows whose exchange is exactly one of ``allowed``.

    The list is a literal ``IN`` predicate, so it is pushed into the scan; the
    allow-list is configuration (a handful of names), never data-sized.
    """
    return df.where(P.is_allowed_exchange(col, allowed))


def enabled_exchanges(exchange_list: DataFrame) -> list[str]:
    """Names of the enabled exchanges of an allow-list table.

    The allow-list is a small configuration table, so it is read on the driver
    and turned into a literal predicate.
    """
    rows = exchange_list.where("enabled").select("exchange").distinct().collect()
    return sorted(r["exchange"] for r in rows)
