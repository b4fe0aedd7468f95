"""Row predicates of the feature job, as JVM-side column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exchanges the feature job accepts by default, matched exactly.
DEFAULT_EXCHANGES = ("ironsource", "vungle", "unity", "applovin", "fyber", "chartboost", "adx")

DEVICE_ID_LENGTH = 32


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_trailing_window(time: str | Column, start: int | Column, end: int | Column) -> Column:
    """``start <= time <= end``; both ends inclusive, a null time fails.

    Written as a plain range on the stored column so that Parquet row groups
    outside the window are skipped by the scan.
    """
    return _col(time).between(start, end)


def is_in_app(publisher_type: str | Column = "publisher_type") -> Column:
    """Null, or ``app`` in any letter case; no trimming, so ``''`` and ``' app'`` fail."""
    c = _col(publisher_type)
    return c.isNull() | (F.lower(c) == F.lit("app"))


def is_valid_device_id(ifa: str | Column = "ifa") -> Column:
    """Present, exactly 32 characters, and not 32 zeros.

    Ids are not trimmed, case-folded or checked for hex digits.
    """
    c = _col(ifa)
    return (
        c.isNotNull()
        & (F.length(c) == DEVICE_ID_LENGTH)
        & (c != F.lit("0" * DEVICE_ID_LENGTH))
    )


def is_allowed_exchange(exchange: str | Column = "exchange",
                        allowed: Iterable[str] = DEFAULT_EXCHANGES) -> Column:
    """Exact, case-sensitive membership; null fails."""
    return _col(exchange).isin(list(allowed))
