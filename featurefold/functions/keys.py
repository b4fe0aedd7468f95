"""Derived grouping keys of impressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
KEY_SEPARATOR = "__"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(first: str | Column, second: str | Column) -> Column:
    """Join two parts with ``__``; a null part is skipped with its separator.

    Both parts null give ``''``, never null.
    """
    return F.concat_ws(KEY_SEPARATOR, _col(first), _col(second))


def day_bucket(time: str | Column) -> Column:
    """Greatest multiple of 86400 not above ``time`` (UTC day start), as a long.

    Integer arithmetic keeps it exact for any long, negative times included.
    """
    t = _col(time).cast("long")
    return (t - F.pmod(t, F.lit(SECONDS_PER_DAY))).cast("long")
