"""Run times: parsing ``%Y-%m-%dT%H:%M:%S`` (UTC) and the snapshot partition values.

The same rule is available on the driver for a single run time and as a column
expression for a table of scheduled runs, so both always agree: a four-digit
year; month, day, hour, minute and second of one or two digits; separators
exactly ``-``, ``T`` and ``:``; nothing before or after; a real calendar date and
time of day.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_TIME_PATTERN = r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
PARTITION_COLUMNS = ("year", "month", "day", "hour", "minute")

_RUN_TIME_RE = re.compile(RUN_TIME_PATTERN, re.ASCII)


@dataclass(frozen=True)
class RunTime:
    """One parsed run time: epoch seconds and the snapshot partition it writes."""

    epoch: int
    year: int
    month: int
    day: int
    hour: int
    minute: int

    @property
    def partition_values(self) -> dict[str, object]:
        return {
            "year": self.year,
            "month": f"{self.month:02d}",
            "day": f"{self.day:02d}",
            "hour": f"{self.hour:02d}",
            "minute": f"{self.minute:02d}",
        }

    @property
    def partition_path(self) -> str:
        return "/".join(f"{k}={v}" for k, v in self.partition_values.items())

    @property
    def millis(self) -> int:
        return self.epoch * 1000


def parse_run_time(text: str | None) -> RunTime:
    """Parse a run time or raise ``ValueError`` before any data is read."""
    if text is None:
        raise ValueError("run time is missing")
    m = _RUN_TIME_RE.fullmatch(text)
    if not m:
        raise ValueError(f"run time {text!r} is not %Y-%m-%dT%H:%M:%S")
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    try:
        dt = datetime(y, mo, d, h, mi, s, tzinfo=timezone.utc)
    except ValueError as exc:
        raise ValueError(f"run time {text!r} is not a real date and time: {exc}") from None
    return RunTime(int(dt.timestamp()), y, mo, d, h, mi)


def run_time_from_epoch(epoch: int) -> RunTime:
    dt = datetime.fromtimestamp(epoch, tz=timezone.utc)
    return RunTime(epoch, dt.year, dt.month, dt.day, dt.hour, dt.minute)


def parsed_run_epoch(text: str | Column) -> Column:
    """Epoch seconds of a run-time column, null where the text is not accepted.

    Uses the UTC zone explicitly, so the session time zone does not matter.
    """
    c = F.col(text) if isinstance(text, str) else text
    whole = rf"\A{RUN_TIME_PATTERN}\z"
    parts = [F.regexp_extract(c, whole, i) for i in range(1, 7)]
    matches = c.rlike(whole)
    y, mo, d, h, mi, s = (p.cast("int") for p in parts)
    ts = F.try_make_timestamp(y, mo, d, h, mi, s.cast("decimal(8,6)"), F.lit("UTC"))
    in_range = (y > 0) & (h < 24) & (mi < 60) & (s < 60)
    return F.when(c.isNotNull() & matches & in_range, F.unix_seconds(ts))


def partition_columns_from_epoch(epoch: str | Column) -> dict[str, Column]:
    """The five snapshot partition columns of a run, derived from its UTC epoch.

    Pure integer and date arithmetic, so the session time zone does not matter.
    """
    e = (F.col(epoch) if isinstance(epoch, str) else epoch).cast("long")
    date = F.date_from_unix_date(F.floor(e / 86400).cast("int"))
    second_of_day = F.pmod(e, F.lit(86400))

    def pad(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return {
        "year": F.year(date).cast("int"),
        "month": pad(F.month(date)),
        "day": pad(F.dayofmonth(date)),
        "hour": pad(F.floor(second_of_day / 3600)),
        "minute": pad(F.floor(F.pmod(e, F.lit(3600)) / 60)),
    }


def partition_path_column(cols: dict[str, Column]) -> Column:
    return F.concat(*[
        piece
        for i, (k, v) in enumerate(cols.items())
        for piece in ((F.lit(("/" if i else "") + f"{k}="), v.cast("string")))
    ])
