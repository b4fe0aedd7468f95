"""Time-to-live of entities in the key-value store that serves the features.

``remaining = horizon - (now - last_seen)``. An entity is *active* when its last
event lies in ``[interval_start, now]`` and *idle* when it is older than
``interval_start``; both need ``remaining > 0``. Active entities get
``remaining``; idle ones get ``-2`` ("keep the current expiry") in incremental
mode or ``remaining`` in full-window mode. Expired, future and undated
entities get no TTL and are removed. 0 and -1 are never produced, since the
store gives them special meanings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP_CURRENT_EXPIRY = -2
DEFAULT_LOOKBACK_SECONDS = 604800
DEFAULT_INTERVAL_MIN = 15
INGEST_ALLOWANCE_MIN = 2


def horizon_seconds(lookback_seconds: int = DEFAULT_LOOKBACK_SECONDS,
                    interval_min: int = DEFAULT_INTERVAL_MIN) -> int:
    """Look-back plus one refresh interval plus the ingest allowance (605,820 s by default)."""
    return lookback_seconds + (interval_min + INGEST_ALLOWANCE_MIN) * 60


def horizon_column(lookback_seconds: str | Column, interval_min: str | Column) -> Column:
    lb = F.col(lookback_seconds) if isinstance(lookback_seconds, str) else lookback_seconds
    im = F.col(interval_min) if isinstance(interval_min, str) else interval_min
    return (lb + (im + INGEST_ALLOWANCE_MIN) * 60).cast("long")


def check_interval(interval_start: int, now: int) -> None:
    if interval_start >= now:
        raise ValueError(f"interval_start {interval_start} must be before now {now}")


def _lit(v: int | Column) -> Column:
    return v if isinstance(v, Column) else F.lit(v).cast("long")


def remaining_ttl(last_seen: Column, now: int | Column, horizon: int | Column) -> Column:
    return (_lit(horizon) - (_lit(now) - last_seen)).cast("long")


def ttl_case(last_seen: Column, now: int | Column, interval_start: int | Column,
             horizon: int | Column) -> Column:
    """``active``, ``idle``, ``expired``, ``future`` or ``undated``."""
    rem = remaining_ttl(last_seen, now, horizon)
    n, s = _lit(now), _lit(interval_start)
    return (F.when(last_seen.isNull(), "undated")
            .when(last_seen > n, "future")
            .when(rem <= 0, "expired")
            .when(last_seen >= s, "active")
            .otherwise("idle"))


def time_to_live(last_seen: Column, now: int | Column, interval_start: int | Column,
                 horizon: int | Column, full_window: bool = False) -> Column:
    """TTL of an entity, null when it must be removed."""
    rem = remaining_ttl(last_seen, now, horizon)
    n, s = _lit(now), _lit(interval_start)
    idle_value = rem if full_window else F.lit(KEEP_CURRENT_EXPIRY).cast("long")
    return (F.when(last_seen.between(s, n) & (rem > 0), rem)
            .when((last_seen < s) & (rem > 0), idle_value)
            .cast("long"))


def entity_last_seen(df: DataFrame, entity: Sequence[str], time_col: str,
                     out: str = "last_seen") -> DataFrame:
    """One row per entity with its greatest non-null time (partially aggregated)."""
    return df.groupBy(*entity).agg(F.max(time_col).alias(out))


def attach_last_seen(df: DataFrame, entity: Sequence[str], time_col: str,
                     out: str = "last_seen", buckets: int = 16) -> DataFrame:
    """Attach each entity's greatest time to all of its rows.

    Per-entity maxima are aggregated once, partially before the shuffle, and joined back null-safely
    instead of a window over raw rows. Every row falls into one of ``buckets`` by its hash, and each
    maximum is repeated for every bucket, so the rows of one busy entity spread over many tasks.
    """
    entity = list(entity)
    keys = {c: f"__key_{i}" for i, c in enumerate(entity)}
    maxima = (df.groupBy(*entity).agg(F.max(time_col).alias("__last")).withColumnsRenamed(keys)
              .withColumn("__bucket_of_max", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))))
    rows = df.withColumn("__bucket", F.pmod(F.xxhash64(*df.columns), F.lit(buckets)).cast("int"))
    same = [rows[c].eqNullSafe(maxima[k]) for c, k in keys.items()]
    joined = rows.join(maxima, [*same, rows["__bucket"] == maxima["__bucket_of_max"]], "left")
    return joined.select(*[rows[c] for c in df.columns], F.col("__last").alias(out))


def with_ttl_over_window(df: DataFrame, entity: Sequence[str], time_col: str,
                         now: int | Column, interval_start: int | Column,
                         horizon: int | Column, full_window: bool = False,
                         out: str = "ttl") -> DataFrame:
    """Attach the entity TTL to every row of pre-aggregated rows; drop removed entities.

    Meant for the window table, whose rows are already one per device and
    key: the window hash-partitions by the entity, and that partitioning is
    reused by every later per-device step (the fold, scalar metrics).
    """
    w = Window.partitionBy(*entity)
    with_last = df.withColumn("__entity_last_seen", F.max(time_col).over(w))
    ttl = time_to_live(F.col("__entity_last_seen"), now, interval_start, horizon, full_window)
    return (with_last.withColumn(out, ttl).where(F.col(out).isNotNull())
            .drop("__entity_last_seen"))


def ttl_per_entity(df: DataFrame, entity: Sequence[str], time_col: str, now: int,
                   interval_start: int, horizon: int, full_window: bool = False) -> DataFrame:
    """One row per kept entity: ``entity, last_seen, ttl``."""
    check_interval(interval_start, now)
    last = entity_last_seen(df, entity, time_col)
    ttl = time_to_live(F.col("last_seen"), now, interval_start, horizon, full_window)
    return last.withColumn("ttl", ttl).where(F.col("ttl").isNotNull())


def ttl_case_counts(df: DataFrame, entity: Sequence[str], time_col: str, now: int,
                    interval_start: int, horizon: int) -> DataFrame:
    """Number of entities per TTL case."""
    check_interval(interval_start, now)
    last = entity_last_seen(df, entity, time_col)
    return (last.withColumn("case_name", ttl_case(F.col("last_seen"), now, interval_start, horizon))
            .groupBy("case_name").agg(F.count(F.lit(1)).alias("devices")))
