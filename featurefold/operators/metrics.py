"""Aggregations of the feature job: daily counts, scalar metrics and nested folds.

A nested metric is one leaf value per full path of group columns, folded into
maps level by level: from the last group column back to the second, each step
groups by the columns before it and turns the current column into the keys of
a map. Keys are text, sorted ascending (by code point) at every level, and a
null key drops its subtree but never its parent. Maps stay native until the
single final ``to_json``.

When the input is already hash-partitioned by the entity (as the window table
is after its per-device time-to-live), every level of the fold is planned
without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefold import COUNT_METRIC
from featurefold.operators.specs import COLUMNAR, STRUCT_JSON, AggFunc, MetricSpec

WINDOW_KEYS = ("ifa", "exchange", "adunit", "activity", "app_id", "trunc_day_request_unixtime")


def daily_counts(df: DataFrame, keys: Sequence[str] = WINDOW_KEYS,
                 time_col: str = "request_unixtime", count_name: str = COUNT_METRIC,
                 max_name: str = "max_request_unixtime") -> DataFrame:
    """Row count and latest time per key; null keys form their own groups.

    Partial aggregation runs before the shuffle, so a hot device is reduced
    to one row per key and task before any data moves.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.max(time_col).alias(max_name),
    )


def latest_value(value: str | Column, order: str | Column) -> Column:
    """Value at the greatest ``order``; null orders rank lowest.

    Ties go to the greatest value, a non-null value before null, so the result
    is deterministic (unlike ``max_by``).
    """
    v = F.col(value) if isinstance(value, str) else value
    o = F.col(order) if isinstance(order, str) else order
    return F.max(F.struct(o.alias("o"), v.alias("v")))["v"]


def earliest_value(value: str | Column, order: str | Column) -> Column:
    """Value at the least non-null ``order``; null orders rank last.

    Ties go to a non-null value first, then the least value.
    """
    v = F.col(value) if isinstance(value, str) else value
    o = F.col(order) if isinstance(order, str) else order
    return F.min(F.struct(o.isNull().alias("on"), o.alias("o"),
                          v.isNull().alias("vn"), v.alias("v")))["v"]


def aggregate_expression(func: AggFunc, metric_cols: Sequence[str]) -> Column:
    """The aggregate of a specification's ``agg_func`` over its metric columns."""
    if callable(func):
        return func(*[F.col(c) for c in metric_cols])
    first = metric_cols[0]
    if func == "sum":
        return F.sum(first)
    if func == "max":
        return F.max(first)
    if func == "min":
        return F.min(first)
    if func == "count_distinct":
        return F.count_distinct(*[F.col(c) for c in metric_cols])
    if func == "max_by":
        return latest_value(metric_cols[0], metric_cols[1])
    if func == "min_by":
        return earliest_value(metric_cols[0], metric_cols[1])
    raise ValueError(f"unknown aggregate {func!r}")


def _sorted_map(entries: Column) -> Column:
    ordered = F.array_sort(
        entries,
        lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0),
    )
    return F.map_from_entries(ordered)


_REAGGREGATE = {"sum": F.sum, "max": F.max, "min": F.min}


def fold(df: DataFrame, entity: Sequence[str], levels: Sequence[str], value_col: str,
         name: str, carry: dict[str, str] | None = None) -> DataFrame:
    """Fold one value per ``entity + levels`` path into nested maps per entity.

    The input must hold one row per full path (a repeated path raises a
    duplicate-key error). Returns ``entity + [name]`` with ``name`` a map of
    ``len(levels)`` levels. ``carry`` maps further columns to ``sum``, ``max``
    or ``min``; they are re-aggregated at every level, so per-entity scalars
    come out of the same aggregation chain (rows with null keys included).
    """
    if not levels:
        raise ValueError("a nested metric needs at least one level below the entity")
    carry = carry or {}
    entity = list(entity)
    current = value_col
    out = df
    for i in range(len(levels) - 1, -1, -1):
        key = levels[i]
        target = name if i == 0 else f"__level_{i}"
        entry = F.when(F.col(key).isNotNull(),
                       F.struct(F.col(key).cast("string").alias("key"),
                                F.col(current).alias("value")))
        carried = [_REAGGREGATE[f](c).alias(c) for c, f in carry.items()]
        out = out.groupBy(*entity, *levels[:i]).agg(
            _sorted_map(F.collect_list(entry)).alias(target), *carried)
        current = target
    return out


def nested_metric(df: DataFrame, spec: MetricSpec, by: Sequence[str] = (),
                  carry: Sequence[MetricSpec] = (), unique_paths: bool = False) -> DataFrame:
    """Evaluate one ``struct_json`` specification: leaf per path, then the fold.

    ``by`` are extra leading keys (for example a run id when several runs are
    computed together). ``carry`` are scalar specifications with ``sum``,
    ``max`` or ``min`` computed in the same aggregation chain. With
    ``unique_paths`` the caller guarantees one input row per full path (as
    the window table has per six-column key); ``sum``, ``max`` and ``min``
    of one row are the row's value, so that leaf aggregation is skipped.
    """
    entity = [*by, spec.entity]
    path = [*entity, *spec.levels]
    leaf = f"__leaf_{spec.name}"
    carried = {s.name: s.agg_func for s in carry}
    single_row = unique_paths and spec.agg_func in _REAGGREGATE
    if spec.agg_func is None and carry:
        raise ValueError("scalar metrics cannot ride along a pass-through metric")
    if spec.agg_func is None or single_row:
        leaves = df.select(*path, F.col(spec.metric_cols[0]).alias(leaf),
                           *[F.col(s.metric_cols[0]).alias(s.name) for s in carry])
    else:
        leaves = df.groupBy(*path).agg(
            aggregate_expression(spec.agg_func, spec.metric_cols).alias(leaf),
            *[aggregate_expression(s.agg_func, s.metric_cols).alias(s.name) for s in carry])
    return fold(leaves, entity, spec.levels, leaf, spec.name, carried)


def scalar_metrics(df: DataFrame, specs: Sequence[MetricSpec], by: Sequence[str] = ()) -> DataFrame:
    """All ``columnar`` specifications in one aggregate per entity."""
    if not specs:
        raise ValueError("no scalar metrics given")
    entity = [*by, specs[0].entity]
    return df.groupBy(*entity).agg(*[
        aggregate_expression(s.agg_func, s.metric_cols).alias(s.name) for s in specs])


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, padding missing columns with nulls, keeping duplicates."""
    if not frames:
        raise ValueError("nothing to stack")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def stacked(df: DataFrame, entity: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per entity and metric column, with null in the other metric columns.

    The same rows as :func:`union_by_name` over one frame per metric, from a single pass over ``df``.
    """
    rows = [F.struct(*[(F.col(c) if c == own else F.lit(None).cast(df.schema[c].dataType)).alias(c) for c in columns])
            for own in columns]
    return df.select(*entity, F.inline(F.array(*rows)))


def coalesce_per_entity(df: DataFrame, entity: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per entity, each column taking the entity's non-null value.

    A null entity is an ordinary group. Partial aggregation keeps a hot entity
    to one row per task before the shuffle.
    """
    return df.groupBy(*entity).agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def multi_metric(df: DataFrame, specs: Sequence[MetricSpec], by: Sequence[str] = (),
                 unique_paths: tuple[str, ...] = ()) -> DataFrame:
    """Evaluate metrics into one row per entity and one column per metric.

    Scalar ``sum``/``max``/``min`` metrics ride along the first nested
    metric's aggregation chain; other scalar metrics share one aggregate;
    each further nested metric is its own fold. When there is more than one
    frame they are stacked by name and merged per entity, so an entity
    lacking a metric gets null. Nested columns stay native maps.
    ``unique_paths`` names the columns (after ``by``) that are already unique
    in ``df``; nested metrics grouped by exactly them skip their leaf step.
    """
    if not specs:
        raise ValueError("no metrics given")
    entities = {s.entity for s in specs}
    if len(entities) != 1:
        raise ValueError(f"all metrics must share one entity column, got {sorted(entities)}")
    entity = [*by, specs[0].entity]
    nested = [s for s in specs if s.agg_type == STRUCT_JSON]
    scalars = [s for s in specs if s.agg_type == COLUMNAR]
    host = next((s for s in nested if s.agg_func is not None), None)
    riders = [s for s in scalars if host is not None and s.agg_func in _REAGGREGATE]
    rest = [s for s in scalars if s not in riders]
    frames = []
    if rest:
        frames.append(scalar_metrics(df, rest, by))
    for s in nested:
        frames.append(nested_metric(df, s, by, riders if s is host else (),
                                    unique_paths=tuple(s.group_cols) == tuple(unique_paths)))
    names = [s.name for s in specs]
    if len(frames) == 1:
        return frames[0].select(*entity, *names)
    merged = coalesce_per_entity(union_by_name(frames), entity, names)
    return merged.select(*entity, *names)


def top1_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per group: greatest ``order`` columns first to last, nulls last.

    Written as a ``max`` over a struct, so it is a partially aggregated
    ``groupBy`` rather than a sort of every group; rows still tied keep the
    greatest remaining values.
    """
    rest = [c for c in df.columns if c not in set(group) | set(order)]
    packed = F.struct(*[F.col(c) for c in [*order, *rest]])
    return (df.groupBy(*group).agg(F.max(packed).alias("__top"))
            .select(*group, *[F.col("__top")[c].alias(c) for c in [*order, *rest]])
            .select(*df.columns))
