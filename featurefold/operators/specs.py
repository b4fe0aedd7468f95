"""Metric specifications: what to compute per entity, checked before any job runs.

A specification names one output column. ``columnar`` metrics are one
aggregate per entity; ``struct_json`` metrics are nested objects whose levels
are the group columns after the entity. The same rules are available as a
driver-side check (used when a plan is built) and as a column expression
(used to report on a whole table of specifications).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRUCT_JSON = "struct_json"
COLUMNAR = "columnar"
AGG_TYPES = (STRUCT_JSON, COLUMNAR)
AGG_FUNCS = ("sum", "max", "min", "max_by", "min_by", "count_distinct")
ORDERED_FUNCS = ("max_by", "min_by")
AggFunc = str | Callable[..., Column]


@dataclass(frozen=True)
class MetricSpec:
    """One metric.

    ``agg_func`` is one of AGG_FUNCS, or any function that takes the metric columns and returns an
    aggregate, such as ``F.avg``. None means a pass-through nested value.
    """

    name: str
    agg_type: str
    group_cols: tuple[str, ...]
    metric_cols: tuple[str, ...]
    agg_func: AggFunc | None

    def __post_init__(self) -> None:
        reason = rejection_reason(self.agg_type, self.group_cols, self.metric_cols,
                                  self.agg_func, allow_passthrough=True)
        if reason is not None:
            raise ValueError(f"metric {self.name!r} rejected: {reason}")

    @property
    def entity(self) -> str:
        return self.group_cols[0]

    @property
    def levels(self) -> tuple[str, ...]:
        return self.group_cols[1:]


def rejection_reason(agg_type: str | None, group_cols: Sequence[str] | None,
                     metric_cols: Sequence[str] | None, agg_func: AggFunc | None,
                     allow_passthrough: bool = False) -> str | None:
    """The first failing check of a specification, or None when accepted."""
    if agg_type not in AGG_TYPES:
        return "unknown_agg_type"
    if not group_cols:
        return "no_group_cols"
    if agg_type == STRUCT_JSON and len(group_cols) < 2:
        return "no_nesting_level"
    if not metric_cols:
        return "no_metric_cols"
    passthrough = allow_passthrough and agg_func is None and agg_type == STRUCT_JSON
    if not passthrough and not callable(agg_func) and agg_func not in AGG_FUNCS:
        return "unknown_agg_func"
    if agg_func in ORDERED_FUNCS and len(metric_cols) != 2:
        return "bad_arity"
    if agg_type == COLUMNAR and len(group_cols) != 1:
        return "not_per_entity"
    return None


def rejection_reason_column(agg_type: str = "agg_type", group_cols: str = "group_cols",
                            metric_cols: str = "metric_cols",
                            agg_func: str = "agg_func") -> Column:
    """:func:`rejection_reason` as a column expression over a specification table."""
    t, g, m, f = F.col(agg_type), F.col(group_cols), F.col(metric_cols), F.col(agg_func)
    n_group = F.coalesce(F.size(g), F.lit(0))
    n_metric = F.coalesce(F.size(m), F.lit(0))
    return (
        F.when(t.isNull() | ~t.isin(*AGG_TYPES), "unknown_agg_type")
        .when(g.isNull() | (n_group == 0), "no_group_cols")
        .when((t == STRUCT_JSON) & (n_group < 2), "no_nesting_level")
        .when(m.isNull() | (n_metric == 0), "no_metric_cols")
        .when(f.isNull() | ~f.isin(*AGG_FUNCS), "unknown_agg_func")
        .when(f.isin(*ORDERED_FUNCS) & (n_metric != 2), "bad_arity")
        .when((t == COLUMNAR) & (n_group != 1), "not_per_entity")
    )


def validate_specs(specs_df: DataFrame) -> DataFrame:
    """One row per specification: ``metric_name, accepted, reason``."""
    reason = rejection_reason_column()
    return specs_df.select(
        "metric_name", reason.isNull().alias("accepted"), reason.alias("reason"))


def load_specs(specs_df: DataFrame, enabled_only: bool = True,
               agg_type: str | None = None) -> list[MetricSpec]:
    """Accepted specifications of a configuration table, in table order.

    Specifications are configuration (tens of rows), so they are read on the
    driver to build the plan; rejected rows are skipped.
    """
    df = specs_df
    if enabled_only:
        df = df.where(F.col("enabled"))
    if agg_type is not None:
        df = df.where(F.col("agg_type") == agg_type)
    out = []
    for r in df.collect():
        g = tuple(r["group_cols"] or ())
        m = tuple(r["metric_cols"] or ())
        if rejection_reason(r["agg_type"], g, m, r["agg_func"]) is None:
            out.append(MetricSpec(r["metric_name"], r["agg_type"], g, m, r["agg_func"]))
    return out


def specs_by_name(specs: Iterable[MetricSpec], *names: str) -> list[MetricSpec]:
    wanted = {s.name: s for s in specs}
    return [wanted[n] for n in names]
