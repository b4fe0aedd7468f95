"""Derived columns: composite keys, day buckets, run partitions, documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurefold.functions import keys as K
from featurefold.functions.runtime import RunTime, partition_columns_from_epoch


def composite_keys(df: DataFrame) -> DataFrame:
    """Replace ``activity`` by ``activity__traffic_type`` and add ``adunit``.

    ``adunit`` is ``ad_placement__ad_format_type``; null parts are skipped.
    """
    return df.withColumns({
        "adunit": K.composite_key("ad_placement", "ad_format_type"),
        "activity": K.composite_key("activity", "traffic_type"),
    })


def day_bucket(df: DataFrame, time_col: str = "request_unixtime",
               out: str = "trunc_day_request_unixtime") -> DataFrame:
    """Add the UTC day start of ``time_col`` as epoch seconds."""
    return df.withColumn(out, K.day_bucket(time_col))


def run_partition_columns(df: DataFrame, run: RunTime | Column | str) -> DataFrame:
    """Add the constant ``year/month/day/hour/minute`` partition columns of a run.

    ``run`` is a parsed run time (literals, folded by the optimizer) or a column
    of run epochs when several runs are computed together.
    """
    if isinstance(run, RunTime):
        v = run.partition_values
        return df.withColumns({k: F.lit(val) for k, val in v.items()}).withColumn(
            "year", F.col("year").cast("int"))
    return df.withColumns(partition_columns_from_epoch(run))


def feature_document(df: DataFrame, metric_cols: list[str], updated_at_ms: int | Column,
                     out: str = "amp_imp_data", keep: tuple[str, ...] = ("ifa", "ttl"),
                     extra_envelope: Mapping[str, Column] | None = None) -> DataFrame:
    """Pack metric columns and ``updated_at`` into one JSON text column.

    Map and struct columns become nested objects, scalars numbers; a null
    metric is left out of the document. The maps are serialised once, here,
    so keys holding quotes, backslashes or braces stay valid JSON.
    """
    updated = updated_at_ms if isinstance(updated_at_ms, Column) else F.lit(updated_at_ms)
    fields = [F.col(c) for c in metric_cols]
    if extra_envelope:
        fields += [v.alias(k) for k, v in extra_envelope.items()]
    fields.append(updated.cast("long").alias("updated_at"))
    return df.select(*keep, F.to_json(F.struct(*fields)).alias(out))


def inline_json(json_text: Column) -> Column:
    """Turn JSON held as text into a nested value of the enclosing document.

    Parses to VARIANT, so any shape is kept; invalid text becomes null.
    """
    return F.try_parse_json(json_text)
