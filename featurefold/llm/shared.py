"""Helpers the corpus operators share: words, column sets and tables in the shared folder."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.session import fresh_folder

# A word is a run of ASCII letters and digits and of any character beyond ASCII; A-Z count as a-z.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(_WORD_BYTES).split()


def word_text(text: bytes) -> bytes:
    """The text with its words lower-cased, its length kept and a space for each other byte."""
    return text.translate(_WORD_BYTES)


def utf8_values(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def whole_text(column: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def written(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage at a copy that outlives lost executors.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(spark: SparkSession, table: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a written table for broadcasting if it has at most ``max_rows`` narrow rows.

    A larger table is returned as it is, so that the join shuffles both sides.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def looked_up(rows: DataFrame, table: DataFrame, key: str, deal_by: str, max_rows: int = 1_000_000,
              deals: int = 32) -> DataFrame:
    """Left join of ``rows`` with a written table that has one narrow row for each key.

    A table of at most ``max_rows`` rows is broadcast. A larger one is repeated ``deals`` times and the
    rows of each key are dealt among them by ``deal_by``, so that a frequent key fills no single task.
    """
    if table.count() <= max_rows:
        return rows.join(F.broadcast(table), key, "left")
    repeated = table.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(deals - 1))))
    dealt = rows.withColumn("deal", F.pmod(F.xxhash64(deal_by), F.lit(deals)).cast("int"))
    return dealt.join(repeated, [key, "deal"], "left").drop("deal")
