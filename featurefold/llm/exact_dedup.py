"""Exact deduplication that no large group of copies can slow down.

Copies are combined in three steps, and each compares the full texts:

1. each map task reduces its own copies of a text to one entry,
2. entries of one digest are merged within salts, so that a text with copies in every task
   is spread over many reducers,
3. the salts' winners, at most one for each salt and text, are merged into one.

Of equal texts the row with the largest document id stays. Null counts as the empty text.
Among rows that share both id and text one stays, and a row without an id stays only if no copy
has one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featurefold.llm.shared import whole_text, written
from featurefold.sources.tables import read_table

SALTS = 64


def sha256_text(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def _by_text(docs: DataFrame, digest: Callable[[Column], Column], *values: Column) -> DataFrame:
    """Rows of digest, text, salt of the map task, and the given values."""
    text = whole_text()
    return docs.select(digest(text).alias("digest"), text.alias("text"),
                       (F.spark_partition_id() % SALTS).alias("salt"), *values)


def _text_groups(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """One row for each distinct text: digest, text, keep_id and group_size."""
    rows = _by_text(docs, digest, F.col("doc_id").alias("keep_id"), F.lit(1).alias("group_size"))
    merged = [F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")]
    return rows.groupBy("digest", "salt", "text").agg(*merged).groupBy("digest", "text").agg(*merged)


def label_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256_text) -> DataFrame:
    """Say for every document which copy of its text stays.

    Returns doc_id, digest, keep_id, group_size and kept, one row for each input row; other
    columns are ignored. Equal texts are found by comparing texts, so ``digest`` decides only how
    rows are spread, and a digest that two texts share changes nothing. An empty table gives an
    empty result.
    """
    groups = written(
        _text_groups(docs, digest).groupBy("digest").agg(
            F.count("*").alias("n_texts"), F.max("keep_id").alias("keep_id"),
            F.max("group_size").alias("group_size")),
        "text-groups")
    same_row = Window.partitionBy("doc_id", "digest").orderBy(F.lit(1))
    members = docs.select("doc_id", digest(whole_text()).alias("digest")).withColumn(
        "copy", F.row_number().over(same_row))
    labelled = members.join(groups.where("n_texts = 1").drop("n_texts"), "digest")
    shared = groups.where("n_texts > 1").select("digest")
    if not shared.isEmpty():
        same_row = Window.partitionBy("doc_id", "digest", "text").orderBy(F.lit(1))
        told_apart = (_by_text(docs, digest, F.col("doc_id")).drop("salt")
                      .join(shared, "digest", "left_semi")
                      .withColumn("copy", F.row_number().over(same_row))
                      .join(_text_groups(docs, digest), ["digest", "text"]).drop("text"))
        labelled = labelled.unionByName(told_apart)
    return labelled.select(
        "doc_id", "digest", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row for each distinct text, all columns unchanged.

    The row that stays travels through the three steps, so the texts are not joined again.
    """
    others = [c for c in docs.columns if c != "text"]
    row = F.struct(F.col("text").isNull().alias("no_text"), F.struct(*others).alias("others"))
    order = F.struct(F.col("doc_id").isNotNull(), F.col("doc_id"))
    rows = _by_text(docs, sha256_text, row.alias("row"), order.alias("order"))
    merged = [F.max_by("row", "order").alias("row"), F.max("order").alias("order")]
    kept = rows.groupBy("digest", "salt", "text").agg(*merged).groupBy("digest", "text").agg(*merged)
    text = F.when(~F.col("row.no_text"), F.col("text")).alias("text")
    return kept.select(*[text if c == "text" else F.col("row.others")[c].alias(c)
                         for c in docs.columns])


def copies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text, the size of its group and the text's SHA-256."""
    return label_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
