"""Binary token shards in training order.

Documents become sequences of a fixed number of token ids. A keyed permutation gives every sequence
a slot in the training order: a Feistel network permutes the next power of four, and numbers beyond
the last sequence are permuted again until they fall inside. So the order is a full shuffle that
needs no sort key, and any slot can be found again from the key alone.

Each shard file holds the same number of slots in order, and each slot takes the same number of
bytes: the ids as little-endian unsigned 16- or 32-bit integers, then one line feed. A reader can
start at any slot by seeking to it, and go on sequentially over the files in name order.

A document's ids are followed by an end-of-text id; documents follow each other within a task's
input, and its last sequence is filled up with end-of-text ids. Null and empty texts add nothing. An
empty table gives an empty index and no shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf
from pyspark.sql.window import Window

from featurefold.llm import bpe
from featurefold.llm.shared import small_side, utf8_values, written
from featurefold.session import fresh_folder
from featurefold.sources.tables import read_table

SEQUENCE_IDS, SHARD_SLOTS, END_OF_TEXT = 1024, 4096, 50256
_ROUNDS = 6
#: How the intermediate table of sequences is written: large pages let zstd find repeated passages.
_SMALL_FILES = {"compression": "zstd", "parquet.compression.codec.zstd.level": 5, "parquet.page.size": 8 << 20}


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slots of ``numbers`` under a keyed permutation of 0 to ``total`` - 1."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slots, outside = numbers.astype(np.uint64), np.ones(len(numbers), bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & mask
        for i in range(_ROUNDS):
            mixed = (right + np.uint64((key * 0x9E3779B9 + i * 0x7F4A7C15) % 2**63)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
                                         >> np.uint64(33)) & mask
        slots[outside] = left << half | right
        outside = slots >= total
    return slots.astype(np.int64)


def training_slot(number: Column, total: int, key: int) -> Column:
    def slots(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(zero_copy_only=False), total, key))

    return arrow_udf(slots, "long", ArrowUDFType.SCALAR)(number)


def packed(ids: Column) -> Column:
    """The bytes of each sequence compressed, as they travel to their shards."""
    def pack(rows: pa.Array) -> pa.Array:
        squeeze = zstandard.ZstdCompressor().compress
        return pa.array([squeeze(r) for r in rows.to_pylist()], pa.binary())

    return arrow_udf(pack, "binary", ArrowUDFType.SCALAR)(ids)


def unpacked(ids: Column) -> Column:
    """The bytes that ``packed`` compressed."""
    def unpack(rows: pa.Array) -> pa.Array:
        restore = zstandard.ZstdDecompressor().decompress
        return pa.array([restore(r) for r in rows.to_pylist()], pa.binary())

    return arrow_udf(unpack, "binary", ArrowUDFType.SCALAR)(ids)


def _id_type(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def sequences(docs: DataFrame, length: int = SEQUENCE_IDS, vocabulary: str | None = None) -> DataFrame:
    """Sequences of ``length`` ids with the task (part) and place they have there.

    doc_id is the document in which the sequence starts.
    """
    path = vocabulary or bpe.default_vocabulary()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe.coder(path)
        kind = _id_type(len(coder.tokens))
        rest, owners, place, part = np.zeros(0, kind), [], 0, None

        def cut(ids: np.ndarray, starts: list[tuple[int, int | None]]) -> pa.RecordBatch:
            n = len(ids) // length
            at = np.searchsorted([s for s, _ in starts], np.arange(n) * length, side="right") - 1
            rows = [ids[i * length:(i + 1) * length].tobytes() for i in range(n)]
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * n, pa.int32()), pa.array(np.arange(place, place + n)),
                 pa.array([starts[i][1] for i in at], pa.int64()), pa.array(rows, pa.binary())],
                ["part", "place", "doc_id", "ids"])

        for batch in batches:
            part = batch["part"][0].as_py() if len(batch) else part
            for start in range(0, len(batch), 500):
                some = batch.slice(start, 500)
                ids, bounds = coder.encode(utf8_values(some["text"]))
                filled = np.flatnonzero(np.diff(bounds))
                begins = len(rest) + bounds[filled] + np.arange(len(filled))
                owners += zip(begins.tolist(), some["doc_id"].take(pa.array(filled)).to_pylist())
                ids = np.concatenate([rest, np.insert(ids.astype(kind), bounds[filled + 1], END_OF_TEXT)])
                full = len(ids) // length * length
                if full:
                    yield cut(ids[:full], owners)
                    place += full // length
                    last = [o for o in owners if o[0] <= full][-1:]
                    owners = [(max(0, s - full), d) for s, d in last] + [(s - full, d) for s, d in owners if s > full]
                rest = ids[full:]
        if len(rest):
            yield cut(np.append(rest, np.full(length - len(rest), END_OF_TEXT, kind)), owners)

    rows = docs.select("doc_id", "text", F.spark_partition_id().alias("part"))
    return rows.mapInArrow(pack, "part int, place long, doc_id long, ids binary")


def write_shards(docs: DataFrame, folder: str, key: int = 1, length: int = SEQUENCE_IDS,
                 shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """Write the shards to ``folder``, which must be new, and return their index.

    The index has slot, shard (the number in the file's name), byte_offset within the file, doc_id
    and ids_sha256. Spark commits each shard file as a whole, so a lost task leaves no part of one.
    """
    made = written(sequences(docs, length), "sequences", **_SMALL_FILES)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = made.groupBy("part").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    parts = written(counts.select("part", "count", "before"), "sequence-counts")
    total = parts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    numbered = made.join(small_side(made.sparkSession, parts), "part")
    slotted = numbered.withColumn("slot", training_slot(F.col("before") + F.col("place"), total, key))
    shard = F.floor(F.col("slot") / shard_slots).cast("int")
    if total:
        (slotted.select("slot", packed(F.col("ids")).alias("ids")).repartitionById(-(-total // shard_slots), shard)
         .sortWithinPartitions("slot").select(unpacked(F.col("ids")).cast("string"))
         .write.option("lineSep", "\n").text(folder))
    return slotted.select(
        "slot", shard.alias("shard"),
        (F.pmod("slot", F.lit(shard_slots)) * (F.length("ids") + 1)).alias("byte_offset"),
        "doc_id", F.sha2("ids", 256).alias("ids_sha256"))


def training_shards_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shards of all documents to the shared folder and return the place of every sequence."""
    return write_shards(read_table(spark, data_dir, "documents"), fresh_folder(spark, "token-shards"))
