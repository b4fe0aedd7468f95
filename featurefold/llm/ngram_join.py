"""Near-duplicate join by the Jaccard similarity of word n-grams.

A document is the set of its five-word shingles (one shingle if it has fewer words); documents with
equal sets form one class. Classes meet if their MinHash values agree on a whole band. Each such pair
then passes three steps inside one task:

1. MinHash values are compared a few at a time. As soon as the probability that the similarity
   reaches the threshold, given the matches so far, falls below a tolerance, the pair is dropped.
2. The similarity of the remaining pairs is computed exactly from their shingles.
3. Links are counted for each class, and only the links that hold a group together are returned.

So a group of thousands of near copies is never written out as pairs. Bands with many members are
split into blocks, and each pair of blocks is a task of its own. A pair that shares several bands is
looked at in the first only. At a similarity of 0.8 a pair is missed with probability 7e-5: nearly
always because it shares no band, as all comparisons of step 1 together drop fewer than one in a million.

Documents without words, null texts among them, have no links and are groups of their own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from featurefold.llm.components import connected_components
from featurefold.llm.shared import small_side, utf8_values, whole_text, words_of, written
from featurefold.sources.tables import read_table

SHINGLE_WORDS, SIMILARITY = 5, 0.8
BANDS, BAND_VALUES, STEP = 24, 5, 20
TOLERANCE = 1e-7
#: Members of a band that are compared with each other in one task.
BLOCK = 512

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(1, 2**63, BANDS * BAND_VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, BANDS * BAND_VALUES, np.uint64)
_MIX = _RANDOM.integers(1, 2**62, BAND_VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes) -> np.ndarray:
    """The sorted hashes of the text's distinct shingles."""
    words = words_of(text)
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + each[i:i + n]
    return np.unique(total ^ (total >> np.uint64(32)))


def min_hashes(own: np.ndarray) -> np.ndarray:
    """BANDS * BAND_VALUES MinHash values of a set of shingles."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(own), 4096):
        least = np.minimum(least, (own[i:i + 4096, None] * _FACTORS + _SHIFTS).min(0))
    return (least >> np.uint64(32)).astype(np.uint32)


def band_keys(values: np.ndarray) -> np.ndarray:
    """A hash of each band's values that differs between bands, for each row of MinHash values."""
    mixed = (values.reshape(len(values), BANDS, BAND_VALUES).astype(np.uint64) * _MIX).sum(2, dtype=np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def least_matches(tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values, the fewest matches that keep a pair.

    With every similarity equally likely beforehand, the probability of reaching the threshold
    after m matches among n is that of at most m successes in n + 1 trials.
    """
    def reaches(m: int, n: int) -> float:
        return sum(math.comb(n + 1, k) * SIMILARITY**k * (1 - SIMILARITY)**(n + 1 - k) for k in range(m + 1))

    return {n: next(m for m in range(n + 1) if reaches(m, n) >= tolerance)
            for n in range(STEP, BANDS * BAND_VALUES + 1, STEP)}


def _compared(cell: list[dict], needed: dict[int, int]) -> list[tuple[bytes, int, bytes]]:
    """The links of one cell: node, its number of links, and the least node of its group here."""
    values = np.frombuffer(b"".join(r["hashes"] for r in cell), np.uint32).reshape(len(cell), -1)
    keys, band, sides = band_keys(values), cell[0]["band"], np.array([r["block"] for r in cell])
    one_block = sides.min() == sides.max() and cell[0]["first"] == cell[0]["second"]
    kept: list[tuple[int, np.ndarray]] = []
    for i in range(len(cell) - 1):
        j = np.arange(i + 1, len(cell))
        j = j if one_block else j[sides[j] != sides[i]]
        j = j[(keys[i] == keys[j]).argmax(1) == band]
        matches = np.zeros(len(j), np.int64)
        for n, least in needed.items():
            matches += (values[i, n - STEP:n] == values[j, n - STEP:n]).sum(1)
            j, matches = j[matches >= least], matches[matches >= least]
            if not len(j):
                break
        if len(j):
            kept.append((i, j))
    if not kept:
        return []
    used = sorted({i for i, _ in kept}.union(*(j.tolist() for _, j in kept)))
    sets = {i: shingles(cell[i]["text"].encode()) for i in used}
    _, codes = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True)
    coded = dict(zip(used, np.split(codes, np.cumsum([len(sets[i]) for i in used])[:-1])))
    links, group = np.zeros(len(cell), np.int64), np.arange(len(cell))
    mark = np.zeros(codes.max() + 1, np.int64)
    for i, j in kept:
        mark[coded[i]] = 1
        sizes = np.array([len(coded[k]) for k in j])
        shared = np.add.reduceat(mark[np.concatenate([coded[k] for k in j])],
                                 np.concatenate(([0], np.cumsum(sizes)[:-1])))
        mark[coded[i]] = 0
        j = j[shared >= SIMILARITY * (len(coded[i]) + sizes - shared) - 1e-9]
        if len(j):
            links[i] += len(j)
            links[j] += 1
            joined = np.unique(np.append(group[j], group[i]))
            group[np.isin(group, joined)] = joined[0]
    return [(cell[i]["node"], int(links[i]), cell[group[i]]["node"]) for i in np.flatnonzero(links)]


def _compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each cell of a partition that is sorted by cell; one cell is in memory at a time."""
    needed = least_matches()
    out: list[tuple[bytes, int, bytes]] = []

    def rows() -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                yield from batch.slice(start, 256).to_pylist()

    def packed() -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.int64(), pa.binary()))]
        return pa.RecordBatch.from_arrays(columns, ["node", "links", "root"])

    cell: list[dict] = []
    for row in rows():
        if cell and any(row[c] != cell[0][c] for c in ("key", "first", "second")):
            out += _compared(cell, needed)
            cell = []
            if len(out) > 10_000:
                yield packed()
                out = []
        cell.append(row)
    if cell:
        out += _compared(cell, needed)
    if out:
        yield packed()


def _sketched(docs: DataFrame) -> DataFrame:
    """doc_id, text, text_key and the class of each document with words: node, hashes and bands."""
    type_ = pa.struct([("node", pa.binary()), ("hashes", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for text in utf8_values(texts):
            own = shingles(text)
            values = min_hashes(own)
            rows.append({"node": hashlib.md5(own.tobytes()).digest(), "hashes": values.tobytes(),
                         "bands": band_keys(values[None])[0]} if len(own) else None)
        return pa.array(rows, type_)

    made = arrow_udf(sketch, "node binary, hashes binary, bands array<bigint>", ArrowUDFType.SCALAR)
    text = whole_text()
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"),
                       made.asNondeterministic()(text).alias("sketch")).select(
        "doc_id", "text", "text_key", "sketch.*")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of every document.

    Returns doc_id, text_key (a hash of the text), class_id (the least doc_id of the group), n_links
    (how many classes of other shingle sets it is similar to), n_copies (documents with its own
    set) and first, which is true for the one document of the group that comes first.
    """
    spark = docs.sparkSession
    sketched = _sketched(docs)
    members = written(sketched.drop("text"), "sketches")
    classes = members.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("n_copies"), F.min("bands").alias("bands"))
    bands = classes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = written(bands.groupBy("band", "key").count().where("count > 1"), "shared-bands")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    places = written(bands.join(small_side(spark, shared, 1_000_000), ["band", "key"]).select(
        "node", "band", "key", blocks.alias("blocks"),
        F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block")), "band-members")
    wanted = written(places.select("node").distinct(), "classes-to-compare")
    texts = written(sketched.select("node", "hashes", "text")
                    .join(small_side(spark, wanted, 1_000_000), "node").dropDuplicates(["node"]), "class-texts")
    cells = (places.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "band", "key", "block", F.least("block", "other").alias("first"),
                     F.greatest("block", "other").alias("second"))
             .join(texts, "node").repartition("key", "first", "second")
             .sortWithinPartitions("key", "first", "second"))
    found = written(cells.mapInArrow(_compare_cells, "node binary, links long, root binary"), "cell-links")
    links = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = classes.select("node", "n_copies").join(links, "node", "left").join(roots, "node", "left")
    grouped = (members.select("doc_id", "text_key", "node").join(known, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    order = F.struct("doc_id", "text_key")
    firsts = grouped.where("root IS NOT NULL").groupBy("root").agg(F.min(order).alias("least"))
    least = F.coalesce("least", order)
    return grouped.join(firsts, "root", "left").select(
        "doc_id", "text_key", least["doc_id"].alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"), least.eqNullSafe(order).alias("first"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each near-duplicate group, all columns unchanged.

    The document with the least id stays. Rows that share id and text count as one document.
    """
    later = written(near_duplicates(docs).where("NOT first").select(
        F.col("doc_id").alias("id"), "text_key").distinct(), "later-copies")
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64(F.coalesce("row.text", F.lit(""))) == F.col("text_key"))
    return docs.select(F.struct(*docs.columns).alias("row")).join(
        small_side(docs.sparkSession, later, 1_000_000), same, "left_anti").select("row.*")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate group, its number of links and its copies."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "class_id", "n_links", "n_copies", F.col("first").alias("kept"))
