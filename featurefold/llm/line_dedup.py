"""Removal of lines that repeat, exactly or nearly, anywhere earlier in the corpus.

This is an exact set-similarity join in DataFrame operations only. A line is the set of its five-word
shingles (one shingle if it has fewer words). Two lines match at a Jaccard similarity of 0.8 or more.

The shingles of each line are ordered from rare to common. If two lines match, they share a shingle
in a short prefix of that order, so only prefixes are joined. Matches are then narrowed by length
(sets of too different size cannot match) and position (too little may follow the shared shingle),
and the Jaccard similarity of the rest is computed.

Words are compared without regard to case, in every script. Order is document id, then line number.
Lines without words are never removed. Null texts have no lines. Rows that share document id and text
have the same lines and keep or lose the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurefold.llm.shared import small_side, whole_text, written
from featurefold.sources.tables import read_table

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Counters for shingle frequencies. They only order shingles, so sharing a counter is harmless.
COUNTERS = 1 << 16
#: Every ASCII character but letters and digits, for use in a pattern. Java looks single characters up in a
#: table, but compares with ranges one by one.
SEPARATORS = "".join(f"\\x{c:02x}" for c in range(128) if not chr(c).isalnum())


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each line: doc_id, line and its value."""
    return docs.select("doc_id", F.posexplode(F.split(whole_text(), "\n")).alias("line", "value"))


def _with_words(lines: DataFrame) -> DataFrame:
    """The lines that have words, with these in lower case."""
    # The filter reads only up to the first word. One on the words themselves would split each line twice.
    return lines.where(F.col("value").rlike(f"[^{SEPARATORS}]")).select(
        "doc_id", "line", F.array_remove(F.split(F.lower("value"), f"[{SEPARATORS}]+"), "").alias("words"))


def _starts() -> Column:
    """The numbers of the words that start a shingle."""
    return F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - SHINGLE_WORDS))


def _shingle(start: Column) -> Column:
    """The hash of the shingle that starts at a word."""
    # Beyond the end of a short line get() is null, which the hash leaves out.
    return F.xxhash64(*[F.get("words", start + k) for k in range(SHINGLE_WORDS)])


def _with_shingles(lines: DataFrame) -> DataFrame:
    """The lines with words, with a key of their words and the distinct hashes of their shingles."""
    return _with_words(lines).select("doc_id", "line", F.xxhash64("words").alias("key"),
                                     F.array_distinct(F.transform(_starts(), _shingle)).alias("shingles"))


def _counter(shingle: Column) -> Column:
    """The number of the counter that counts a shingle."""
    return shingle.bitwiseAND(F.lit(COUNTERS - 1)).cast("int")


def _frequencies(lines: DataFrame) -> Column:
    """How common each counter's shingles are, as one constant array: a count up to 65,535 in the upper 17 bits."""
    # Exploded starts keep the hashing in generated code, which a transform over an array leaves.
    shingles = _with_words(lines).select("words", F.explode(_starts()).alias("start"))
    counters = shingles.select(_counter(_shingle(F.col("start"))).alias("counter"))
    counts = dict(counters.groupBy("counter").count().collect())
    levels = ",".join(str(min(counts.get(i, 0), 65535) << 47) for i in range(COUNTERS))
    return F.split(F.lit(levels), ",").cast("array<long>")


def _with_prefixes(lines: DataFrame, frequencies: Column) -> DataFrame:
    """Each line's number of shingles and the rarest ones, enough that matching lines share one.

    A shingle stands as one number: how common it is in the upper bits, its hash in the lower ones.
    """
    ranked = F.sort_array(F.transform("shingles", lambda s: F.get(frequencies, _counter(s)).bitwiseOR(
        s.bitwiseAND(F.lit((1 << 47) - 1)))))
    size = F.size("shingles")
    length = size - F.ceil(size * SIMILARITY - 1e-9).cast("int") + 1
    return lines.select("doc_id", "line", "key", size.alias("size"),
                        F.slice(ranked, F.lit(1), length).alias("prefix"))


def _matches(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The keys of later lines whose pair has the wanted similarity."""
    later = sets.select(F.col("key").alias("later"), F.col("shingles").alias("own"))
    earlier = sets.select(F.col("key").alias("earlier"), F.col("shingles").alias("other"))
    shared = F.size(F.array_intersect("own", "other"))
    return (pairs.join(later, "later").join(earlier, "earlier")
            .where(shared >= SIMILARITY * (F.size("own") + F.size("other") - shared) - 1e-9)
            .select(F.col("later").alias("key")).distinct())


def _near_copies(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The keys of lines that nearly repeat an earlier line with other words.

    ``lines`` are those of ``docs`` with their prefixes. Whole sets of shingles are made only for
    lines that share a prefix shingle with another one.
    """
    spark = docs.sparkSession
    once = lines.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("at"),
                                    F.first("size").alias("size"), F.first("prefix").alias("prefix"))
    prefixes = once.select("key", "at", "size", F.posexplode("prefix").alias("rank", "shingle"))
    common = written(prefixes.groupBy("shingle").count().where("count > 1").select("shingle"), "shared-shingles")
    postings = written(prefixes.join(small_side(spark, common, 1_000_000), "shingle"), "postings")
    wanted = written(postings.select("key", F.col("at.doc_id").alias("id"), F.col("at.line").alias("number")).distinct(),
                     "lines-to-compare")
    here = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("line") == F.col("number"))
    found_again = _lines(docs).join(small_side(spark, wanted.select("id", "number").distinct(), 1_000_000), here)
    sets = written(_with_shingles(found_again).select("key", "shingles").dropDuplicates(["key"]), "line-sets")

    def pairs(later: DataFrame, earlier: DataFrame) -> DataFrame:
        left, right = later.alias("l"), earlier.alias("e")
        rest = F.least(F.expr("l.size - l.rank"), F.expr("e.size - e.rank"))
        sizes = F.expr("l.size + e.size")
        return (left.join(right, F.expr("l.shingle = e.shingle AND e.at < l.at AND l.key <> e.key"))
                .where(F.least("l.size", "e.size") >= SIMILARITY * F.greatest("l.size", "e.size") - 1e-9)
                .where(rest >= SIMILARITY / (1 + SIMILARITY) * sizes - 1e-9)
                .select(F.col("l.key").alias("later"), F.col("e.key").alias("earlier")).distinct())

    # Most near copies match the first line with their shingle. Only the others meet every earlier
    # line, so a large group of near copies does not produce all its pairs.
    first = postings.groupBy("shingle").agg(F.min(F.struct("at", "key", "size", "rank")).alias("f")).select(
        "shingle", "f.*")
    found = written(_matches(pairs(postings, first), sets), "matches-of-first")
    others = postings.join(found, "key", "left_anti")
    return found.union(_matches(pairs(others, postings), sets))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """For each doc_id with words: n_lines and removed, the sorted numbers of lines that repeat."""
    frequencies = _frequencies(_lines(docs))
    lines = written(_with_prefixes(_with_shingles(_lines(docs)), frequencies), "line-prefixes")
    first = lines.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    near = _near_copies(docs, lines).select("key", F.lit(True).alias("near"))
    judged = lines.select("doc_id", "line", "key").join(first.join(near, "key", "left"), "key")
    repeats = F.coalesce("near", F.lit(False)) | ~F.struct("doc_id", "line").eqNullSafe(F.col("first"))
    return judged.groupBy("doc_id").agg(
        F.countDistinct("line").alias("n_lines"),
        F.array_sort(F.collect_set(F.when(repeats, F.col("line")))).alias("removed"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without their repeated lines; all other columns stay as they are."""
    removed = repeated_lines(docs).select(F.col("doc_id").alias("id"), F.col("removed").alias("gone"))
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.size("gone") > 0, kept).otherwise(F.col("row.text"))
    rows = docs.select(F.struct(*docs.columns).alias("row")).join(
        removed, F.col("row.doc_id").eqNullSafe(F.col("id")), "left")
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of lines and the numbers of those that repeat earlier ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = repeated_lines(docs).select(F.col("doc_id").alias("id"), "n_lines", "removed")
    return docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"))
