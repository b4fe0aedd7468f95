"""Finding and removing passages of benchmark items in training documents.

The items' words go into a generalised suffix automaton: one machine whose states are all word
sequences that occur in any item. A document's words are streamed through it, and after each word
the machine knows the longest sequence ending there that some item contains. A sequence of
``window`` words or more is a passage; an item shorter than that counts where it occurs whole.

Words follow the lower-casing of A-Z; punctuation and line ends do not matter. A document without
words, or with null text, has no passages. Items without words match nothing, and an empty
benchmark leaves every document as it is. Items with the same text are all reported.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from featurefold.llm.shared import utf8_values, word_text, words_of, written
from featurefold.sources.tables import read_table

WINDOW = 10
#: Item text in one automaton, in characters; a larger benchmark is searched in several passes.
AUTOMATON_CHARACTERS = 4_000_000


class PassageAutomaton:
    """The word sequences of a set of items, and which items hold each window."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        holders: list[set[str]] = [set()]
        whole: dict[int, list[tuple[int, str]]] = {}
        coded = [(name, [self.ids.setdefault(w, len(self.ids) + 1) for w in words])
                 for name, words in items if words]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        holders = [set() for _ in self.next]
        for name, words in coded:
            state = 0
            for word in words:
                state = self.next[state][word]
                holders[state].add(name)
            if len(words) < window:
                whole.setdefault(state, []).append((len(words), name))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            holders[self.link[state]] |= holders[state]
        # For each state: the items holding its last ``window`` words, and short items ending it.
        self.windows: list[frozenset[str]] = []
        self.short: list[list[tuple[int, str]]] = []
        for state in range(len(self.next)):
            at, ends = state, []
            while at > 0:
                ends += whole.get(at, [])
                at = self.link[at]
            self.short.append(ends)
            at = state
            while at > 0 and self.length[self.link[at]] >= window:
                at = self.link[at]
            self.windows.append(frozenset(holders[at]) if self.length[at] >= window else frozenset())
        self.least = min([window, *(len(words) for _, words in coded)])

    def _state(self, length: int, link: int, after: dict[int, int]) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for the words of ``state`` and ``word``, apart from longer sequences."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        self.link[new] = self._split(state, word) if state >= 0 else 0
        return new

    def passages(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word ranges that items cover, and the items with a window among them."""
        known = np.fromiter(map(self.ids.get, words, [0] * len(words)), np.int64, len(words))
        # A word that no item has ends every match, so only long enough runs of others matter.
        gaps = np.concatenate(([-1], np.flatnonzero(known == 0), [len(words)]))
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for i in np.flatnonzero(np.diff(gaps) > self.least):
            start, state, length = int(gaps[i]) + 1, 0, 0
            for at, word in enumerate(known[start:gaps[i + 1]].tolist(), start + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                state = self.next[state].get(word, 0)
                length = length + 1 if state else 0
                hit = length if length >= self.window else 0
                if hit:
                    found |= self.windows[state]
                for n, name in self.short[state]:
                    if n <= length:
                        found.add(name)
                        hit = max(hit, n)
                if hit:
                    begin = at - hit
                    while spans and spans[-1][1] >= begin:
                        begin = min(begin, spans.pop()[0])
                    spans.append((begin, at))
        return spans, found


def _items(benchmark: DataFrame) -> tuple[DataFrame, int]:
    """The items' names and texts, and how many automata they need."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"),
                             F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    return items, size // AUTOMATON_CHARACTERS + 1


def _automaton(items: DataFrame, part: int, parts: int, window: int) -> PassageAutomaton:
    rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).collect()
    return PassageAutomaton([(r.name, words_of(r.text.encode())) for r in rows], window)


def _search(machine: PassageAutomaton):
    """A function of a text column, and of what other automata found in it, if any did."""
    kind = "n_words long, spans array<struct<first:int,after:int>>, items array<string>"
    type_ = pa.struct([("n_words", pa.int64()),
                       ("spans", pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())]))),
                       ("items", pa.list_(pa.string()))])

    def found(texts: pa.Array, *earlier: pa.Array) -> pa.Array:
        rows = []
        before = earlier[0].to_pylist() if earlier else [None] * len(texts)
        for text, old in zip(utf8_values(texts), before):
            words = words_of(text)
            spans, items = machine.passages(words)
            if old:
                spans = _merged(spans + [(s["first"], s["after"]) for s in old["spans"]])
                items |= set(old["items"])
            rows.append({"n_words": len(words), "items": sorted(items),
                         "spans": [{"first": a, "after": b} for a, b in spans]})
        return pa.array(rows, type_)

    return arrow_udf(found, kind, ArrowUDFType.SCALAR)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, into: str = "passages") -> DataFrame:
    """The documents with one more column, a struct of n_words, spans (word ranges, end exclusive) and items.

    A column of that name is replaced. A large benchmark is searched in several passes over the documents,
    so that no process ever holds more than one automaton.
    """
    items, parts = _items(benchmark)
    for part in range(parts):
        if part:  # once written, the result no longer needs the automaton before
            docs = written(docs, "searched")
        docs = docs.withColumn(into, _search(_automaton(items, part, parts, window))("text", *[into] * (part > 0)))
    return docs


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, after in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(after, out[-1][1]))
        else:
            out.append((first, after))
    return out


def _cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of ``spans``."""
    at = [m.span() for m in re.finditer(rb"[^ ]+", word_text(text))]
    kept, start = [], 0
    for first, after in spans:
        kept.append(text[start:at[first][0]])
        start = at[after - 1][1]
    return b"\n".join([*kept, text[start:]])


def _clean_at_once(rows: DataFrame, machine: PassageAutomaton) -> DataFrame:
    """``row``, its text without passages, and the share of words lost."""
    def clean(texts: pa.Array) -> pa.Array:
        done, lost = [], []
        for text in utf8_values(texts):
            words = words_of(text)
            total = len(words)
            while spans := _merged(machine.passages(words)[0]):  # what is left may join into another passage
                text = _cut(text, spans)
                words = words_of(text)
            done.append(text.decode("utf-8", "replace"))
            lost.append((total - len(words)) / max(1, total))
        return pa.StructArray.from_arrays([pa.array(done, pa.string()), pa.array(lost, pa.float64())], ["text", "lost"])

    result = arrow_udf(clean, "text string, lost double", ArrowUDFType.SCALAR).asNondeterministic()
    return rows.select("row", result("text").alias("found")).select("row", "found.text", "found.lost")


def _clean_in_passes(rows: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """The same for a benchmark of several automata: cut what all of them found, and search those texts again."""
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([_cut(text, [(s["first"], s["after"]) for s in spans]).decode("utf-8", "replace")
                         for text, spans in zip(utf8_values(texts), found.to_pylist())], pa.string())

    shorter = arrow_udf(cut, "string", ArrowUDFType.SCALAR).asNondeterministic()
    rows, clean = rows.withColumn("total", F.lit(None).cast("long")), None
    while True:
        searched = written(find_passages(rows, benchmark, window), "searched").withColumn(
            "total", F.coalesce("total", "passages.n_words"))
        done = searched.where(F.size("passages.spans") == 0)
        clean = clean.unionByName(done) if clean else done
        hit = searched.where(F.size("passages.spans") > 0)
        if hit.isEmpty():
            lost = (F.col("total") - F.col("passages.n_words")) / F.greatest("total", F.lit(1))
            return clean.select("row", "text", lost.alias("lost"))
        rows = hit.select("row", shorter("text", "passages.spans").alias("text"), "total")


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                    max_coverage: float = 0.5) -> DataFrame:
    """The documents without benchmark passages.

    Passages are cut from the text. A document that lost more than ``max_coverage`` of its words is
    dropped. Documents without passages keep their text byte for byte. A column n_chars, if there
    is one, follows the new text.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    items, parts = _items(benchmark)
    cleaned = (_clean_at_once(rows, _automaton(items, 0, 1, window)) if parts == 1
               else _clean_in_passes(rows, benchmark, window))
    cleaned = cleaned.withColumn("text", F.when(F.col("lost") > 0, F.col("text")).otherwise(F.col("row.text")))
    new = {"text": F.col("text"),
           "n_chars": F.when(F.col("lost") > 0, F.length("text").cast(dict(docs.dtypes).get("n_chars", "long")))
           .otherwise(F.col("row")["n_chars"]) if "n_chars" in docs.columns else None}
    return cleaned.where(F.col("lost") <= max_coverage).select(
        *[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, those within benchmark passages, and the items they belong to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"), into="found")
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"),
                        lambda total, span: total + span["after"] - span["first"])
    return found.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"), F.col("found.spans").alias("spans"))
