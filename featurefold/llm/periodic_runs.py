"""Runs of periodically repeated words, such as looping boilerplate or stuck generators.

A run is a stretch of words that repeats with a smallest period q at least four times over (and has
at least six words), and that no neighbouring word extends. They are found in two steps:

1. In a run, every three words stand again q words later. Stretches where that holds for no q are
   passed over, so ordinary prose costs little. No run can lie there.
2. For the rest, a suffix automaton is built. Its states are the distinct word sequences, and the path
   from a prefix to the root holds the prefix's suffixes. Each word in turn gives that path its own
   colour, as the access operation of a link-cut tree does, and so meets the path in segments by
   where their sequences ended last. If that end lies d words back and the segment's longest sequence
   has at least d words, the two together are a square of period d; what it spans with the first
   occurrence is the run as far as it has come.

The colours lie on heavy paths as stacks, so a word meets few segments, whatever the text repeats.

Words are separated by ASCII white space. Null and empty texts have no words and no runs. Equal
texts have equal results. The memory for one text grows with its number of words.
"""

from __future__ import annotations

from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from featurefold.llm.shared import utf8_values

#: A run has at least this many words and repeats its period at least this often.
LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Neighbouring words that must recur together within a run.
GRAM = 3
#: Texts that are searched for repetitive stretches together.
TEXTS_AT_ONCE = 256

Run = tuple[int, int, int]


def repetitive_stretches(words: np.ndarray, starts: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint stretches [begin, end) of the word numbers that hold every run whole.

    ``words`` are those of several texts in a row, which begin at ``starts``. No stretch spans two texts.
    """
    n = len(words)
    if n < LEAST_WORDS:
        return []
    owner = np.zeros(n, np.uint64)
    np.add.at(owner, starts[starts < n], np.uint64(1))
    owner = np.cumsum(owner, dtype=np.uint64)
    grams = owner[GRAM - 1:] << np.uint64(40)
    for i in range(GRAM):
        grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(grams)].astype(np.uint64)
    order = np.argsort(grams, kind="stable")
    ordered = grams[order]
    same = ordered[1:] == ordered[:-1]
    back = np.full(len(grams), n)  # how far back the same three words stood
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    back[owner[GRAM - 1:] != owner[:len(grams)]] = n
    longest = int(np.diff(np.append(starts, n)).max())
    found = []
    widest = 1
    while widest < 2 * longest / LEAST_REPEATS:
        # Periods above widest / 2 and up to widest. All but the first q words of a run recur.
        least_period = widest // 2 + 1
        needed = max(LEAST_WORDS - 1, (LEAST_REPEATS - 1) * least_period) - GRAM + 1
        breaks = np.concatenate(([-1], np.flatnonzero(back > widest), [len(back)]))
        for i in np.flatnonzero(np.diff(breaks) > needed):
            text = starts[np.searchsorted(starts, breaks[i] + 1, "right") - 1]
            found.append((max(int(breaks[i]) + 1 - widest, int(text)), int(breaks[i + 1]) - 1 + GRAM))
        widest *= 2
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(found):
        if merged and begin < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((begin, end))
    return merged


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Each state's longest length and suffix link, and the state of each prefix."""
    longest, link, moves, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        new = len(longest)
        longest.append(longest[last] + 1)
        moves.append({})
        link.append(0)
        at = last
        while at >= 0 and word not in moves[at]:
            moves[at][word] = new
            at = link[at]
        if at >= 0:
            target = moves[at][word]
            if longest[target] != longest[at] + 1:
                split = len(longest)
                longest.append(longest[at] + 1)
                moves.append(moves[target].copy())
                link.append(link[target])
                link[target] = split
                while at >= 0 and moves[at].get(word) == target:
                    moves[at][word] = split
                    at = link[at]
                target = split
            link[new] = target
        prefixes.append(new)
        last = new
    return longest, link, prefixes


def _heavy_paths(longest: list[int], link: list[int]) -> list[int]:
    """The topmost state of each state's heavy path in the tree of suffix links."""
    order = np.argsort(longest, kind="stable").tolist()
    size, heavy = [1] * len(link), [-1] * len(link)
    for state in reversed(order[1:]):
        size[link[state]] += size[state]
    for state in order[1:]:
        parent = link[state]
        if heavy[parent] < 0 or size[state] > size[heavy[parent]]:
            heavy[parent] = state
    top = [0] * len(link)
    for state in order[1:]:
        top[state] = top[link[state]] if heavy[link[state]] == state else state
    return top


def runs_within(words: list[int]) -> list[Run]:
    """The runs (start, length, period) of one stretch of word numbers."""
    longest, link, prefixes = suffix_automaton(words)
    top = _heavy_paths(longest, link)
    # For each heavy path, segments (longest sequence, last end) with the one nearest to the root last.
    colours: list[list[tuple[int, int]]] = [[] for _ in link]
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        met: dict[int, int] = {}
        while state > 0:
            path, reach, length = colours[top[state]], longest[state], 0
            while path and path[-1][0] <= reach:
                length, before = path.pop()
                if (LEAST_REPEATS - 1) * (end - before) <= length:
                    met[end - before] = max(length, met.get(end - before, 0))
            if path and length < reach:  # the next segment begins above this state and goes on below it
                before = path[-1][1]
                if (LEAST_REPEATS - 1) * (end - before) <= reach:
                    met[end - before] = max(reach, met.get(end - before, 0))
            path.append((reach, end))
            state = link[top[state]]
        for period, length in met.items():
            if length + period >= LEAST_WORDS:
                ends[end - length - period + 1, period] = end
    return [(start, end - start + 1, period) for (start, period), end in ends.items()]


def runs_of(texts: list[list[bytes]]) -> list[list[Run]]:
    """All runs of each text's words as (start, length, period), by start and period."""
    numbers: dict[bytes, int] = {}
    words = np.fromiter(map(numbers.setdefault, chain.from_iterable(texts), count()), np.int64)
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    runs: list[list[Run]] = [[] for _ in texts]
    for begin, end in repetitive_stretches(words, starts):
        text = int(np.searchsorted(starts, begin, "right")) - 1
        runs[text] += [(begin - int(starts[text]) + start, length, period)
                       for start, length, period in runs_within(words[begin:end].tolist())]
    return [sorted(own) for own in runs]


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words but for those that any run contains after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_runs(text: Column | str) -> Column:
    """A struct of ``runs`` (start, length, period in words) and ``collapsed``, the text without repeats.

    The collapsed text has one space between words. Null texts have no runs and collapse to ''.
    """
    def found(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            # Bytes split at ASCII white space only.
            some = [value.split() for value in utf8_values(texts.slice(first, TEXTS_AT_ONCE))]
            for words, own in zip(some, runs_of(some)):
                runs.append([dict(zip(("start", "length", "period"), run)) for run in own])
                collapsed.append(b" ".join(without_repeats(words, own)))
        return pa.StructArray.from_arrays(
            [pa.array(runs, _RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    made = arrow_udf(found, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
                     ArrowUDFType.SCALAR)
    return made.asNondeterministic()(text)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The documents with each run cut to its first period; texts without runs and other columns stay."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), find_runs(docs["text"]).alias("found"))
    text = F.when(F.size("found.runs") > 0, F.col("found.collapsed")).otherwise(F.col("row")["text"])
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def runs_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs, the one with the smallest start, then period, is shown.
    """
    found = docs.select("doc_id", find_runs("text").alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
