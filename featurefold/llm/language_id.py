"""Language identification down to spans of mixed-language text.

Every word gets a score for each language from its character trigrams. The scripts of Unicode
narrow the languages first: a word can only belong to a language seen in its script. A Viterbi
pass over the words then finds the best sequence of languages, where each switch costs a penalty,
so a single foreign-looking word stays with its neighbours. A text's language is the one with the
most letters.

Null texts and texts without a letter are ``und`` with score 0. If no language was learned, every
text is ``und``. Scores are the share of a text's letters in its language, between 0 and 1.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from featurefold.sources.tables import read_table

UNKNOWN = "und"
#: Hash slots of trigrams for each language; with the number of languages this bounds the model.
SLOTS = 1 << 16
#: First code points of the script ranges that tell languages apart.
SCRIPT_STARTS = {
    "latin": 0x0041, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590,
    "arabic": 0x0600, "indic": 0x0900, "thai": 0x0E00, "tibetan": 0x0F00, "georgian": 0x10A0,
    "hangul jamo": 0x1100, "ethiopic": 0x1200, "other": 0x1380, "latin additions": 0x1E00,
    "greek additions": 0x1F00, "symbols": 0x2000, "kana": 0x3040, "han": 0x3400,
    "hangul": 0xAC00, "beyond": 0xD7B0,
}
_STARTS = np.array(list(SCRIPT_STARTS.values()))
#: The most that one word can speak against a language, and the cost of a switch, in nats.
WORD_LIMIT, SWITCH_PENALTY = 4.0, 10.0


@lru_cache(maxsize=1)
def _letter_kinds() -> np.ndarray:
    """For each code point: 1 for a letter, 2 for a mark that continues a word, else 0."""
    kinds = {"L": 1, "M": 2}
    return np.array([kinds.get(unicodedata.category(chr(c))[0], 0) for c in range(sys.maxunicode + 1)],
                    np.uint8)


def _word_grams(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """The trigram slot of every letter, where each word starts among them, and its script."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    kinds = _letter_kinds()[codes]
    if not (kinds == 1).any():
        return None
    inside = kinds > 0
    padded = np.concatenate(([0, 0], np.where(inside, codes, 0), [0]))
    # Trigrams centred on each letter, with 0 beyond the word.
    slots = (padded[1:-2] * 7919 + padded[2:-1] * 104729 + padded[3:] * 1299709) % 2147483647 % SLOTS
    starts = inside & ~np.concatenate(([False], inside[:-1]))
    order = np.cumsum(inside) - 1
    scripts = np.searchsorted(_STARTS, codes[starts], side="right")
    return slots[inside], order[starts], scripts


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts of each language in one partition; scripts follow the trigrams."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            grams = _word_grams(text)
            if grams:
                total = counts.setdefault(lang, np.zeros(SLOTS + len(_STARTS) + 1, np.int64))
                np.add.at(total, grams[0], 1)
                np.add.at(total, SLOTS + grams[2], 1)
    for lang, total in counts.items():
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(slot), pa.string()), pa.array(slot), pa.array(total[slot])],
            ["lang", "slot", "n"])


class LanguageModel:
    """Scores of trigrams and allowed scripts for each learned language."""

    def __init__(self, counts: list[tuple[str, int, int]]) -> None:
        self.languages = sorted({lang for lang, _, _ in counts})
        at = {lang: i for i, lang in enumerate(self.languages)}
        table = np.zeros((SLOTS + len(_STARTS) + 1, len(self.languages)))
        for lang, slot, n in counts:
            table[slot, at[lang]] = n
        grams, scripts = table[:SLOTS] + 0.5, table[SLOTS:]
        self.scores = np.log(grams / grams.sum(0)).astype(np.float32)
        self.barred = scripts < 0.001 * scripts.sum(0)
        self.barred[self.barred.all(1)] = False

    def words(self, slots: np.ndarray, starts: np.ndarray, scripts: np.ndarray) -> np.ndarray:
        """Each word's score for each language, at most WORD_LIMIT apart unless the script decides."""
        scores = np.add.reduceat(self.scores[slots], starts, axis=0).astype(np.float64)
        scores = np.maximum(scores - scores.max(1, keepdims=True), -WORD_LIMIT)
        return scores - self.barred[scripts] * 10 * SWITCH_PENALTY

    def path(self, scores: np.ndarray) -> np.ndarray:
        """The best language of each word, with SWITCH_PENALTY for each switch."""
        best = int(scores.sum(0).argmax())
        gain = np.cumsum(scores - scores[:, [best]], axis=0)
        low = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
        low = np.concatenate((np.zeros((1, gain.shape[1])), low[:-1]))
        if (gain - low).max() <= SWITCH_PENALTY / 2:
            return np.full(len(scores), best)  # no stretch gains enough to pay for a switch
        total, came = scores[0], np.empty(scores.shape, np.int32)
        stay = np.arange(scores.shape[1])
        for i in range(1, len(scores)):
            top = int(total.argmax())
            switch = total < total[top] - SWITCH_PENALTY
            came[i] = np.where(switch, top, stay)
            total = np.where(switch, total[top] - SWITCH_PENALTY, total) + scores[i]
        path = np.empty(len(scores), np.int64)
        path[-1] = total.argmax()
        for i in range(len(scores) - 1, 0, -1):
            path[i - 1] = came[i, path[i]]
        return path

    def label(self, text: str | None) -> dict:
        """The text's language, its share of the letters, and the spans as word ranges."""
        grams = _word_grams(text) if text and self.languages else None
        if not grams:
            return {"lang": UNKNOWN, "score": 0.0, "spans": []}
        slots, starts, _ = grams
        path = self.path(self.words(*grams))
        letters = np.bincount(path, np.diff([*starts, len(slots)]), len(self.languages))
        edges = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
        return {"lang": self.languages[int(letters.argmax())], "score": float(letters.max() / letters.sum()),
                "spans": [{"lang": self.languages[path[a]], "first": a, "after": b}
                          for a, b in zip(edges, edges[1:])]}


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of text and lang; rows with a null in either are left out.

    Counting runs on the executors. The driver gets at most SLOTS counts for each language.
    """
    counts = (labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
              .mapInArrow(_count_grams, "lang string, slot long, n long")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")))
    return LanguageModel([tuple(r) for r in counts.collect()])


def identify(text: Column | str, model: LanguageModel) -> Column:
    """A struct of lang, score and spans for each text."""
    type_ = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct(
        [("lang", pa.string()), ("first", pa.int32()), ("after", pa.int32())])))])

    def label(texts: pa.Array) -> pa.Array:
        return pa.array([model.label(t) for t in texts.to_pylist()], type_)

    return arrow_udf(label, "lang string, score double, spans array<struct<lang:string,first:int,after:int>>",
                     ArrowUDFType.SCALAR)(text)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    A document whose id has a CRC-32 of 1 modulo 3 is held out of learning.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang",
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"))
    model = learn_languages(docs.where("NOT held_out"))
    found = docs.select("doc_id", "held_out", identify("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                        "found.spans")
