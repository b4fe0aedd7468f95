"""Alignment of two tokenizers' tokens over the same texts.

Both token sequences cover the same bytes, so tokens can be matched by where they lie. For a batch of
texts, pandas' as-of merge finds, for the start of each token, the other side's token that covers it.
The matches of both directions together are all pairs of overlapping tokens (links). Where tokens of
both sides end at the same byte, the text can be cut; the tokens between two cuts form a group.

The links of the whole corpus are counted for each pair of ids. A document's links are then compared
with the counts, which shows how much of it follows the usual mapping between the two vocabularies.

Side A is a byte-level BPE vocabulary, side B a SentencePiece model. B puts a space before each text, so
A gets one too. A text that either side can't give back byte for byte (B reads U+2581 as a space) has no
tokens on both sides; neither have null and empty texts. Rows that share an id are told apart.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from featurefold.llm import bpe
from featurefold.llm.shared import looked_up, utf8_values, written
from featurefold.sources.tables import read_table

PIECE_FILE = "piece_bpe_32k.model"
#: Bytes of text that are aligned together, so that memory does not depend on the size of a batch.
BYTES_AT_ONCE = 1 << 20
#: Stands for the ids of a fragment that they don't give back.
UNREADABLE = -1


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


def _if_readable(ids: list[int], tokens: list[bytes], piece: bytes) -> list[int]:
    """The ids of a fragment, or UNREADABLE alone if they don't give it back."""
    return ids if b"".join([tokens[i] for i in ids]) == piece else [UNREADABLE]


class ByteLevelSide:
    """Ids and token bytes of a byte-level BPE vocabulary; special tokens in a text are plain text."""

    def __init__(self, path: str) -> None:
        self.coder = bpe.coder(path)
        self.tokens = [self.coder.tokens.get(i, b"") for i in range(max(self.coder.tokens) + 1)]
        self.memory = bpe.FragmentMemory(self.coder.cut, self._merged)

    def _merged(self, pieces: list[bytes]) -> list[list[int]]:
        return [_if_readable(ids, self.tokens, p) for p, ids in zip(pieces, self.coder.merged(pieces, special=False))]


class PieceSide:
    """Ids and token bytes of a SentencePiece model, which puts a space before each text.

    Where no piece holds a space after another character, a text can be cut before its spaces.
    """

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        self.tokens = [self._bytes(i) for i in range(self.model.get_piece_size())]
        cut = np.zeros((256, 256), bool)
        cut[:, 0x20] = not any(b" " in t.lstrip(b" ") for t in self.tokens)
        cut[0x20] = False
        self.memory = bpe.FragmentMemory(cut, self._merged)

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def _merged(self, pieces: list[bytes]) -> list[list[int]]:
        # A last space stands alone. The model gives no ids for an empty text, so it can't add that space.
        space = [self.model.piece_to_id("▁")]
        made = self.model.encode([p[1:].decode() for p in pieces], num_threads=1)
        return [_if_readable(ids if len(p) > 1 else space, self.tokens, p) for p, ids in zip(pieces, made)]


class Aligner:
    """Aligns the tokens of texts by two sides."""

    def __init__(self, vocabulary: str, pieces: str) -> None:
        self.sides = ByteLevelSide(vocabulary), PieceSide(pieces)
        self.sizes = [np.array([*map(len, side.tokens)]) for side in self.sides]
        # Each id in decimal, followed by what separates it from the next one, and zeros up to a fixed width.
        a, b = (np.arange(len(side.tokens)) for side in self.sides)
        written = np.array([f"{i}{mark}".encode() for ids, marks in ((a, ",|"), (b, ",;")) for mark in marks for i in ids])
        self.written = written.view(np.uint8).reshape(len(written), -1)
        self.width = (self.written > 0).sum(axis=1)

    def tokens(self, texts: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both sides' ids of all texts in a row, and how many each text has.

        A text has none if one of the sides doesn't give it back.
        """
        made = [side.memory.encode([b" " + t if t else t for t in texts]) for side in self.sides]
        good = np.ones(len(texts), bool)
        for ids, bounds in made:
            good[np.searchsorted(bounds, np.flatnonzero(ids == UNREADABLE), side="right") - 1] = False
        counts = [np.diff(bounds) for _, bounds in made]
        return [ids[np.repeat(good, n)] for (ids, _), n in zip(made, counts)], [n * good for n in counts]

    def align(self, texts: list[bytes]) -> dict[str, list | np.ndarray | pa.Array]:
        """For each text the numbers of tokens, groups and links, a digest of its groups, and its pairs.

        The pairs are structs of a pair of ids (A times the size of B's vocabulary, plus B) and how
        many links of the text hold it.
        """
        n = len(texts)
        frames = []
        both, counts = self.tokens(texts)
        for ids, sizes, count in zip(both, self.sizes, counts):
            # Byte positions go on from text to text, so that one sorted key serves the whole batch.
            ends = np.cumsum(sizes[ids])
            frames.append(pd.DataFrame({"text": np.repeat(np.arange(n), count), "at": ends - sizes[ids],
                                        "end": ends, "id": ids.astype(np.int64)}))
        a, b = frames
        # Tokens of B that start where one of A does are found from A's side already.
        inner = b[~np.isin(b["at"].to_numpy(), a["at"].to_numpy())]
        links = pd.concat([self._covered(a, b, "_a", "_b"), self._covered(inner, a, "_b", "_a")])
        owner = links["text"].to_numpy()
        width = len(self.sides[1].tokens)
        pairs = links["id_a"].to_numpy(np.int64) * width + links["id_b"].to_numpy(np.int64)
        all_pairs = len(self.sides[0].tokens) * width
        keys, held = np.unique(owner * all_pairs + pairs, return_counts=True)
        groups, digests = self._groups(a, b, counts)
        offsets = np.searchsorted(keys, np.arange(n + 1) * all_pairs).astype(np.int32)
        structs = pa.StructArray.from_arrays([pa.array(keys % all_pairs), pa.array(held.astype(np.int32))], ["pair", "n"])
        return {"n_a": counts[0], "n_b": counts[1], "n_groups": groups, "n_links": np.bincount(owner, minlength=n), "groups_sha256": digests,
                "pairs": pa.ListArray.from_arrays(pa.array(offsets), structs)}

    @staticmethod
    def _covered(starts: pd.DataFrame, other: pd.DataFrame, own: str, theirs: str) -> pd.DataFrame:
        """Each token with the other side's token that covers its start."""
        # Both sides cover the same bytes, so the token found is one of the same text.
        return pd.merge_asof(starts[["text", "at", "id"]], other[["at", "id"]], on="at", suffixes=(own, theirs))

    def _groups(self, a: pd.DataFrame, b: pd.DataFrame, counts: list[np.ndarray]) -> tuple[np.ndarray, list[str]]:
        """Each text's number of groups and the digest of their ids."""
        ends = a["end"].to_numpy(), b["end"].to_numpy()
        is_cut = np.isin(ends[0], ends[1]), np.isin(ends[1], ends[0])
        groups = np.bincount(a["text"].to_numpy()[is_cut[0]], minlength=len(counts[0]))
        group = [np.cumsum(c) - c for c in is_cut]
        before = [np.concatenate(([0], np.flatnonzero(c) + 1)) for c in is_cut]
        codes = np.zeros(len(a) + len(b), np.int64)
        n_a, n_b = (len(side.tokens) for side in self.sides)
        codes[np.arange(len(a)) + before[1][group[0]]] = a["id"].to_numpy() + n_a * is_cut[0]
        codes[np.arange(len(b)) + before[0][group[1] + 1]] = b["id"].to_numpy() + 2 * n_a + n_b * is_cut[1]
        padded = self.written[codes].ravel()
        written = padded[padded > 0].tobytes()
        token_ends = np.concatenate(([0], np.cumsum(self.width[codes])))
        bounds = token_ends[np.concatenate(([0], np.cumsum(counts[0] + counts[1])))].tolist()
        return groups, [hashlib.sha256(written[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(bounds, bounds[1:])]


@lru_cache(maxsize=2)
def aligner(vocabulary: str, pieces: str) -> Aligner:
    """The worker's aligner for two vocabulary files, made once."""
    return Aligner(vocabulary, pieces)


def _portions(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about BYTES_AT_ONCE bytes each, one text at least."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BYTES_AT_ONCE or i + 1 == len(texts):
            yield begin, i + 1
            begin, size = i + 1, 0


def align_tokens(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups_sha256 and pairs (pair of ids, links) of each document.

    A pair of ids is A's id times the size of B's vocabulary, plus B's id.
    """
    paths = vocabulary or bpe.default_vocabulary(), pieces or default_pieces()
    numbers = ["n_a", "n_b", "n_groups", "n_links"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch.slice(start, 256)
                texts = utf8_values(some["text"])
                for i, j in _portions(texts):
                    made = aligner(*paths).align(texts[i:j])
                    yield pa.RecordBatch.from_arrays(
                        [some["doc_id"].slice(i, j - i), *(pa.array(made[c], pa.int64()) for c in numbers),
                         pa.array(made["groups_sha256"], pa.string()), made["pairs"]],
                        ["doc_id", *numbers, "groups_sha256", "pairs"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        aligned, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                 "pairs array<struct<pair: bigint, n: int>>")


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """How many links hold each pair of ids (links), and whether B's id is in no pair more often (best)."""
    counts = written(aligned.select(F.inline("pairs")).groupBy("pair").agg(F.sum("n").alias("links")), "pair-links")
    # At most one row for each of B's ids.
    most = counts.groupBy((F.col("pair") % b_size).alias("b")).agg(F.max("links").alias("most"))
    return counts.join(F.broadcast(most), F.col("pair") % b_size == F.col("b")).select(
        "pair", "links", (F.col("links") == F.col("most")).alias("best"))


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its tokens, groups and links, and how usual its links are in the corpus.

    n_best counts links whose pair is the most frequent one for B's id, ties included; count_sum adds up
    the corpus-wide counts of the pairs of all links.
    """
    docs = read_table(spark, data_dir, "documents")
    aligned = written(align_tokens(docs).withColumn("row", F.monotonically_increasing_id()), "aligned", compression="zstd")
    counts = written(pair_counts(aligned, len(PieceSide(default_pieces()).tokens)), "pair-counts")
    own = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    links = looked_up(aligned.select(*own, F.inline_outer("pairs")), counts, "pair", "row")
    return links.groupBy(*own).agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("n"))), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(F.col("n") * F.col("links")), F.lit(0)).alias("count_sum")).drop("row")
