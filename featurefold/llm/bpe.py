"""Byte-level BPE encoding and decoding with forced boundaries.

A token is a fixed byte string, so no token can hold two neighbouring bytes that never stand next
to each other in any vocabulary entry. A text can be cut between such bytes and its fragments
encoded one by one; their ids in a row are the ids of the whole text. Most fragments are single
words, which repeat, so each worker encodes a fragment once and looks it up afterwards.

The splitting pattern that runs before the merges looks ahead after white space and joins an
apostrophe to what follows it. No cut is therefore made after white space or before an apostrophe.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf
from tiktoken import Encoding

from featurefold.llm.shared import utf8_values, whole_text
from featurefold.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
#: How byte-level vocabularies of this kind split a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Ids that a worker remembers, and its longest remembered fragment in bytes; this bounds its memory.
REMEMBERED, REMEMBERED_BYTES = 2_000_000, 64
#: Bytes of text that are encoded together, and the bits of a place in the table of fragments.
BYTES_AT_ONCE, PLACE_BITS = 1 << 20, 20
#: Texts or id lists that are taken out of an Arrow batch at once.
ROWS_AT_ONCE = 200
#: White space beyond ASCII, as the integers of its UTF-8 bytes, and whether a byte ends any of it.
_WIDE_SPACES = np.array([int.from_bytes(chr(c).encode()) for c in (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)], np.uint32)
_ENDS_WIDE_SPACE = np.isin(np.arange(256), _WIDE_SPACES & 0xFF)
#: For each number of text bytes in an eight-byte word, what sets its other bytes to 0xFF.
_FILLED = np.array([2**64 - 2**(8 * n) for n in range(9)], np.uint64)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_ASCII_SPACE = b"\t\n\v\f\r \x1c\x1d\x1e\x1f"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(rest)}


class FragmentMemory:
    """Encodes UTF-8 texts fragment by fragment and remembers the ids of fragments.

    ``cut`` tells for each pair of neighbouring bytes whether a text can be cut between them, ``merged`` gives
    the ids of each of some fragments. Fragments of up to 16 bytes are kept as two integers in a table with one place for
    each hash value, so that all fragments of many texts are looked up at once. The others, and those whose
    place is taken, are kept in a dictionary.
    """

    def __init__(self, cut: np.ndarray, merged: Callable[[list[bytes]], Iterable[Sequence[int]]]) -> None:
        self.cut, self.merged = cut.ravel(), merged
        self.forget()

    def forget(self) -> None:
        # 0xFF is in no UTF-8 text. It fills up short fragments and marks free places.
        self.keys = np.full((2, 1 << PLACE_BITS), _FILLED[0])
        self.begin, self.count = np.zeros((2, 1 << PLACE_BITS), np.int32)
        self.ids = array("i")
        self.others: dict[bytes, tuple[int, int]] = {}

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the numbers of ids before each text and in all."""
        ids, ends, begin, size = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= BYTES_AT_ONCE or i + 1 == len(texts):
                made, bounds = self._encoded(texts[begin:i + 1])
                ids.append(made)
                ends.append(bounds + ends[-1][-1])
                begin, size = i + 1, 0
        return np.concatenate(ids), np.concatenate(ends)

    def _encoded(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts and where each text's end."""
        if len(self.ids) > REMEMBERED:
            self.forget()
        raw = b"".join([*texts, bytes(16)])
        bounds = np.cumsum([len(t) for t in texts])
        starts, ends = self._fragments(np.frombuffer(raw, np.uint8)[:-16], bounds)
        size = ends - starts
        words = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
        first = words[starts] | _FILLED[np.minimum(size, 8)]
        second = words[starts + 8 * (size > 8)] | _FILLED[np.clip(size - 8, 0, 8)]
        place = (first * _MIX[0] + second * _MIX[1]) >> np.uint64(64 - PLACE_BITS)
        begin, count = self.begin[place], self.count[place]
        new = np.flatnonzero((self.keys[0][place] != first) | (self.keys[1][place] != second) | (size > 16))
        if len(new):
            pieces = [raw[i:j] for i, j in zip(starts[new].tolist(), ends[new].tolist())]
            begin[new], count[new] = self._learned(pieces, place[new], first[new], second[new]).T
        last = np.cumsum(count, dtype=np.int64)
        ids = np.frombuffer(self.ids, np.int32)[np.repeat(begin - last + count, count) + np.arange(last[-1])] if len(
            last) else np.zeros(0, np.int32)
        return ids, np.concatenate(([0], last))[np.searchsorted(ends, bounds, side="right")]

    def _fragments(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the fragments begin and end; ``bounds`` are the ends of the texts."""
        can_end = np.zeros(len(codes) + 1, bool)
        can_end[1:-1] = self.cut[codes[:-1].astype(np.uint16) << 8 | codes[1:]]
        wide = np.flatnonzero(can_end[3:] & _ENDS_WIDE_SPACE[codes[2:]]) + 3
        before = codes[wide - 3] * np.uint32(1 << 16) | codes[wide - 2] * np.uint32(1 << 8) | codes[wide - 1]
        can_end[wide[np.isin(before, _WIDE_SPACES) | np.isin(before & 0xFFFF, _WIDE_SPACES)]] = False
        can_end[2:3] &= codes[:1] != 0xC2  # the first character may be a two-byte space
        can_end[bounds] = True
        can_end[0] = False
        ends = np.flatnonzero(can_end)
        return np.concatenate(([0], ends[:-1])) if len(ends) else ends, ends

    def _learned(self, pieces: list[bytes], place: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Where the ids of fragments outside the table begin and how many there are; new ones are remembered."""
        unknown = list(dict.fromkeys(p for p in pieces if p not in self.others))
        made = {}
        for piece, ids in zip(unknown, self.merged(unknown)):
            made[piece] = len(self.ids), len(ids)
            self.ids.extend(ids)
        found = np.array([made.get(p) or self.others[p] for p in pieces], np.int32)
        free = np.flatnonzero((self.count[place] == 0) & [len(p) <= 16 for p in pieces])
        taken, chosen = np.unique(place[free], return_index=True)
        chosen = free[chosen]
        self.keys[:, taken] = first[chosen], second[chosen]
        self.begin[taken], self.count[taken] = found[chosen].T
        in_table = (self.begin[place] == found[:, 0]) & (self.count[place] > 0)
        for i in np.flatnonzero(~in_table).tolist():
            if pieces[i] in made and len(pieces[i]) <= REMEMBERED_BYTES:
                self.others[pieces[i]] = made[pieces[i]]
        return found


class FragmentCoder:
    """Encodes and decodes UTF-8 texts by one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = _byte_alphabet()
        self.tokens = {i: bytes(alphabet[c] for c in t) for t, i in spec["model"]["vocab"].items()}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {t: i for i, t in self.tokens.items() if i not in added.values()}
        self.merger = Encoding("fragments", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.tokens |= {i: t.encode() for t, i in added.items()}
        inside = np.zeros((256, 256), bool)
        for token in self.tokens.values():
            pair = np.frombuffer(token, np.uint8)
            inside[pair[:-1], pair[1:]] = True
        cut = ~inside
        cut[list(_ASCII_SPACE)] = False
        cut[:, ord("'")] = False
        cut[:, 0x80:0xC0] = False  # within a character
        self.cut, self.zero = cut, self.merger.encode("\0")
        self.memory = FragmentMemory(cut, self.merged)

    def merged(self, pieces: list[bytes], special: bool = True) -> Iterator[list[int]]:
        """The ids of each fragment; special tokens are plain text if ``special`` is false."""
        allowed = self.merger.special_tokens_set if special else set()

        def ids(text: bytes) -> list[int]:
            return self.merger.encode(text.decode("utf-8", "replace"), allowed_special=allowed, disallowed_special=())

        # Fragments are encoded in one go with a zero byte after each, where a text can be cut on both sides of it.
        alone = [b"\0" in p or not self.cut[p[-1], 0] or not self.cut[0, p[0]] or bool(_ENDS_WIDE_SPACE[p[-1]]) for p in pieces]
        together = np.array(ids(b"".join([p + b"\0" for p, a in zip(pieces, alone) if not a])), np.int32)
        ends = iter(np.flatnonzero(together == self.zero[0]).tolist())
        together, begin = together.tolist(), 0
        for piece, a in zip(pieces, alone):
            if a:
                yield ids(piece)
            else:
                end = next(ends)
                yield together[begin:end]
                begin = end + 1

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the numbers of ids before each text and in all."""
        return self.memory.encode(texts)

    def decode(self, ids: list[int]) -> bytes:
        """The text of the ids; ids outside the vocabulary are left out."""
        tokens = self.tokens
        try:
            return b"".join([tokens[i] for i in ids])
        except KeyError:
            return b"".join([tokens.get(i, b"") for i in ids])


@lru_cache(maxsize=2)
def coder(path: str) -> FragmentCoder:
    """The worker's coder for a vocabulary file, made once."""
    return FragmentCoder(path)


def _encoded(texts: pa.Array, coder_: FragmentCoder) -> pa.Array:
    ids, ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for start in range(0, len(texts), ROWS_AT_ONCE):
        made, bounds = coder_.encode(utf8_values(texts.slice(start, ROWS_AT_ONCE)))
        ids.append(made)
        ends.append(bounds[1:] + ends[-1][-1])
    offsets = pa.array(np.concatenate(ends).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)), mask=texts.is_null())


def _decoded(lists: pa.Array, coder_: FragmentCoder) -> pa.Array:
    parts = []
    for start in range(0, len(lists), ROWS_AT_ONCE):
        rows = lists.slice(start, ROWS_AT_ONCE)
        ids, ends = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
        texts = [coder_.decode(ids[i:j].tolist()).decode("utf-8", "replace") for i, j in zip(ends, ends[1:])]
        parts.append(pa.array(texts, pa.string(), mask=rows.is_null().to_numpy(zero_copy_only=False)))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def encode(text: Column | str, vocabulary: str | None = None) -> Column:
    """The token ids of a text column. Null gives null, the empty text an empty list."""
    path = vocabulary or default_vocabulary()
    encoded = arrow_udf(lambda texts: _encoded(texts, coder(path)), "array<int>", ArrowUDFType.SCALAR)
    # So marked, Spark runs it once however often its result is used.
    return encoded.asNondeterministic()(text)


def decode(ids: Column | str, vocabulary: str | None = None) -> Column:
    """The text of a column of token ids. Null gives null; bytes that are no UTF-8 become U+FFFD."""
    path = vocabulary or default_vocabulary()
    return arrow_udf(lambda lists: _decoded(lists, coder(path)), "string", ArrowUDFType.SCALAR)(ids)


def round_trip(text: Column | str, vocabulary: str | None = None) -> Column:
    """A struct of the token_ids of a text column and the text decoded from them, made by one worker."""
    path = vocabulary or default_vocabulary()

    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, coder(path))
        return pa.StructArray.from_arrays([ids, _decoded(ids, coder(path))], ["token_ids", "decoded"])

    return arrow_udf(both, "token_ids array<int>, decoded string", ArrowUDFType.SCALAR).asNondeterministic()(text)


def encode_documents(docs: DataFrame, vocabulary: str | None = None, into: str = "token_ids") -> DataFrame:
    """The documents with one more column of token ids; it replaces a column of that name."""
    return docs.withColumn(into, encode(whole_text(), vocabulary))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return its token count and both digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", round_trip(whole_text()).alias("made"))
    return docs.select("doc_id", "made.*").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
