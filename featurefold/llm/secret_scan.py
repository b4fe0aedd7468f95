"""Secret scan: fixed rules plus a character network for what the rules miss.

Three rules find assignments of passwords and tokens, cloud access keys and long hexadecimal
strings. Every run of key-like characters that holds a letter or digit is a candidate, and so is what
is left of one beside a rule's match. A small
convolutional network over the candidate's characters and their surroundings says how much it looks
like a finding; a long candidate is seen in overlapping windows and judged by the most suspicious
one. The network is trained here on labelled findings, its scores are calibrated on findings it
has not seen, and its threshold is the highest one that still reaches the wanted recall there.

Spans are code points, end exclusive. A null or empty text has no findings. Without labelled
findings of both kinds only the rules apply.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from featurefold.llm.shared import whole_text, written
from featurefold.sources.tables import read_table

_ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Tried only where a run of such characters starts, so that long runs take linear time.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=@-])(?=[+/_.=@-]*[A-Za-z0-9])[A-Za-z0-9+/_.=@-]{11,}[A-Za-z0-9+/_=-]")
_KEY_LIKE = re.compile(r"[A-Za-z0-9]")
LEAST_LENGTH = 12
KINDS = ("assign", "access", "hex", "learned")

#: Labelled pieces of candidates the network is fitted on at most, chosen by a hash, half of them findings
#: if there are as many.
FIT_ROWS = 8_000
#: Characters seen before a piece of a candidate and in all, and the recall the threshold must keep.
BEFORE, SEEN, RECALL = 20, 64, 0.98
#: A candidate's characters in one piece; what is left of a window surrounds them on both sides.
PIECE = SEEN - 2 * BEFORE


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Findings of the three rules as start, kind and end, in order."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 12]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def covered(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """What findings cover, as disjoint ranges in order. Findings come in order of their start."""
    ranges: list[tuple[int, int]] = []
    for start, _, end in spans:
        if ranges and start < ranges[-1][1]:
            ranges[-1] = ranges[-1][0], max(end, ranges[-1][1])
        else:
            ranges.append((start, end))
    return ranges


def _overlaps(start: int, end: int, ranges: list[tuple[int, int]]) -> bool:
    before = bisect_left(ranges, (end,)) - 1
    return before >= 0 and ranges[before][1] > start


def unmatched(text: str, ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The candidates without the ranges that rules have matched: each rest that is long enough for one."""
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        at = bisect_left(ranges, (end,)) - 1
        inside = []
        while at >= 0 and ranges[at][1] > start:
            inside.append(ranges[at])
            at -= 1
        for first, after in [*reversed(inside), (end, end)]:
            if first - start >= LEAST_LENGTH and _KEY_LIKE.search(text, start, first):
                yield start, first
            start = max(start, after)


def pieces(start: int, end: int) -> list[tuple[int, int]]:
    """The candidate from start to end in pieces of at most PIECE characters."""
    return [(at, min(at + PIECE, end)) for at in range(start, end, PIECE)]


def surroundings(text: str, start: int, end: int) -> str:
    """A piece with the characters around it, always SEEN long; what lies beyond is blank."""
    left = text[max(0, start - BEFORE):start].rjust(BEFORE)
    return (left + text[start:end + BEFORE]).ljust(SEEN)


def _codes(windows: list[str]) -> np.ndarray:
    raw = np.frombuffer("".join(windows).encode("latin-1", "replace"), np.uint8)
    return np.where(raw < 127, np.maximum(raw, 32) - 32, 95).reshape(-1, SEEN).astype(np.int64)


class CharacterNetwork:
    """Character embedding, one convolution, the strongest response of each filter, a sigmoid."""

    WIDTH, SIZE, FILTERS = 5, 8, 24

    def __init__(self, windows: list[str], found: np.ndarray, share: float, seed: int = 7) -> None:
        """``share`` is that of findings among all pieces, from which the windows were drawn by kind."""
        rng = np.random.default_rng(seed)
        self.threshold = np.inf
        #: Of the threshold, on findings held out from fitting and at their true share.
        self.recall = self.precision = 0.0
        self.scale, self.shift = 1.0, 0.0
        self.letters = rng.normal(0, 0.5, (96, self.SIZE))
        self.filters = rng.normal(0, 0.3, (self.WIDTH * self.SIZE, self.FILTERS))
        self.bias, self.out = np.zeros(self.FILTERS), rng.normal(0, 0.3, self.FILTERS + 1)
        order = rng.permutation(len(found))
        kinds = [order[found[order] == kind] for kind in (0, 1)]
        if min(map(len, kinds)) < 2:
            return
        # A quarter of each kind is held out, so that rare findings are on both sides.
        held, fit = map(np.concatenate, zip(*(np.split(k, [max(1, len(k) // 4)]) for k in kinds)))
        codes = _codes(windows)
        self._fit(codes[fit], found[fit], rng)
        self._calibrate(self._forward(codes[held])[0], found[held], share)

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        x = self.letters[codes]
        patches = np.concatenate([x[:, i:SEEN - self.WIDTH + 1 + i] for i in range(self.WIDTH)], axis=2)
        response = patches @ self.filters + self.bias
        at = response.argmax(1)
        top = np.maximum(np.take_along_axis(response, at[:, None], 1)[:, 0], 0)
        return top @ self.out[:-1] + self.out[-1], top, at, patches

    def _fit(self, codes: np.ndarray, found: np.ndarray, rng: np.random.Generator) -> None:
        parts = {n: getattr(self, n) for n in ("letters", "filters", "bias", "out")}
        past = {n: np.full_like(p, 1e-6) for n, p in parts.items()}
        for _ in range(12):
            for batch in np.array_split(rng.permutation(len(found)), max(1, len(found) // 64)):
                own = codes[batch].copy()
                # Half the time the text before is blanked, so that the value itself must tell.
                own[rng.random(len(own)) < 0.5, :BEFORE] = 0
                score, top, at, patches = self._forward(own)
                error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - found[batch]) / len(batch)
                back = error[:, None] * self.out[:-1] * (top > 0)
                rows = np.arange(len(own))[:, None]
                chosen = patches[rows, at]
                slopes = {"out": np.append(error @ top, error.sum()), "bias": back.sum(0),
                          "filters": np.einsum("nf,nfp->pf", back, chosen),
                          "letters": np.zeros_like(self.letters)}
                to_letters = (back[:, :, None] * self.filters.T).reshape(len(own), self.FILTERS, self.WIDTH, -1)
                for i in range(self.WIDTH):
                    np.add.at(slopes["letters"], own[rows, at + i], to_letters[:, :, i])
                for n, part in parts.items():
                    past[n] += slopes[n] ** 2
                    part -= 0.1 * slopes[n] / np.sqrt(past[n])

    def _calibrate(self, score: np.ndarray, found: np.ndarray, share: float) -> None:
        x = np.column_stack([score / (score.std() + 1e-6), np.ones(len(score))])
        w = np.zeros(2)
        for _ in range(20):  # logistic regression of the outcome on the score
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.1, x.T @ (found - p) - 0.1 * w)
        drawn = found.mean()
        self.scale = w[0] / (score.std() + 1e-6)
        self.shift = w[1] + np.log(share / (1 - share)) - np.log(drawn / (1 - drawn))
        positive = np.sort(score[found > 0] * self.scale + self.shift)
        highest = positive[int(np.floor((1 - RECALL) * len(positive)))]
        self.threshold = float(1 / (1 + np.exp(-np.clip(highest, -30, 30))))
        passed = score * self.scale + self.shift >= highest
        self.recall = float(passed[found > 0].mean())
        alarms = (1 - share) * float(passed[found == 0].mean())
        self.precision = share * self.recall / (share * self.recall + alarms)

    def probabilities(self, windows: list[str]) -> np.ndarray:
        """The calibrated probability that each candidate is a finding."""
        scores = [self._forward(_codes(windows[i:i + 512]))[0] for i in range(0, len(windows), 512)]
        score = np.concatenate([np.zeros(0), *scores]) * self.scale + self.shift
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def rule_findings(docs: DataFrame) -> DataFrame:
    """The surroundings of every candidate's pieces and whether a rule confirms them, as labelled findings."""
    def label(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            ranges = covered(rule_spans(text))
            rows.append([{"seen": surroundings(text, *piece), "found": _overlaps(*piece, ranges)}
                         for m in _CANDIDATE.finditer(text) for piece in pieces(*m.span())])
        return pa.array(rows, pa.list_(pa.struct([("seen", pa.string()), ("found", pa.bool_())])))

    labelled = arrow_udf(label, "array<struct<seen:string,found:boolean>>", ArrowUDFType.SCALAR)
    return docs.select(F.explode(labelled(whole_text())).alias("finding")).select("finding.*")


def fit_network(findings: DataFrame) -> CharacterNetwork:
    """Fit on at most FIT_ROWS labelled findings (``seen`` from surroundings(), ``found``)."""
    distinct = written(findings.groupBy("seen").agg(F.max("found").alias("found")), "labelled-pieces")
    sizes = {r["found"]: r["count"] for r in distinct.groupBy("found").count().collect()}
    others, found = sizes.get(False, 0), sizes.get(True, 0)
    n_found = min(found, max(FIT_ROWS // 2, FIT_ROWS - others))
    rows = [row for kind, n in ((True, n_found), (False, FIT_ROWS - n_found))
            for row in distinct.where(F.col("found") == kind).orderBy(F.xxhash64("seen"), "seen").limit(n).collect()]
    return CharacterNetwork([r.seen for r in rows], np.array([r.found for r in rows], float),
                            found / max(1, found + others))


def find_secrets(text: Column | str, network: CharacterNetwork) -> Column:
    """An array of kind, first and after for each text, in order of start and then of kind."""
    type_ = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int32()), ("after", pa.int32())]))

    def scan(texts: pa.Array) -> pa.Array:
        found, seen, owner = [], [], []
        for i, text_ in enumerate(texts.to_pylist()):
            spans = rule_spans(text_ or "")
            found.append(spans)
            for start, end in unmatched(text_ or "", covered(spans)):
                own = pieces(start, end)
                seen += [surroundings(text_, *piece) for piece in own]
                owner += [(i, start, end)] * len(own)
        added = network.probabilities(seen) >= network.threshold
        for i, first, after in dict.fromkeys(compress(owner, added)):
            found[i].append((first, 3, after))
        return pa.array([[{"kind": KINDS[k], "first": a, "after": b} for a, k, b in sorted(spans)]
                         for spans in found], type_)

    return arrow_udf(scan, "array<struct<kind:string,first:int,after:int>>", ArrowUDFType.SCALAR)(text)


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long")


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the number of findings of each rule, their digest, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", find_secrets("text", fit_network(rule_findings(docs))).alias("found"))
    listed = F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["first"], s["after"]))
    by_rule = F.filter(listed, lambda s: ~s.startswith("learned:"))
    return found.select(
        "doc_id", *[_count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.array_join(by_rule, ","), 256).alias("base_sha256"), F.array_join(listed, ",").alias("spans"))
