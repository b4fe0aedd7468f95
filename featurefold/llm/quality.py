"""Quality classifier that combines a document's own evidence with that of its site.

A logistic classifier gives each document a probability of being good from its surface (symbols,
capitals, repetition) and telling words. Sites are then judged from all their documents: the
posterior of a host shrinks towards the global rate, and that of a section of the host towards the
host. How strongly is estimated from the spread between sites, so a site with few documents follows
its parent and one with many speaks for itself. A document is kept if its own evidence and the
posterior of the rest of its section together make good more likely than not.

Null texts count as empty; null hosts and sections form groups of their own. Without labels of both
kinds there is nothing to learn, and every document is kept.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from featurefold.llm.shared import small_side, utf8_values, words_of, written
from featurefold.sources.tables import read_table

#: Labelled documents that the classifier is fitted on at most, chosen by a hash of their id.
FIT_ROWS = 8_000
#: Telling words in the classifier, and the hash slots they are chosen from.
TELLING_WORDS, WORD_SLOTS = 200, 1 << 20
#: A posterior below this is rejected.
LEAST_POSTERIOR = 0.5

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \n\t", b".,;:", b"!?", b"#$%&*|<>{}[]\\^~=@_+"]


def surface(text: bytes, words: list[bytes]) -> list[float]:
    """Shares of character classes, word length and repetition of a text."""
    n = max(1, len(text))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = [float(counts[list(c)].sum()) / n for c in _CLASSES]
    repeats = sum(a == b for a, b in zip(words, words[1:])) / max(1, len(words))
    return [*(math.sqrt(s) for s in shares), *shares, repeats, len(set(words)) / max(1, len(words)),
            len(text) / max(1, len(words)) / 10, math.log1p(len(words)) / 10]


def word_slots(words: list[bytes]) -> set[int]:
    return {zlib.crc32(w) % WORD_SLOTS for w in set(words)}


class QualityModel:
    """A logistic classifier over surface features and telling words."""

    def __init__(self, surfaces: np.ndarray, slots: np.ndarray, owners: np.ndarray, good: np.ndarray) -> None:
        """``slots`` are the word slots of all documents in a row, ``owners`` the document of each."""
        self.rate = float(np.clip(good.mean() if len(good) else 1.0, 1e-3, 1 - 1e-3))
        self.slots: dict[int, int] = {}
        self.weights = np.zeros(0)
        if len(good) == 0 or good.min() == good.max():
            return
        in_good = np.bincount(slots, good[owners], WORD_SLOTS)
        n = np.bincount(slots, minlength=WORD_SLOTS)
        share = good.mean()
        telling = np.where(n >= 8, (in_good - n * share) ** 2 / np.maximum(n * share * (1 - share), 1e-9), 0)
        chosen = np.argsort(-telling, kind="stable")[:TELLING_WORDS]
        chosen = chosen[telling[chosen] > 0]
        self.slots = {int(s): i for i, s in enumerate(chosen)}
        place = np.full(WORD_SLOTS, -1)
        place[chosen] = np.arange(len(chosen))
        present = np.zeros((len(good), len(chosen)))
        seen = place[slots] >= 0
        present[owners[seen], place[slots[seen]]] = 1
        x = np.column_stack([surfaces, present])
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        x = np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])
        w = np.zeros(x.shape[1])
        for _ in range(15):  # Newton steps with a ridge
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)) * 2.0
            w += np.linalg.solve(hessian, x.T @ (good - p) - 2.0 * w)
        self.weights = w

    def _row(self, features, own: set[int]) -> np.ndarray:
        present = np.zeros(len(self.slots))
        present[[self.slots[s] for s in own if s in self.slots]] = 1
        return np.concatenate([features, present])

    def log_odds(self, text: bytes) -> float:
        """Log odds that the document is good, before its site is considered."""
        if not len(self.weights):
            return math.log(self.rate / (1 - self.rate))
        words = words_of(text)
        x = (self._row(surface(text, words), word_slots(words)) - self.mean) / self.scale
        return float(np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on at most FIT_ROWS labelled documents; good means of quality and not toxic."""
    def features(texts: pa.Array) -> pa.Array:
        rows = []
        for text in utf8_values(texts):
            words = words_of(text)
            rows.append({"surface": surface(text, words), "slots": list(word_slots(words))})
        return pa.array(rows, pa.struct([("surface", pa.list_(pa.float64())), ("slots", pa.list_(pa.int32()))]))

    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))
                      .cast("int").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(FIT_ROWS))
    seen = arrow_udf(features, "surface array<double>, slots array<int>", ArrowUDFType.SCALAR)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "good", seen("text").alias("seen")).limit(2 * FIT_ROWS)
            .select("doc_id", "good", "seen.*").toArrow().combine_chunks().sort_by("doc_id"))
    if not len(rows):
        return QualityModel(*[np.zeros(0, int)] * 3, np.zeros(0))
    lists = rows["slots"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    surfaces = rows["surface"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    return QualityModel(surfaces, lists.flatten().to_numpy(), np.repeat(np.arange(len(rows)), sizes),
                        rows["good"].to_numpy().astype(float))


def _shrunk(good: Column, n: Column, parent: Column, strength: Column) -> Column:
    return (good + strength * parent) / (n + strength)


def _strength(groups: DataFrame, parent: Column) -> DataFrame:
    """How many documents the parent's rate is worth, from the spread of groups around it."""
    spread = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - parent, 2))
    within = F.sum(parent * (1 - parent))
    excess = (spread - within) / F.sum(F.col("n"))
    usual = F.sum(F.col("n") * parent * (1 - parent)) / F.sum("n")
    return groups.agg(F.greatest(F.lit(2.0), F.least(F.lit(1e4), usual / F.greatest(excess, F.lit(1e-6))))
                      .alias("strength"))


def site_posteriors(evidence: DataFrame) -> DataFrame:
    """Sections (host, section) with n, good, and prior: the host's posterior and its strength.

    ``evidence`` has host, section and p, the documents' own probabilities.
    """
    sections = written(evidence.groupBy("host", "section").agg(
        F.count("*").alias("n"), F.sum("p").alias("good")), "sections")
    rate = F.lit(sections.agg(F.coalesce(F.sum("good") / F.sum("n"), F.lit(0.5))).first()[0])
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    hosts = hosts.select("host", _shrunk(F.col("good"), F.col("n"), rate,
                                         F.lit(_strength(hosts, rate).first()[0])).alias("host_rate"))
    both = written(sections.join(hosts, "host"), "site-rates")
    return both.withColumn("strength", F.lit(_strength(both, F.col("host_rate")).first()[0]))


def classify(docs: DataFrame, model: QualityModel, host: str = "source", section: str = "lang") -> DataFrame:
    """Each input row as ``row``, with its own log odds, its site's prior and its posterior."""
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array([model.log_odds(t) for t in utf8_values(texts)], pa.float64())

    evidence = docs.select(
        F.struct(*docs.columns).alias("row"), F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(section, F.lit("")).alias("section"),
        arrow_udf(judge, "double", ArrowUDFType.SCALAR).asNondeterministic()("text").alias("log_odds"),
    ).withColumn("p", 1 / (1 + F.exp(-F.col("log_odds"))))
    sites = small_side(docs.sparkSession, site_posteriors(evidence.select("host", "section", "p")))
    base = math.log(model.rate / (1 - model.rate))
    # The document's own share is taken out of its section, so that it does not count twice.
    prior = _shrunk(F.col("good") - F.col("p"), F.col("n") - 1, F.col("host_rate"), F.col("strength"))
    prior = F.least(F.greatest(prior, F.lit(0.01)), F.lit(0.99))
    total = F.col("log_odds") - F.lit(base) + F.log(F.col("site_prior") / (1 - F.col("site_prior")))
    return (evidence.join(sites, ["host", "section"]).withColumn("site_prior", prior)
            .withColumn("posterior", 1 / (1 + F.exp(-total)))
            .select("row", "log_odds", "site_prior", "posterior"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are more likely good than not, all columns unchanged."""
    judged = classify(docs, fit_quality(docs, labels))
    return judged.where(F.col("posterior") >= LEAST_POSTERIOR).select("row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its evidence, its site's prior, the posterior and the decision."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    judged = classify(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
    return judged.select("row.doc_id", "row.source", "row.lang", "log_odds", "site_prior", "posterior",
                         (F.col("posterior") >= LEAST_POSTERIOR).alias("kept"))
