"""Exact copies, near copies and repeated lines against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurefold.llm import components, exact_dedup, line_dedup, ngram_join
from featurefold.llm.shared import words_of

DOCS = "doc_id long, text string, kept string, digest int"
ROWS = [(1, "one text", "a", 1), (5, "one text", "b", 2), (3, "other", None, None), (3, "other", None, None),
        (None, "one text", "c", 3), (7, None, "d", 4), (8, "", "e", 5), (None, "alone", "f", 6),
        (9, "word " * 50_000, "g", 7), (None, None, None, None)]


def _shingles(text: str) -> set[tuple[bytes, ...]]:
    w = words_of(text.encode())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def _similar(a: set, b: set) -> bool:
    return bool(a and b) and len(a & b) >= 0.8 * len(a | b) - 1e-9


@pytest.mark.parametrize("digest", [exact_dedup.sha256_text, lambda t: F.substring(t, 1, 1)])
def test_copies_are_told_apart_by_their_text(spark, digest):
    docs = spark.createDataFrame(ROWS, DOCS).repartition(4)
    got = sorted(((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept)
                  for r in exact_dedup.label_copies(docs, digest).collect()))
    assert got == [(0, 0, 1, True), (0, 5, 3, False), (0, 8, 3, False), (1, 5, 3, False), (3, 3, 2, False),
                   (3, 3, 2, True), (5, 5, 3, True), (7, 8, 3, False), (8, 8, 3, True), (9, 9, 1, True)]


def test_one_row_of_each_text_stays_whole(spark):
    docs = spark.createDataFrame(ROWS, DOCS).repartition(3)
    kept = exact_dedup.drop_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(map(str, kept.collect())) == sorted(
        map(str, spark.createDataFrame([ROWS[i] for i in (1, 2, 6, 7, 8)], DOCS).collect()))
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0 == exact_dedup.label_copies(docs.limit(0)).count()


def _varied(seed: int) -> list[str]:
    """Texts around the threshold: copies of three originals with up to four words changed."""
    rng = random.Random(seed)
    originals = [[rng.choice("abcdefgh") + str(rng.randint(0, 99)) for _ in range(60)] for _ in range(3)]
    texts = []
    for _ in range(60):
        words = list(rng.choice(originals))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"new{rng.randint(0, 999)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block", [512, 7])
def test_near_copies_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    texts = [*_varied(1), "short one", "Short, one!", "", None, "..."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [_shingles(t or "") for t in texts]
    root = list(range(len(texts)))
    links = [len({frozenset(b) for b in sets if b != a and _similar(a, b)}) for a in sets]
    for a, b in combinations(range(len(texts)), 2):
        if _similar(sets[a], sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = sorted((r.doc_id, r.class_id, r.n_links) for r in ngram_join.near_duplicates(docs).collect())
    assert got == [(i, root[i], links[i]) for i in range(len(texts))]
    if block == 7:
        assert sorted(r.doc_id for r in ngram_join.drop_near_duplicates(docs).collect()) == sorted(set(root))


def test_pairs_at_the_threshold_are_missed_as_rarely_as_stated():
    alike, step = ngram_join.SIMILARITY, ngram_join.STEP
    left, dropped = np.ones(1), 0.0  # the probability of each number of matches so far
    for least in ngram_join.least_matches().values():
        left = np.convolve(left, [comb(step, k) * alike**k * (1 - alike)**(step - k) for k in range(step + 1)])
        dropped += left[:least].sum()
        left[:least] = 0
    assert dropped < 1e-6
    assert dropped + (1 - alike**ngram_join.BAND_VALUES)**ngram_join.BANDS < 7.5e-5


def test_components_of_a_chain_and_an_empty_graph(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    edges = spark.createDataFrame(chain, "a long, b long")
    found = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}
    assert components.connected_components(edges.limit(0)).count() == 0


def _shuffled_links(seed: int) -> list[tuple[int, int]]:
    """A path through nodes in random order, and a few random links among other nodes."""
    rng = random.Random(seed)
    path = rng.sample(range(12), 12)
    return [*zip(path, path[1:]), *((rng.randrange(20, 40), rng.randrange(20, 40)) for _ in range(12))]


@pytest.mark.parametrize("links", [[(1, 5), (5, 4), (4, 3), (3, 2)], *map(_shuffled_links, range(4))])
def test_components_in_any_order_equal_union_find(spark, links):
    root = {node: node for link in links if link[0] != link[1] for node in link}
    for a, b in links:
        if a != b:
            low, high = sorted((root[a], root[b]))
            root = {node: low if r == high else r for node, r in root.items()}
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.root) for r in found) == sorted(root.items())


def test_repeated_lines_equal_brute_force(spark):
    lines = [*_varied(2)[:30], "same line", "same line", "", "..."]
    docs = [(i, "\n".join(lines[i * 4:i * 4 + 4])) for i in range(9)] + [(20, None), (21, "Same  LINE!")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    seen: list[set] = []
    want = {}
    for doc, text in docs:
        for number, line in enumerate((text or "").split("\n")):
            own = _shingles(line)
            if any(_similar(own, other) for other in seen):
                want.setdefault(doc, []).append(number)
            seen.append(own)
    assert {r.doc_id: r.removed for r in line_dedup.repeated_lines(frame).collect() if r.removed} == want
    clean = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame).collect()}
    assert clean == {d: t and "\n".join(x for i, x in enumerate(t.split("\n")) if i not in want.get(d, []))
                     for d, t in docs}
    plan = line_dedup.repeated_lines(frame)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
