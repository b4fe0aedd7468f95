"""Periodic runs against a brute-force search, on words made up for the tests."""

from __future__ import annotations

import hashlib
import random

from featurefold.llm import periodic_runs


def brute_force_runs(words: list) -> list[tuple[int, int, int]]:
    """Maximal stretches (start, length, smallest period) that repeat four times and have six words."""
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smaller = any(all(words[k] == words[k + p] for k in range(at, end + period - p)) for p in range(1, period))
            if end > at and length >= max(6, 4 * period) and not smaller:
                found.append((at, length, period))
            at = max(end, at + 1)
    return sorted(found)


def made_up_texts(rng: random.Random, n: int) -> list[list[bytes]]:
    texts = []
    for _ in range(n):
        letters = rng.choice([1, 2, 3, 5])
        words = [rng.randrange(letters) for _ in range(rng.randint(0, 60))]
        repeated = [rng.randrange(letters) for _ in range(rng.randint(1, 9))] * 9
        at = rng.randint(0, len(words))
        words[at:at] = repeated[:rng.randint(0, len(repeated))]
        texts.append([b"w%d" % w for w in words])
    return texts


def test_runs_equal_brute_force():
    texts = made_up_texts(random.Random(3), 2500)
    for words, runs in zip(texts, periodic_runs.runs_of(texts)):
        assert runs == brute_force_runs(words), words


def test_report_and_collapsed_texts(spark):
    rng = random.Random(5)
    texts = [" \t".join(w.decode() for w in words) for words in made_up_texts(rng, 300)]
    texts += [None, "", " \n ", "a\xa0b " * 7, "long loop " * 40_000, texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in periodic_runs.runs_report(docs.repartition(3)).collect()}
    collapsed = periodic_runs.collapse_runs(docs)
    assert collapsed.columns == docs.columns
    after = {r.doc_id: r.text for r in collapsed.collect()}
    assert len(rows) == len(after) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, 80_000, 2)] if i == 304 else brute_force_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(rows[i])[1:] == (
            len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())
        assert after[i] == (kept.decode() if runs else text)
    assert periodic_runs.runs_report(docs.limit(0)).count() == 0
