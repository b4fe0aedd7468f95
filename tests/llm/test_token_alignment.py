"""Token alignment against a plain walk over both token sequences."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from featurefold.llm import bpe, token_alignment

PIECES = ["'ll", " 's", "<|endoftext|>", "th", "ing", "   ", "\n", "　", "é", "中", "\U0001F600", "</s>", "<0x41>", "12",
          " a", "B", "word", " tokenizer", "\t", "\x00"]


def spans(ids: list[int], tokens) -> list[tuple[int, int, int]]:
    out, at = [], 0
    for i in ids:
        out.append((at, at + len(tokens(i)), i))
        at = out[-1][1]
    return out


def brute_force(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(f"{folder}/{bpe.VOCABULARY_FILE}")
    library.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=f"{folder}/{token_alignment.PIECE_FILE}")
    a_tokens = bpe.coder(bpe.default_vocabulary()).tokens
    b_tokens = token_alignment.PieceSide(token_alignment.default_pieces()).tokens
    rows, count, each = [], Counter(), []
    for text in texts:
        a = spans(library.encode(f" {text}", add_special_tokens=False).ids if text else [], a_tokens.get)
        b = spans(model.encode(text) if text else [], b_tokens.__getitem__)
        whole = f" {text}".encode()
        if any(b"".join(t(i) for *_, i in s) != whole for s, t in ((a, a_tokens.get), (b, b_tokens.__getitem__))):
            a = b = []
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        groups, last = [], 0
        for cut in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            groups.append("|".join(",".join(str(i) for _, e, i in side if last < e <= cut) for side in (a, b)))
            last = cut
        rows.append((len(a), len(b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
        count.update(links)
        each.append(links)
    best = Counter()
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    return [(*row, sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links)) for row, links in zip(rows, each)]


def test_report_equals_a_plain_walk(spark, scratch_dir, monkeypatch):
    rng = random.Random(6)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(400)] + [None, "", " ", "a▁b", "same", "same"]
    table = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pairs int")
    table.repartition(2).write.parquet(f"{scratch_dir}/documents.parquet")
    monkeypatch.setattr(token_alignment, "BYTES_AT_ONCE", 500)
    rows = token_alignment.alignment_report(spark, scratch_dir).collect()
    got = sorted((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in rows)
    assert got == sorted((i // 2, *row) for i, row in enumerate(brute_force(texts)))
    assert sum(r[1] == 0 for r in got) >= 3  # null, empty, and the text that reads back otherwise


def test_both_sides_encode_each_word_once(monkeypatch):
    aligner = token_alignment.Aligner(bpe.default_vocabulary(), token_alignment.default_pieces())
    seen = [[], []]
    for side, pieces in zip(aligner.sides, seen):
        monkeypatch.setattr(side.memory, "merged", lambda p, f=side.memory.merged, pieces=pieces: pieces.extend(p) or f(p))
    made = [aligner.align([b"one word and one more word "] * 20) for _ in range(2)]
    assert made[0]["groups_sha256"] == made[1]["groups_sha256"]
    assert all(len(pieces) == len(set(pieces)) for pieces in seen)
    assert sorted(seen[1]) == [b" ", b" and", b" more", b" one", b" word"]


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert token_alignment.alignment_report(spark, scratch_dir).count() == 0
