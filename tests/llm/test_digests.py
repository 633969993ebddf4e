"""Document fingerprints: entropies against a plain count, and likeness of edited texts. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from tocweave.llm import digests as D


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 9))) for _ in range(words))


def test_entropy_classes_equal_a_plain_count():
    rng = np.random.default_rng(1)
    data = np.concatenate([rng.integers(0, 4, D.BLOCK - 20), np.zeros(60), rng.integers(0, 256, 4000)]).astype(np.uint8)
    sums = np.cumsum(D._TERMS)
    got = D.entropy_classes(data)
    assert len(got) == len(data) - D.WINDOW + 1
    for k in [*range(100), *range(D.BLOCK - 60, D.BLOCK + 80), len(got) - 1]:
        assert got[k] == sums[np.bincount(data[k : k + D.WINDOW])].sum() >> 6


def test_likeness_follows_shared_text(spark):
    rng = random.Random(2)
    rows = []
    for k, words in enumerate([30, 80, 300, 3000, 40_000]):
        text, other = made_up_text(rng, words), made_up_text(rng, words)
        cut = 2 * len(text) // 3
        rows.append((k, text, text[:cut] + other[cut:], other))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    of = D.fingerprint(D.rarity_ranks(docs))
    prints = docs.select("doc_id", *[of(c).alias(c) for c in ("text", "edited", "other")])
    for row in prints.select(
        D.likeness("text", "text"), D.likeness("text", "edited"), D.likeness("edited", "text"), D.likeness("text", "other")
    ).collect():
        same, edited, back, other = row
        assert same == 1.0
        assert 0.4 < edited < 0.9 and abs(edited - back) < 1e-9
        assert other < 0.1


def test_odd_texts(spark):
    texts = [None, "", "short", "short", "-" * 5000, "-" * 5000, "é", "x" * 16, "y" * 17]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    ranks = D.rarity_ranks(docs)
    found = {r[0]: bytes(r[1]) for r in docs.select("doc_id", D.fingerprint(ranks)("text")).collect()}
    assert found[0] == found[1] == b""
    assert found[2] == found[3] and found[4] == found[5]
    assert len({found[k] for k in (2, 4, 6, 7, 8)}) == 5
    assert D.chain_likeness(b"", b"") == 1.0 and D.chain_likeness(b"", found[2]) == 0.0


def test_fingerprints_do_not_depend_on_neighbouring_texts(spark):
    rng = random.Random(4)
    texts = [made_up_text(rng, rng.randint(0, 400)) for _ in range(50)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    of = D.fingerprint(np.arange(D.CLASSES, dtype=np.uint8))
    together = dict(docs.coalesce(1).select("doc_id", of("text")).collect())
    assert together == dict(docs.repartition(50).select("doc_id", of("text")).collect())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(D.fingerprint(D.rarity_ranks(docs))("text")).count() == 0
