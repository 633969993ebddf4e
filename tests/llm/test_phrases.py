"""Phrase collocations against a plain count. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tocweave.llm import phrases as P

SCHEMA = "lang string, text string, phrase string, rank int"


def by_brute_force(rows, least, top, longest=4):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = (text or "").translate({k: k + 32 for k in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {
            p[k : k + size]
            for p, a in candidates.items()
            for size in range(2, len(p))
            for k in range(len(p) - size + 1)
            if 100 * a >= 80 * f[p[k : k + size]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                parts = [(f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], start=1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return found


@pytest.mark.parametrize("dense", [P.DENSE_TILE, 50])
def test_equals_a_plain_count(spark, monkeypatch, dense):
    monkeypatch.setattr(P, "DENSE_TILE", dense)
    rng = random.Random(3)
    words = ["New", "york", "city", "é", "漢字", "a", "B", "the", "|", "x\x85y", "of", " "]
    rows = [(None, None, "old", 1), (None, "", "old", 1), ("en", " \t\n", "old", 1), ("en", "one", "old", 1)]
    for k in range(300):
        text = "".join(
            rng.choice(["New York city", "of the", *words]) + rng.choice([" ", " ", "  ", "\t", ", ", "\r\n", "."])
            for _ in range(rng.randint(1, 60))
        )
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), text, "old", 1))
    rows.append(("fr", "la vie en rose " * 20_000, "old", 1))  # a very long text
    rows.append(rows[9])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for least, top in [(5, 2000), (30, 7)]:
        got = [tuple(r) for r in P.mine_phrases(docs, least=least, top=top).collect()]
        assert sorted(got) == sorted(by_brute_force(rows, least, top))


def test_empty_table_gives_no_rows(spark):
    assert P.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_are_counted_alike_in_dense_and_sparse_tiles():
    rng = np.random.default_rng(0)
    left, right = (np.minimum(rng.zipf(1.3, 300_000), 5000) - 1 for _ in range(2))
    got = dict(zip(zip(*(c.tolist() for c in P.count_pairs(left, right)[:2]), strict=True), P.count_pairs(left, right)[2]))
    assert got == Counter(zip(left.tolist(), right.tolist(), strict=True))
