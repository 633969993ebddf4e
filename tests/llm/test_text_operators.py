"""Token counts, packing, decontamination, repeated text and SimHash groups against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tocweave.llm.bpe import ByteBPE
from tocweave.llm.decontamination import find_benchmark_passages
from tocweave.llm.packing import pack_documents
from tocweave.llm.repeated_text import decoded, multikey_order, remove_repeated_text
from tocweave.llm.simhash import codeword_keys, simhash_groups
from tocweave.llm.token_counts import count_tokens, default_tokenizer

SCHEMA = "doc_id long, text string, n_tokens string, removed string"


def made_up_texts() -> list[tuple]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé漢 ", k=rng.randint(1, 7)))
    passage = " ".join(word() for _ in range(80))
    texts = [None, "", " ", "\n\t", "one", "A b", "x" * 900, "ab" * 700, passage, passage, "é" + passage + "!", "it's 'S"]
    texts += ["<|endoftext|> don't  stop\n\n 1½² ", passage[40:400] + passage[:300]]
    for _ in range(40):
        own = [word() for _ in range(rng.randint(1, 250))]
        at = rng.randrange(len(own))
        texts.append(" ".join(own[:at]) + rng.choice(["", passage[rng.randrange(99) :]]) + " ".join(own[at:]))
    texts.append(" ".join(word() for _ in range(30_000)))  # a very long one
    rows = [(k, t, "old", "old") for k, t in enumerate(texts)]
    return [*rows, rows[8]]  # and a row given twice


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def test_encoder_agrees_with_the_tokenizer_library(library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(" \n\t'sterld1²é.漢<|", k=rng.randint(0, 40))) for _ in range(5000)]
    texts += ["<|endoftext|><|endoftext|>x", "a  b   ", "''s we'll'd", "a" * 500]
    import pyarrow as pa

    ids, offsets = ByteBPE(default_tokenizer()).encode(pa.array(texts))
    got = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_token_counts(docs, library):
    for row in count_tokens(docs, default_tokenizer(), limit=100).collect():
        want = len(library.encode(row.text or "", add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((row.text or "").encode()), want, want > 100)


def test_packing_covers_every_token_once_without_padding(docs, library):
    rows = docs.distinct().select("doc_id", "text").collect()
    want = {r.doc_id: [*library.encode(r.text or "", add_special_tokens=False).ids, 1] for r in rows}
    got, sequences = defaultdict(dict), defaultdict(list)
    for p in pack_documents(docs.distinct(), default_tokenizer(), length=256, open_windows=4).collect():
        assert p.ids == want[p.doc_id][p.start : p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and p.doc_tokens == len(want[p.doc_id])
        got[p.doc_id][p.start] = p.ids
        sequences[p.sequence_id].append((p.offset, p.length))
    assert {k: [x for s in sorted(v) for x in v[s]] for k, v in got.items()} == want
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_benchmark_passages(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(30)]
    items = [(k, " ".join(rng.choices(words, k=n))) for k, n in enumerate([12, 10, 30, 15, 3, 1])]
    items += [(6, None), (7, " -- "), (8, "W1, w2 w3"), (8, "W1, w2 w3")]
    texts = [None, "", "!"] + [" ".join(rng.choices(words, k=60)) for _ in range(30)]
    texts += [f"so {items[k % 6][1].upper()}. {texts[k + 3]}" for k in range(12)] + ["w1 " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").lower())
    for row in find_benchmark_passages(docs, benchmark).collect():
        own, hit, found = split(row.text), set(), set()
        for k, item in items:
            size = min(10, len(item := split(item)))
            windows = {tuple(item[a : a + size]) for a in range(len(item) - size + 1)} if size else set()
            for a in range(len(own) - size + 1):
                if tuple(own[a : a + size]) in windows:
                    hit |= set(range(a, a + size))
                    found.add(str(k))
        assert row.n_words == len(own) and set(row["items"]) == found
        assert {x for s in row.hits for x in range(s.start, s.end)} == hit


def test_multikey_order():
    rng = np.random.default_rng(0)
    tokens = [rng.integers(0, 4, 300) for _ in range(3)]
    order = multikey_order(tokens)
    rows = np.stack([t[order] for t in tokens], axis=1).tolist()
    assert rows == sorted(rows)


def test_repeated_text(docs):
    texts = [(r.text or "").encode() for r in docs.collect()]
    seen = Counter(t[a : a + 200] for t in texts for a in range(len(t) - 199))
    lost = 0
    for row in remove_repeated_text(docs).withColumn("shown", decoded("kept")).collect():
        text, covered = (row.text or "").encode(), set()
        for a in range(len(text) - 199):
            if seen[text[a : a + 200]] > 1:
                covered |= set(range(a, a + 200))
        assert {x for s in row.removed for x in range(s.start, s.end)} == covered
        assert bytes(row.kept) == bytes(b for k, b in enumerate(text) if k not in covered)
        assert row.shown == bytes(row.kept).decode("utf-8", "ignore")
        lost += len(covered)
    assert lost > 5000


def test_codewords_meet_within_two_bits():
    rng = np.random.default_rng(0)
    words, flips = rng.integers(0, 1 << 23, 4000), 1 << rng.integers(0, 23, (2, 4000))
    near = words ^ flips[0] ^ flips[1]
    assert all(set(a) & set(b) for a, b in zip(codeword_keys(words).tolist(), codeword_keys(near).tolist(), strict=True))


def test_simhash_groups(spark):
    rng = random.Random(3)
    texts = [None, "", " \t", "one", "One", "a b c"]
    for _ in range(60):
        words = [f"v{rng.randrange(9**5)}" for _ in range(rng.randint(50, 150))]
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 1, 1, 20])):
            changed = list(words)
            changed[rng.randrange(len(words))] = "other"
            texts.append("\n".join(changed).upper())
    docs = spark.createDataFrame([*enumerate(texts), (None, "one")], "doc_id long, text string")

    def fingerprint(text: str | None) -> int:
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        shingles = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        new = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
        if new == group:
            break
        group = new
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}
    assert got.pop(None)[1] == 3
    assert got == {k: (f"{p:016x}", group[k]) for k, p in enumerate(prints)}
    assert len(set(group)) < len(texts) - 20


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    path = default_tokenizer()
    assert os.path.exists(path)
    for result in (
        count_tokens(none, path),
        pack_documents(none, path),
        find_benchmark_passages(none, items),
        remove_repeated_text(none),
        simhash_groups(none),
    ):
        assert result.count() == 0
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_benchmark_passages(some, items).select(F.size("hits")).first()[0] == 0
