"""Byte-level BPE over whole batches of texts, in numpy.

Texts are cut into pre-tokens by character class, equal pre-tokens are encoded
once per batch, and all of them are merged together: each round replaces, in
every pre-token at once, all occurrences of that pre-token's lowest-ranked pair.
Merging all occurrences together gives the same symbols as merging them one by
one, because a merge never creates a pair that ranks before it.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
import regex

from tocweave.llm.ragged import hash_spans, ranges, text_bytes

LETTER, NUMBER, SPACE, OTHER = 0, 1, 2, 3
# Endings that an apostrophe splits off as a pre-token of their own.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
NO_RANK = np.int32(2**31 - 1)


@functools.cache
def _character_classes() -> np.ndarray:
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            classes[ord(every[run.start()]) : ord(every[run.end() - 1]) + 1] = kind
    classes[0xD800:0xE000] = OTHER
    return classes


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _code_points(data: np.ndarray, leads: np.ndarray) -> np.ndarray:
    first = data[leads].astype(np.int32)
    wide = np.flatnonzero(first >= 0x80)
    at, lead = leads[wide], first[wide]
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    point = lead & (0x7F >> size)
    for k in (1, 2, 3):
        more = size > k
        point[more] = (point[more] << 6) | (data[at[more] + k] & 0x3F)
    first[wide] = point
    return first


class PairTable:
    """Rank and merged symbol of each mergeable pair, looked up for whole arrays."""

    BITS = 20

    def __init__(self, left: np.ndarray, right: np.ndarray):
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        ranks = np.arange(len(keys), dtype=np.int32)
        self.levels = []
        seed = 0x9E3779B97F4A7C15
        while len(keys):  # pairs that share a slot move on to a table with another multiplier
            slots = self._slots(keys, np.uint64(seed))
            table, rank = np.full(1 << self.BITS, 2**64 - 1, np.uint64), np.full(1 << self.BITS, NO_RANK)
            table[slots], rank[slots] = keys, ranks
            self.levels.append((np.uint64(seed), table, rank))
            missed = table[slots] != keys
            keys, ranks = keys[missed], ranks[missed]
            seed = seed * 0xD1342543DE82EF95 % 2**64 | 1

    def _slots(self, keys: np.ndarray, seed: np.uint64) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(29))) * seed) >> np.uint64(64 - self.BITS)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        found = np.full(len(keys), NO_RANK)
        for seed, table, rank in self.levels:
            slots = self._slots(keys, seed)
            hit = table[slots] == keys
            found[hit] = rank[slots[hit]]
        return found


class ByteBPE:
    """Encodes texts as the tokenizer file does, without begin, end or added tokens.

    The strings of special tokens inside a text count as those tokens, which is
    the file's default.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.pairs = PairTable(*(np.array([vocabulary[p[k]] for p in pairs]) for k in (0, 1)))
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        self.byte_ids = np.zeros(256, np.int32)
        for symbol, byte in _byte_symbols().items():
            self.byte_ids[byte] = vocabulary[symbol]
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        if not self.special:
            return []
        raw = data.tobytes()
        pattern = regex.compile(b"|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
        spans = []
        if any(s in raw for s in self.special):
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                spans += [(m.start(), m.end(), self.special[m[0]]) for m in pattern.finditer(raw, a, b)]
        return spans

    def _pre_tokens(self, data: np.ndarray, breaks: np.ndarray) -> np.ndarray:
        """Byte positions where pre-tokens start; no pre-token spans a break."""
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        n = len(leads)
        points = _code_points(data, leads)
        kinds = _character_classes()[points]
        first = np.zeros(n + 1, bool)
        first[np.searchsorted(leads, breaks)] = True
        first[n] = True
        changed = np.ones(n, bool)
        changed[1:] = (kinds[1:] != kinds[:-1]) | first[1:n]
        starts = changed.copy()
        # White space before other text: its last character stands alone, and a
        # plain blank joins the text behind it.
        text_run = np.flatnonzero(changed & (kinds != SPACE) & ~first[:n])
        after_space = text_run[kinds[text_run - 1] == SPACE]
        starts[after_space - 1] = True
        joined = after_space[points[after_space - 1] == 0x20]
        starts[joined] = False
        # An apostrophe that starts a pre-token splits off a contraction.
        quotes = np.flatnonzero((points == 0x27) & starts)
        for ending in CONTRACTIONS:
            if not len(quotes):
                break
            size = len(ending)
            fits = quotes[quotes + size < n]
            for k, letter in enumerate(ending, 1):
                fits = fits[(points[fits + k] == ord(letter)) & ~first[fits + k]]
            starts[fits + 1] = False
            rest = fits + size + 1
            rest = rest[rest < n]
            starts[rest] |= kinds[rest] == LETTER
            quotes = np.setdiff1d(quotes, fits, assume_unique=True)
        return leads[starts]

    def _merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(symbols, their number per row) once no pair of any row can be merged."""
        symbols = self.byte_ids[data[ranges(starts, lengths)]]
        rows = np.arange(len(starts))
        sizes = lengths.astype(np.int64)
        done_rows, done_sizes, done_symbols = [], [], []
        ranks = np.full(len(symbols), NO_RANK)
        ranks[:-1] = self.pairs.ranks(symbols[:-1], symbols[1:])
        ranks[np.cumsum(sizes) - 1] = NO_RANK
        while len(rows):
            ends = np.cumsum(sizes)
            lowest = np.minimum.reduceat(ranks, ends - sizes)
            live = lowest != NO_RANK
            if not live.all():
                out = np.repeat(~live, sizes)
                done_rows.append(rows[~live])
                done_sizes.append(sizes[~live])
                done_symbols.append(symbols[out])
                symbols, ranks = symbols[~out], ranks[~out]
                rows, sizes, lowest = rows[live], sizes[live], lowest[live]
                if not len(rows):
                    break
            chosen = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # In a run such as "aaa" pairs overlap: every second one is merged, from the left.
            new_run = np.ones(len(chosen), bool)
            new_run[1:] = np.diff(chosen) != 1
            if not new_run.all():
                order = np.arange(len(chosen))
                chosen = chosen[(order - np.maximum.accumulate(np.where(new_run, order, 0))) % 2 == 0]
            symbols[chosen] = self.merged[ranks[chosen]]
            keep = np.ones(len(symbols), bool)
            keep[chosen + 1] = False
            sizes = np.add.reduceat(keep, np.cumsum(sizes) - sizes, dtype=np.int64)
            symbols, ranks = symbols[keep], ranks[keep]
            # Only the pairs on both sides of a merged symbol have changed.
            merged = np.cumsum(keep)[chosen] - 1
            for left in (merged[merged + 1 < len(symbols)], merged[merged > 0] - 1):
                ranks[left] = self.pairs.ranks(symbols[left], symbols[left + 1])
            ranks[np.cumsum(sizes) - 1] = NO_RANK
        if not done_rows:
            return np.empty(0, np.int32), np.zeros(0, np.int64)
        rows, sizes = np.concatenate(done_rows), np.concatenate(done_sizes)
        symbols = np.concatenate(done_symbols)
        order = np.argsort(rows)
        return symbols[ranges((np.cumsum(sizes) - sizes)[order], sizes[order])], sizes[order]

    def _encoded(self, column: pa.Array):
        """Distinct pre-tokens' symbols and sizes, the distinct one at each place, places before each text."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.empty(0, np.int32), np.zeros(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
        special = self._special_spans(data, offsets)
        edges = np.array([p for s in special for p in s[:2]], np.int64)
        breaks = np.unique(np.concatenate([offsets, edges]))
        starts = self._pre_tokens(data, breaks[breaks < len(data)])
        if special:
            inside = np.searchsorted(edges, starts, "right") % 2 == 1
            starts = starts[~inside | np.isin(starts, edges[::2])]
        lengths = np.diff(starts, append=len(data))
        hashes = hash_spans(data, starts, lengths)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        symbols, sizes = self._merge(data, starts[first], lengths[first])
        if special:
            at = np.searchsorted(starts, edges[::2])
            which[at] = len(sizes) + np.arange(len(at))
            symbols = np.concatenate([symbols, np.array([s[2] for s in special], np.int32)])
            sizes = np.concatenate([sizes, np.ones(len(at), np.int64)])
        return symbols, sizes, which, np.searchsorted(starts, offsets)

    def count(self, column: pa.Array) -> np.ndarray:
        """Number of tokens of each text; a NULL text is empty."""
        _, sizes, which, places = self._encoded(column)
        before = np.concatenate([[0], np.cumsum(sizes[which])])
        return np.diff(before[places])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): text i has ids[offsets[i]:offsets[i + 1]]."""
        symbols, sizes, which, places = self._encoded(column)
        first = np.cumsum(sizes) - sizes
        ids = symbols[ranges(first[which], sizes[which])]
        return ids, np.concatenate([[0], np.cumsum(sizes[which])])[places]
