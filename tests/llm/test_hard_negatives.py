"""Hard negatives against a comparison of all pairs. All vectors are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tocweave.llm import hard_negatives as H

SCHEMA = "vec_id long, label string, embedding array<double>, score string"


def by_brute_force(rows, every):
    known = []
    for key, label, vector, _ in rows:
        if None not in (key, label, vector) and vector and all(x is not None and np.isfinite(x) for x in vector):
            scaled = [int(np.floor(256 * x)) for x in vector]
            if sum(x * x for x in scaled) < 2**62:
                known.append((key, label, scaled))
    found = Counter()
    for anchor, label, vector in known:
        if anchor % every:
            continue
        others = sorted(
            (-sum(x * y for x, y in zip(v, vector, strict=True)), key, other)
            for key, other, v in known
            if key != anchor and len(v) == len(vector)
        )
        for score, positive, _ in [o for o in others if o[2] == label][:5]:
            hard = [o for o in others if o[2] != label and 30 * -score <= 100 * -o[0] <= 90 * -score][:10]
            found.update((anchor, positive, k, o[1], -score, -o[0]) for k, o in enumerate(hard, start=1))
    return found


def made_up_vectors(count: int, scale: float = 1.0) -> list[tuple]:
    rng = np.random.default_rng(count)
    centers = rng.normal(size=(12, 6))
    rows = []
    for k in range(count):
        vector = centers[k % 12] + rng.normal(size=6) * (0.02 if k % 12 < 4 else 0.6)
        rows.append((k, str(k % 3), [float(x) for x in vector * scale], "old"))
    return rows


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_equals_the_comparison_of_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(H, "BLOCK_VALUES", 60)  # several blocks of anchors
    nan = float("nan")
    odd = [
        (None, "0", [1.0] * 6, "old"), (1000, None, [1.0] * 6, "old"), (1010, "1", None, "old"),
        (1020, "1", [], "old"), (1030, "1", [1.0, None, 1.0], "old"), (1040, "2", [nan] * 6, "old"),
        (1050, "0", [0.0] * 6, "old"), (1060, "0", [1.0, 2.0], "old"), (1061, "0", [1.0, 1.0], "old"),
        (1062, "1", [0.5, 0.5], "old"), (1070, "1", [1e300] * 6, "old"),
    ]
    rows = made_up_vectors(400, scale) + odd
    rows += [rows[3], rows[10], (10, "2", rows[11][2], "old")]  # repeated rows and a repeated id
    found = H.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    assert found.columns[:4] == ["anchor_id", "positive_id", "rank", "negative_id"]
    want = by_brute_force(rows, 10)
    assert want and Counter(tuple(r) for r in found.collect()) == want


def test_empty_table_gives_no_rows(spark):
    assert H.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_bounds_spare_rows_far_from_the_window():
    rng = np.random.default_rng(0)
    near = np.rint(rng.normal(size=(50, 8)) * 2 + 200)
    block = H.AnchorBlock.__new__(H.AnchorBlock)
    block.ids, block.vectors = np.arange(50), near
    block.labels = np.zeros(50, np.int64)
    block.parent, block.edge, block.levels = H.spanning_tree(near)
    rows = np.concatenate([near + 1, -near])
    scored = []
    exact = H.exact_scores
    H.exact_scores = lambda a, b: scored.append(len(b)) or exact(a, b)
    try:
        windows = H.Windows(np.full((50, 1), 0), np.full((50, 1), H.HIGHEST), 5, False)
        list(windows.candidates(block, np.arange(100, 200), np.ones(100, np.int64), rows))
    finally:
        H.exact_scores = exact
    assert scored[0] == 100 and set(scored[1:]) == {50}
