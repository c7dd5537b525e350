"""Hard negatives against a comparison of all pairs in Python's integers; all rows are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from feedlane.llm import negatives


@pytest.mark.parametrize("largest", [1, 300, 1 << 20, 1 << 28])
@pytest.mark.parametrize("n", [0, 1, 7, 50])
def test_packed_products_are_exact(largest, n):
    rng = np.random.default_rng(n)
    a, b = rng.integers(-largest, largest + 1, (9, 12)), rng.integers(-largest // 3, largest + 1, (n, 12))
    expected = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
    assert negatives.packed_products(a, b).tolist() == expected


def mined(rows, every, positives=5, count=10):
    """The definition, pair by pair."""
    good = {}
    for vec_id, label, x in rows:
        if label is not None and x is not None and all(c is not None and math.isfinite(c) for c in x):
            good[vec_id] = label, [math.floor(256 * c) for c in x]
    out = set()
    for anchor, (label, v) in good.items():
        if anchor % every:
            continue
        scores = sorted((-sum(p * q for p, q in zip(v, w)), other, own == label)
                        for other, (own, w) in good.items() if other != anchor and len(w) == len(v))
        for p, positive, _ in [s for s in scores if s[2]][:positives]:
            fit = [(-n, other) for n, other, same in scores if not same and 30 * -p <= 100 * -n <= 90 * -p][:count]
            out |= {(anchor, positive, rank, other, -p, n) for rank, (n, other) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("block", [3, 4096])
def test_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", block)
    monkeypatch.setattr(negatives, "STEP", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(i % 4), [float(np.float32(x)) for x in centres[rng.integers(4)] / 3 + rng.normal(size=6) / 9]) for i in range(150)]
    rows += [(200 + i, i % 3, rows[i][2]) for i in range(12)]  # ties
    rows += [(300, None, rows[0][2]), (305, 1, None), (310, 1, [None] * 6), (315, 1, [math.nan] * 6), (320, 1, [math.inf] * 6),
             (325, 1, []), (330, 1, [1.0, 2.0]), (335, 2, [2.0, 1.0]), (340, 1, [0.0] * 6), rows[5], rows[5]]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, rank string")
    found = negatives.hard_negatives(df, "vec_id % 5 = 0").collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == mined(rows, 5)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert negatives.hard_negatives(df, "vec_id % 5 = 0").collect() == []
