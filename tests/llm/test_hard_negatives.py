"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sifter.llm import hard_negatives
from sifter.llm.hard_negatives import cells_by_bound, mine


def brute(rows, anchors, k):
    whole = {i: ([math.floor(256 * x) for x in v], y) for i, v, y in rows
             if i is not None and y is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in anchors:
        if a not in whole:
            continue
        v, label = whole[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (w, other) in whole.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fits, 1)]
    return out


def check(spark, rows, every=10, k=3, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = mine(table, table.vec_id % every == 0, k=k, **options)
    want = brute(rows, sorted({i for i, *_ in rows if i is not None and i % every == 0}), k)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    return len(want)


@pytest.mark.parametrize("codes", [1, 5])
def test_equals_all_pairs(spark, monkeypatch, codes):
    monkeypatch.setattr(hard_negatives, "_BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "_GROUP_ANCHORS", 4)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 6] + rng.normal(size=8) * 0.7], int(rng.integers(6) if i % 5 == 0 else i % 6))
            for i in range(3000)]
    assert check(spark, rows, every=150, codes=codes) > 50


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5, 0.25], 1), (10, None, 1), (20, [1.0, None, 0.0], 1), (30, [nan, 0.0, 0.0], 2), (40, [inf, 0.0, 0.0], 2),
            (50, [0.0, 0.0, 0.0], 1), (60, [-1.0, -0.5, -0.2], 2), (1, [1.0, 0.5, 0.25], 1), (2, [1.0, 0.5, 0.25], 2), (3, [1.0, 0.5, 0.25], 2),
            (4, [0.9, 0.5, 0.2], None), (None, [1.0, 0.5, 0.2], 2), (5, [0.9, 0.5, 0.2], 3), (6, [], 3), (7, [0.0, 0.0, 0.0], 2)]
    check(spark, rows)
    table = spark.createDataFrame(rows + rows + [(8, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, mine(table, table.vec_id % 10 == 0, k=3).collect())) == sorted(brute(rows, range(0, 70, 10), 3))
    assert mine(table.limit(0), table.vec_id == 0).count() == 0


def test_cells_come_by_falling_bound():
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=7), rng.normal(size=5)
    got = list(cells_by_bound(a, b))
    assert sorted((i, j) for _, i, j in got) == [(i, j) for i in range(7) for j in range(5)]
    assert [s for s, *_ in got] == sorted((s for s, *_ in got), reverse=True)
