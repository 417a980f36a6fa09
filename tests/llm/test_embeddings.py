"""Embedding links and nearest neighbours against all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sifter.llm.embedding_dedup import near_duplicates
from sifter.llm.neighbour_graph import nearest

ODD = [(900, None, 1), (901, [0.0] * 8, 1), (902, [1.0, None] * 4, 1), (903, [float("nan")] * 8, 1), (904, [float("inf")] * 8, 1),
       (905, [1.0, 2.0, 3.0], 1), (906, [], 1)]
SCHEMA = "vec_id long, embedding array<double>, label int"


def made_up(n=240):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((n // 6, 8))
    x = np.repeat(centres, 6, axis=0) + rng.standard_normal((n, 8)) * rng.choice([0, 0.03, 0.2], (n, 1))
    return [(i, v.tolist(), [0, 1, None][i % 5 % 3]) for i, v in enumerate(x)]


def cosines(rows):
    x = np.array([v for _, v, _ in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


def test_links_and_components(spark):
    rows = made_up()
    near = cosines(rows) >= 0.98
    labels = [r[2] for r in rows]
    near &= np.array([[a == b and a is not None for a in labels] for b in labels])
    np.fill_diagonal(near, False)
    root = list(range(len(rows)))
    for _ in rows:
        root = [min([root[i], *(root[j] for j in np.flatnonzero(near[i]))]) for i in range(len(rows))]
    want = {i: (int(near[i].sum()), root[i]) for i in range(len(rows))} | {i: (0, i) for i, *_ in ODD}
    table = spark.createDataFrame(rows + ODD, SCHEMA).withColumn("links", F.lit("x"))
    for block_rows in (1024, 4):  # the second cuts buckets into blocks
        got = near_duplicates(table, block_rows=block_rows).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
        assert all(r.kept == (r.vec_id == r.component_id) for r in got) and len(got) == len(want)
    assert near_duplicates(table.limit(0)).count() == 0


def test_nearest(spark):
    rows = made_up()
    score = cosines(rows)
    got = nearest(spark.createDataFrame(rows + ODD, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    hits = 0
    for q in range(0, len(rows), 10):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - score[q, r.vec_id]) < 1e-12 and r.vec_id != q for r in own)
        best = sorted((s for i, s in enumerate(score[q]) if i != q), reverse=True)[:5]
        hits += sum(abs(a.score - b) < 1e-9 for a, b in zip(own, best))
    assert hits >= 0.95 * 5 * len(rows) / 10
    few = nearest(spark.createDataFrame(rows[:3], SCHEMA), F.lit(True)).collect()
    assert len(few) == 6
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
