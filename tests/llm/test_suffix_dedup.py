"""Removal of repeated byte strings against a brute-force version on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sifter.llm import suffix_dedup
from sifter.llm.suffix_dedup import cut_repeated_bytes, first_owners, suffix_array


def brute(rows, window):
    """Expected ``(id, kept, n_bytes, n_removed, spans)`` of each row."""
    first = {}
    for i, t in rows:
        b = (t or "").encode()
        for k in range(len(b) - window + 1):
            if i is not None:
                first[b[k:k + window]] = min(first.get(b[k:k + window], i), i)
    out = []
    for i, t in rows:
        b = (t or "").encode()
        gone = [False] * (len(b) + 1)
        for k in range(len(b) - window + 1):
            if i is not None and first[b[k:k + window]] < i:
                gone[k:k + window] = [True] * window
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        out.append((i, bytes(x for x, g in zip(b, gone) if not g), len(b), sum(gone), spans))
    return out


def check(spark, rows, window=20):
    got = cut_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), window=window).collect()
    found = [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, len(r.removed)) for r in got]
    assert sorted(found, key=str) == sorted(brute(rows, window), key=str)


def made_up_texts(seed):
    rng = random.Random(seed)
    letters = "ab" if seed == 0 else "abcdé漢 \n\0"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(120))) for _ in range(40)]
    for _ in range(60):  # plant shared passages, some with an edit
        source, k = rng.choice(texts), rng.randrange(len(texts))
        at = rng.randrange(len(texts[k]) + 1)
        texts[k] = texts[k][:at] + source[rng.randrange(9):rng.randrange(1, 90)] + texts[k][at:]
    return [(i * 7 % 41, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", range(3))
def test_equals_brute_force(spark, seed):
    check(spark, made_up_texts(seed))


def test_crowded_anchors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_SORTED_PIECES", 2)
    check(spark, made_up_texts(1) + [(100 + i, f"{i} a line that very many texts have {i * i}") for i in range(30)])


def test_odd_rows(spark):
    passage = "a passage of more than twenty bytes"
    check(spark, [(1, None), (2, ""), (3, "short"), (4, passage), (4, passage), (None, passage), (5, passage),
                  (5, "another text under one id, " + passage), (7, "x" * 5000), (8, "x" * 3000), (9, passage * 2), (6, passage[:19])])


def test_empty_table_and_clashing_columns(spark):
    assert cut_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(1, "abcabc", 5, "x"), (2, "xabc", 6, None)], "doc_id long, text string, KEPT int, anchor string")
    got = {r.doc_id: r for r in cut_repeated_bytes(docs, window=3).collect()}
    assert (bytes(got[2].kept), got[2].anchor, [tuple(s) for s in got[2].removed]) == (b"x", None, [(1, 3)])
    assert "KEPT" not in cut_repeated_bytes(docs).columns


def test_suffixes_come_in_order():
    rng = random.Random(5)
    for _ in range(300):
        s = [rng.randrange(rng.choice([2, 4, 257])) for _ in range(rng.randrange(50))] + [0]
        assert suffix_array(np.array(s), len(s), np.ones(len(s), dtype=bool)).tolist() == sorted(range(len(s)), key=lambda k: s[k:])
    piece, first = first_owners([b"abcd", b"", b"bcd", b"xbc"], np.array([3, 9, 1, 2]), 2)
    assert list(zip(piece.tolist(), first.tolist())) == [(0, 3), (0, 1), (0, 1), (2, 1), (2, 1), (3, 2), (3, 1)]
