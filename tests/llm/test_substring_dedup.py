"""Passage removal against a brute-force version on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from sifter.llm.queries import passages_removed
from sifter.llm.substring_dedup import cut_repeats

WINDOW = 5


def brute(rows, window):
    """Expected ``(id, text, n_words, n_removed)`` of each row."""
    first = {}
    for i, t in rows:
        w = (t or "").encode().split()
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    out = []
    for i, t in rows:
        w = (t or "").encode().split()
        gone = set()
        for k in range(len(w) - window + 1):
            if i is not None and first[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        out.append((i, kept if gone else t, len(w), len(gone)))
    return out


def check(spark, rows, window=WINDOW):
    got = cut_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=window)
    order = lambda r: tuple(str(x) for x in r)
    found = sorted(((r.doc_id, r.text, r.n_words, r.n_removed) for r in got.collect()), key=order)
    assert found == sorted(brute(rows, window), key=order)


@pytest.mark.parametrize("seed", range(3))
def test_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "né", "漢字", "long-word"] if seed else ["x", "y"]
    texts = [[rng.choice(vocabulary) for _ in range(rng.randrange(40))] for _ in range(30)]
    for _ in range(40):  # plant shared passages with an edit here and there
        source, target = rng.choice(texts), rng.choice(texts)
        at = rng.randrange(len(target) + 1)
        target[at:at] = source[:rng.randrange(1, 25)]
        if rng.random() < 0.3 and target:
            target[rng.randrange(len(target))] = "edit"
    spaces = [" ", "  ", "\n", "\t", "\r\n"]
    rows = [(i * 7 % 31, "".join(w + rng.choice(spaces) for w in t)) for i, t in enumerate(texts)]
    check(spark, rows)


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(9))
    check(spark, [(1, None), (2, ""), (3, " \n "), (4, passage), (4, passage), (None, passage), (5, passage),
                  (5, "other text under one id " + passage), (6, "one word w0 w1 w2 w3"), (7, "same " * 300),
                  (8, "same " * 200), (9, passage + " " + passage)])


def test_empty_table_and_clashing_columns(spark):
    empty = cut_repeats(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.count() == 0
    docs = spark.createDataFrame([(1, "a b c", "x", 9, 8), (2, "a b c", None, 7, 6)],
                                 "doc_id long, text string, id string, N_WORDS int, runs int")
    got = {r.doc_id: r for r in cut_repeats(docs, window=3).collect()}
    assert (got[2].text, got[2].n_removed, got[2].runs, got[1].id) == ("", 3, 6, "x")
    assert [(s.at, s.n) for s in got[2].removed] == [(0, 3)]


def test_hash_of_kept_words(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(60))
    ends = ["", " ", " \x85", " \u2028", "\t\u2029", "\x85", " \n"]
    rows = [(1, passage), *((i, f" {i} {passage}\n last{end}") for i, end in enumerate(ends, 2)), (20, None), (21, " \x85")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passages_removed(spark, str(tmp_path)).collect()}
    want = {i: (n, gone, hashlib.sha256(b" ".join((kept if gone else t or "").encode().split())).hexdigest()) for i, kept, n, gone in brute(rows, 50)
            for t in [dict(rows)[i]]}
    assert got == want
