"""Ranked search against scores computed for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from sifter.llm import lexical_search
from sifter.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n, words = len(counts), sum(size for *_, size in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in dict.fromkeys(items):
        found = []
        for doc, c, size in counts:
            m = 10 + 90 * size * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if t in c)
            found += [(-score, doc)] if score > 0 else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return out


def check(spark, docs, items, k=3):
    got = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                 spark.createDataFrame(items, "item_id long, text string"), k=k).collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute(docs, items, k), key=str)


@pytest.mark.parametrize("sent", [10_000, 3])
def test_equals_scores_of_all_documents(spark, monkeypatch, sent):
    monkeypatch.setattr(lexical_search, "MOST_SENT_TERMS", sent)
    monkeypatch.setattr(lexical_search, "BLOCK", 8)
    monkeypatch.setattr(lexical_search, "_ITEMS", 5)
    rng = random.Random(3)
    words = [f"W{int(rng.paretovariate(0.6)) % 400}" for _ in range(60_000)]  # made-up words, some very common
    docs = [(i * 7919 % 2003, " ".join(rng.choices(words, k=int(rng.paretovariate(0.8)) % 90))) for i in range(2003)]
    check(spark, docs, [(i, ", ".join(rng.choices(words, k=rng.randrange(1, 30)))) for i in range(12)])


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "!? \x7f"), (4, "É漢 x_y"), (5, "É漢 x_y"), (5, "É漢 x_y"), (None, "x"), (6, "X " * 9000), (7, "é a1-b")]
    check(spark, docs, [(1, "x"), (1, "x"), (1, "É漢"), (2, None), (3, ""), (4, "nowhere"), (None, "B A1 y")], k=4)
    assert search(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
