"""Approximate queries stay within their stated error of the exact answers.

The exact answers come from the exact queries (themselves checked against
reference SQL): term_stats, word_counts, roc_auc.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sifter.operators import tfidf as TF
from sifter.plans import corpus, evaluation, features, sketches


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_approx_term_df_bounds(spark, data_dir):
    exact = {r.term: r.df for r in features.term_stats(spark, data_dir).collect()}
    est = {r.term: r.df_est for r in sketches.approx_term_df(spark, data_dir).collect()}
    assert est.keys() == exact.keys()
    pairs = sum(exact.values())
    within = sum(1 for t, df in exact.items() if df <= est[t] <= df + 0.001 * pairs)
    assert all(est[t] >= df for t, df in exact.items())
    assert within >= 0.99 * len(exact)


def test_approx_top_terms_bounds(spark, data_dir):
    cf = {r.term: r.cf for r in features.term_stats(spark, data_dir).collect()}
    got = {r.term: r.cf_est for r in sketches.approx_top_terms(spark, data_dir).collect()}
    k = min(1000, len(cf))
    assert len(got) == k
    c = sorted(cf.values(), reverse=True)[k - 1]
    for t, v in cf.items():
        if v >= 1.05 * c:
            assert t in got, t
    for t, e in got.items():
        assert cf[t] >= 0.95 * c
        assert abs(e - cf[t]) <= 0.05 * cf[t]


def test_approx_distinct_terms_within_two_percent(spark, data_dir):
    docs = corpus.ingest_posts(spark, data_dir)
    exact = {r.split: r.n for r in TF.ngram_counts(docs, 1, 2).groupBy("split")
             .agg(F.countDistinct("term").alias("n")).collect()}
    got = {r.split: r.n_terms_est for r in sketches.approx_distinct_terms(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for s, n in exact.items():
        assert abs(got[s] - n) <= 0.02 * n, (s, got[s], n)


def test_approx_word_count_quantiles_ranks(spark, data_dir):
    values = {}
    for r in corpus.word_counts(spark, data_dir).collect():
        values.setdefault(r.split, []).append(r.n_words)
    got = sketches.approx_word_count_quantiles(spark, data_dir).collect()
    assert {(r.split, r.q) for r in got} == {(s, q) for s in values for q in sketches.QUANTILES}
    for r in got:
        vs = sorted(values[r.split])
        n = len(vs)
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.n_words]
        assert ranks, (r.split, r.q)
        # Within q*n +- 0.01*n; for small n that window may hold no whole
        # rank, and then the exact quantile rank ceil(q*n) is the answer.
        assert any(abs(k - r.q * n) <= 0.01 * n + 1e-9 or k == math.ceil(r.q * n - 1e-9)
                   for k in ranks), (r.split, r.q, ranks, n)


def test_approx_roc_auc_close(spark, data_dir):
    exact = {r.run: r.auc for r in evaluation.roc_auc(spark, data_dir).collect()}
    got = {r.run: r.auc_est for r in sketches.approx_roc_auc(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for run, auc in exact.items():
        assert math.isclose(got[run], auc, abs_tol=0.005)
