"""Operators checked on small hand-built rows against brute-force Python."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sifter.functions import scores as S
from sifter.functions import text as X
from sifter.operators import batching as B
from sifter.operators import early_stopping as ES
from sifter.operators import sketches as SK
from sifter.operators import tfidf as TF
from sifter.operators.ordering import with_running
from sifter.sources import tsv

# Odd texts: null, empty, blank, no-break and zero-width spaces, tabs and
# line breaks, decomposed accents, Devanagari, Chinese without spaces, emoji,
# quotes and backslashes.
TEXTS = [
    None, "", "   ", " \t\n", "Hello hello WORLD", "a b cc dd cc",
    "zero​width space", "café naïve", "नमस्ते दुनिया",
    "你好世界", "emoji \U0001F600 ok_go 42 x", 'say "hi" \\ back\\slash',
    "line one\r\nline two\tend", "repeat repeat repeat",
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "post_id long, text string")


def test_word_count_matches_python_split(texts):
    got = {r.post_id: r.n for r in texts.select("post_id", X.word_count("text").alias("n")).collect()}
    for i, t in enumerate(TEXTS):
        assert got[i] == (len(t.split()) if t is not None else 0), repr(t)


def test_is_blank(texts):
    got = {r.post_id: r.b for r in texts.select("post_id", X.is_blank("text").alias("b")).collect()}
    for i, t in enumerate(TEXTS):
        if t is not None:
            assert got[i] == (t.strip() == ""), repr(t)


def brute_terms(t: str, lo: int, hi: int) -> list[str]:
    toks = regex.findall(r"[\p{L}\p{N}_]{2,}", t.lower())
    out = []
    for n in range(lo, hi + 1):
        out += [" ".join(toks[i:i + n]) for i in range(len(toks) - n + 1)]
    return out


def test_ngram_counts_match_brute_force(texts):
    counts = TF.ngram_counts(texts.withColumn("split", F.lit("train")), 1, 3)
    got = {(r.post_id, r.term): r.tf for r in counts.collect()}
    want = {}
    for i, t in enumerate(TEXTS):
        for term in brute_terms(t or "", 1, 3):
            want[(i, term)] = want.get((i, term), 0) + 1
    assert got == want


def test_term_stats_and_vocabulary(spark):
    docs = spark.createDataFrame(
        [("train", 1, "aa bb aa"), ("train", 2, "aa cc"), ("train", 3, "bb bb bb"),
         ("train", 4, None)], "split string, post_id long, text string")
    stats = {r.term: (r.df, r.cf) for r in TF.term_stats(TF.ngram_counts(docs, 1, 1)).collect()}
    assert stats == {"aa": (2, 3), "bb": (2, 4), "cc": (1, 1)}
    vocab = TF.select_vocabulary(TF.term_stats(TF.ngram_counts(docs, 1, 1)), 2, 1).collect()
    assert [(r.term, r.idx) for r in vocab] == [("bb", 0)]


def test_tfidf_vectors_are_unit_length(spark):
    docs = spark.createDataFrame(
        [("train", i, t) for i, t in enumerate(["aa bb", "aa cc dd", "bb bb cc", "zz"])],
        "split string, post_id long, text string")
    model = TF.TfidfFeaturizer(TF.TfidfParams(1, 1, 1, None)).fit(docs)
    w = model.weights(docs).groupBy("post_id").agg(F.sum(F.col("weight") ** 2).alias("n2"))
    for r in w.collect():
        assert abs(r.n2 - 1.0) < 1e-9


def test_argmax_first_on_ties_and_softmax(spark):
    rows = [([1.0, 1.0],), ([0.0, 2.0],), ([3.0, -1.0],), ([1000.0, -1000.0],)]
    df = spark.createDataFrame(rows, "logits array<double>")
    out = df.select("logits", S.argmax("logits").alias("k"), S.softmax("logits").alias("p"),
                    S.prob_of("logits").alias("p1"), S.cross_entropy("logits", F.lit(1)).alias("ce"))
    for r in out.collect():
        z = np.array(r.logits)
        assert r.k == int(np.argmax(z))
        e = np.exp(z - z.max())
        p = e / e.sum()
        assert np.allclose(r.p, p) and math.isclose(r.p1, p[1], abs_tol=1e-12)
        assert math.isclose(r.ce, -(z[1] - z.max() - math.log(e.sum())), rel_tol=1e-9)


def brute_early_stop(losses, patience):
    best, counter, rows = None, 0, []
    for v in losses:
        finite = v is not None and math.isfinite(v)
        improved = finite and (best is None or v < best)
        if improved:
            best, counter = v, 0
        else:
            counter += 1
        rows.append((improved, counter, counter >= patience))
    return rows


def test_early_stop_trace_matches_loop(spark):
    nan, inf = float("nan"), float("inf")
    series = {"r1": [0.9, 0.8, 0.85, 0.8, 0.7, 0.9, 0.95, 0.99],
              "r2": [nan, 0.5, nan, inf, 0.5, 0.4],
              "r3": [None, None, 0.3]}
    rows = [(run, "train", e + 1, v, 2) for run, vs in series.items() for e, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "run string, phase string, epoch int, val_loss double, patience int")
    got = {(r.run, r.epoch): (r.improved, r.counter, r.stopped) for r in ES.trace(df).collect()}
    for run, vs in series.items():
        for e, want in enumerate(brute_early_stop(vs, 2)):
            assert got[(run, e + 1)] == want, (run, e + 1)


def test_with_running_positions_are_exact(spark):
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 50, size=500)
    df = spark.createDataFrame([(int(i), "a" if i % 3 else "b", int(k)) for i, k in enumerate(keys)],
                               "id long, g string, k long")
    out = with_running(df, ["g"], ["k", "id"], values={"ksum": F.col("k")}).collect()
    for g in ("a", "b"):
        mine = sorted((r for r in out if r.g == g), key=lambda r: (r.k, r.id))
        run = 0
        for pos, r in enumerate(mine):
            assert r.pos == pos and r.ksum == run
            run += r.k


def test_file_order_holds_for_line_numbers_above_32_bits(spark):
    docs = spark.createDataFrame([("train", 0, 2**33, 1), ("train", 1, 1, 2), ("train", 1, 2**34, 3), ("train", 2, 5, 4)],
                                 "split string, shard int, line_no long, post_id long")
    got = B.assign_batches(docs, batch_size=2).orderBy("post_id").collect()
    assert [(r.batch_id, r.pos) for r in got] == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_batches_and_padding(spark):
    docs = spark.createDataFrame([("train", s, n, n) for s in (0, 1) for n in range(1, 8)],
                                 "split string, shard int, line_no long, post_id long")
    got = B.assign_batches(docs, batch_size=3).collect()
    order = sorted(got, key=lambda r: (r.shard, r.line_no))
    for i, r in enumerate(order):
        assert (r.batch_id, r.pos) == (i // 3, i % 3)
    rows = spark.createDataFrame([(0, [1, 2, 3], [1, 1, 1]), (0, [1], [1]), (1, [5, 6], [1, 1])],
                                 "batch_id long, input_ids array<int>, attention_mask array<int>")
    padded = B.pad_batches(rows, []).collect()
    widths = {r.batch_id: {len(r.input_ids)} for r in padded}
    assert widths == {0: {3}, 1: {2}}
    assert sorted(r.attention_mask for r in padded if r.batch_id == 0) == [[1, 0, 0], [1, 1, 1]]


def test_shuffled_batches_repeatable_and_complete(spark):
    docs = spark.createDataFrame([(i,) for i in range(40)], "post_id long")
    a = B.shuffled_batches(docs, seed=7, epochs=2, batch_size=8).collect()
    b = B.shuffled_batches(docs, seed=7, epochs=2, batch_size=8).collect()
    assert sorted(a) == sorted(b)
    for e in (1, 2):
        mine = [r for r in a if r.epoch == e]
        assert sorted(r.post_id for r in mine) == list(range(40))
        assert sorted((r.batch_id, r.pos) for r in mine) == [(i // 8, i % 8) for i in range(40)]
    first = [r.post_id for r in sorted(a, key=lambda r: (r.epoch, r.batch_id, r.pos)) if r.epoch == 1]
    second = [r.post_id for r in sorted(a, key=lambda r: (r.epoch, r.batch_id, r.pos)) if r.epoch == 2]
    assert first != second


def test_count_min_sketch_never_underestimates(spark):
    rng = np.random.default_rng(11)
    items = [f"t{int(k)}" for k in rng.zipf(1.5, size=3000) if k < 10_000]
    df = spark.createDataFrame([(t,) for t in items], "term string")
    depth, width = SK.cms_shape(0.01, 0.01)
    sketch = SK.count_min_sketch(df, "term", depth, width)
    est = df.distinct().select("term", SK.cms_estimate(sketch, "term", depth, width).alias("e"))
    true = {}
    for t in items:
        true[t] = true.get(t, 0) + 1
    for r in est.collect():
        assert true[r.term] <= r.e <= true[r.term] + math.e / width * len(items) * 3


def test_histogram_auc_close_to_exact(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        label = int(rng.random() < 0.3)
        z = float(rng.normal(1.0 if label else -0.5))
        rows.append(("r", label, [0.0, z]))
    df = spark.createDataFrame(rows, "run string, label int, logits array<double>")
    got = SK.score_histogram_auc(df, ["run"]).first().auc_est
    pos = [r[2][1] for r in rows if r[1] == 1]
    neg = [r[2][1] for r in rows if r[1] == 0]
    exact = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(got - exact) < 1e-3


def test_tsv_round_trip_keeps_quotes_and_backslashes(spark):
    rows = [(1, 'a "quoted" word', 1, "train"), (2, "back\\slash\\", 0, "dev"),
            (3, "tab\there\r\nnext", 1, "train"), (4, "", 0, "dev"), (5, "NA", 1, "train")]
    df = spark.createDataFrame(rows, tsv.UNION_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="sifter-tsv-"), "out")
    tsv.write_tsv(df, path)
    back = {r.post_id: r for r in tsv.read_tsv(spark, path, tsv.UNION_SCHEMA).collect()}
    assert back[1].text == 'a "quoted" word' and back[2].text == "back\\slash\\"
    assert back[3].text == "tab here next"
    assert back[5].text == "NA" and back[5].label == 1
    assert back[4].text in ("", None)


def test_uncapped_vocabulary_index_is_byte_order_rank(spark, texts):
    counts = TF.ngram_counts(texts.withColumn("split", F.lit("train")), 1, 2)
    vocab = TF.select_vocabulary(TF.term_stats(counts), 1, None).collect()
    ordered = sorted((r.term for r in vocab), key=lambda t: t.encode("utf-8"))
    assert {r.term: r.idx for r in vocab} == {t: i for i, t in enumerate(ordered)}


def test_vector_of_a_document_needs_no_other_row(spark):
    docs = spark.createDataFrame([(1, "aa bb aa"), (2, "bb cc"), (2, "aa"), (3, None)], "post_id long, text string")
    model = TF.TfidfFeaturizer(TF.TfidfParams(1, 1, 1, 10)).fit(docs, ["post_id"])
    found = model.vectors(docs, ["post_id"])
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.post_id, r.indices) for r in found.collect()) == [(1, [0, 1]), (2, [0]), (2, [1, 2]), (3, [])]


def test_statistics_of_a_batch_hold_each_term_once(spark):
    docs = spark.createDataFrame([(i, i % 2, "red fox red fox" if i % 3 else "") for i in range(60)], "post_id long, part int, text string") \
        .withColumn("split", F.lit("train")).coalesce(1)
    found = TF.partial_stats(docs, 1, 2, "part").collect()
    assert len(found) == 8  # two parts with four terms each, in one batch
    want = TF.term_stats(TF.ngram_counts(docs, 1, 2)).select("term", "df", "cf").collect()
    assert sorted(TF.corpus_stats(docs, 1, 2).collect()) == sorted(want)


def test_models_without_a_part_equal_fits_on_the_rest(spark):
    docs = spark.createDataFrame([(i, i % 3, f"word{i % 5} word{i % 7} common") for i in range(40)], "post_id long, part int, text string") \
        .withColumn("split", F.lit("train"))
    fitter = TF.TfidfFeaturizer(TF.TfidfParams(1, 2, 2, 9))
    for part, model in enumerate(fitter.fit_without_each(docs, "part", 3)):
        alone = fitter.fit(docs.where(F.col("part") != part))
        assert sorted(model.vocabulary.collect()) == sorted(alone.vocabulary.collect())
        assert model.n_docs == alone.n_docs
        both = docs.select("post_id", TF.entries([alone, model], "text").alias("v")).collect()
        assert all(r.v[0] == r.v[1] for r in both) and any(r.v[0] for r in both)
