"""Approximate queries: sketches and summaries of fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.functions.text import terms, tokens, word_count
from sifter.operators import sketches as SK
from sifter.operators import tfidf as T
from sifter.plans.corpus import clean_posts
from sifter.sources import scores as S

QUANTILES = [0.5, 0.9, 0.95, 0.99]


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct 1- and 2-gram terms per split.

    ``rsd=0.01`` gives precision 14 (2^14 registers per split and task, a
    standard error of about 0.8%), so the estimate is within 2% of the true
    count with probability above 0.95. The input is the (document, term)
    pairs, so a term repeated inside a document is hashed once.
    """
    pairs = T.ngram_counts(clean_posts(spark, data_dir), 1, 2)
    return pairs.groupBy("split").agg(
        F.approx_count_distinct("term", rsd=0.01).cast("long").alias("n_terms_est"))


def approx_word_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-count quantiles 0.5/0.9/0.95/0.99 per split, rank error below 0.1%."""
    wc = clean_posts(spark, data_dir).select("split", word_count("text").alias("n"))
    q = wc.groupBy("split").agg(F.percentile_approx("n", QUANTILES, 10000).alias("v"))
    return q.select("split", F.posexplode("v").alias("i", "n_words")).select(
        "split", F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1)
        .alias("q"), F.col("n_words").cast("int"))


def _train_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = clean_posts(spark, data_dir).where(F.col("split") == "train")
    return T.ngram_counts(docs, 1, 2)


def approx_term_df(spark: SparkSession, data_dir: str, epsilon: float = 0.001,
                   delta: float = 0.005) -> DataFrame:
    """Count-min estimate of each train term's document frequency (never below it)."""
    pairs = _train_pairs(spark, data_dir)
    depth, width = SK.cms_shape(epsilon, delta)
    sketch = SK.count_min_sketch(pairs, "term", depth, width)
    return pairs.select("term").distinct().select(
        "term", SK.cms_estimate(sketch, "term", depth, width).cast("long").alias("df_est"))


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 1000,
                     candidates: int = 4, tracked: int = 200000) -> DataFrame:
    """About the k terms of highest corpus frequency.

    A frequent-items sketch over all train term occurrences proposes
    ``candidates x k`` terms; only those are then counted (a broadcast
    semi-join, pre-aggregated map-side), and the k highest are kept.
    """
    docs = clean_posts(spark, data_dir).where(F.col("split") == "train")
    occ = docs.select(F.explode(terms(tokens("text"), 1, 2)).alias("term"))
    top = occ.agg(F.expr(f"approx_top_k(term, {candidates * k}, {tracked})").alias("t"))
    cand = top.select(F.explode("t").alias("e")).select(F.col("e.item").alias("term"))
    counted = occ.join(F.broadcast(cand), "term", "left_semi").groupBy("term").agg(
        F.count(F.lit(1)).alias("cf_est"))
    return counted.orderBy(F.desc("cf_est"), F.asc("term")).limit(k)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run dev AUC from a histogram of logit margins."""
    rows = S.labelled(S.read_scores(spark, data_dir).where(F.col("split") == "dev"))
    return SK.score_histogram_auc(rows, ["run"])
