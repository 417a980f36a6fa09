"""TF-IDF feature queries: tokens, n-gram counts, vocabulary, idf, weights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.functions.text import tokens
from sifter.operators import tfidf as T
from sifter.plans.corpus import clean_posts

DEFAULT = T.TfidfParams(ngram_lo=1, ngram_hi=2, min_df=5, max_features=10000)


def train_docs(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("split") == "train")


def doc_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase word tokens of every document, in text order."""
    return clean_posts(spark, data_dir).select("split", "post_id", tokens("text").alias("tokens"))


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency of every word 1- and 2-gram of every document."""
    return T.ngram_counts(clean_posts(spark, data_dir), 1, 2)


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document and corpus frequency of every term over train documents."""
    return T.corpus_stats(train_docs(clean_posts(spark, data_dir)), 1, 2)


def fit_default(spark: SparkSession, data_dir: str) -> tuple[T.TfidfModel, DataFrame]:
    docs = clean_posts(spark, data_dir)
    return T.TfidfFeaturizer(DEFAULT).fit(train_docs(docs)), docs


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms with df >= 5, the 10,000 of highest cf, indexed in code point order."""
    model, _ = fit_default(spark, data_dir)
    return model.vocabulary.select("term", "idx", "df", "cf")


def idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed idf of each vocabulary term."""
    model, _ = fit_default(spark, data_dir)
    return model.vocabulary.select("term", "idx", "idf")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sublinear, L2-normalised TF-IDF weights of all documents, fit on train."""
    model, docs = fit_default(spark, data_dir)
    return model.weights(docs)


def zero_vector_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents none of whose terms is in the vocabulary."""
    model, docs = fit_default(spark, data_dir)
    with_terms = model.raw_weights(docs).select(*T.DOC_KEY).distinct()
    return (docs.join(with_terms, T.DOC_KEY, "left_anti")
            .select("split", "post_id", F.size(tokens("text")).cast("int").alias("n_tokens")))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse vector (size, indices, values) per document, label kept."""
    model, docs = fit_default(spark, data_dir)
    return model.vectors(docs, keep=["label"]).select(
        "split", "post_id", "label", "size", "indices", "values")


SETTING = ["ngram_lo", "ngram_hi", "min_df", "max_features", "train_and_val"]


def vocabularies_for_settings(docs: DataFrame, settings: list[dict]) -> DataFrame:
    """The vocabulary of each feature setting, one row per (setting, term).

    The terms of all settings are counted at once, in train and, for a setting
    with ``train_and_val``, in train plus dev.
    """
    if not settings:
        return docs.sparkSession.createDataFrame([], "ngram_lo int, ngram_hi int, min_df int, "
                                                 "max_features int, train_and_val boolean, term string, "
                                                 "idx int, df bigint, cf bigint")
    fits = [(T.TfidfParams(*[s[k] for k in SETTING[:4]]), ("train", "dev") if s["train_and_val"] else ("train",))
            for s in settings]
    parts = [T.select_vocabulary(stats, s["min_df"], s["max_features"]).select(
                 *[F.lit(s[k]).alias(k) for k in SETTING], "term", "idx", "df", "cf")
             for s, stats in zip(settings, T.settings_stats(docs, fits))]
    return reduce(DataFrame.unionByName, parts).select(
        F.col("ngram_lo").cast("int"), F.col("ngram_hi").cast("int"), F.col("min_df").cast("int"),
        F.col("max_features").cast("int"), F.col("train_and_val").cast("boolean"), "term", "idx", "df", "cf")
