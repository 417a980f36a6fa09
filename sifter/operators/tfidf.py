"""Word n-gram TF-IDF as relational Spark operators.

Fit: tokens -> n-grams -> per-document term counts -> document and corpus
frequency per term -> keep terms with ``df >= min_df`` -> the
``max_features`` terms of highest corpus frequency (ties by term in code
point order) -> feature index = rank of the term in code point order ->
smoothed idf ``ln((1 + N) / (1 + df)) + 1``.

Transform: ``(1 + ln tf) * idf`` for each vocabulary term of a document,
divided by the document's L2 norm; unknown terms are ignored and a document
with none left is the zero vector.

Spark cuts the text into tokens, a small Arrow function counts the n-grams of a
batch of documents at once. So counting needs no shuffle; the only shuffle of the
fit adds up the terms of all batches. The vocabulary is bounded by
``max_features`` and is broadcast; a vector then needs nothing but its own
document.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.functions.text import tokens
from sifter.sources.tables import written

DOC_KEY = ["split", "post_id"]
# Above this many vocabulary rows the vocabulary is joined by a shuffle
# instead of a broadcast.
BROADCAST_VOCAB_LIMIT = 2_000_000
# Up to this many terms, each Python worker holds the whole vocabulary.
LOOKUP_LIMIT = 200_000


def count_terms(words: pa.Array, lo: int, hi: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of documents, and document, n-gram and count of each pair, documents in order.

    One space separates the ``words`` of a document.
    """
    lists = pc.split_pattern(pc.fill_null(words, ""), " ")
    flat, doc = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    coded, doc = flat.filter(pa.array(real)).dictionary_encode(), doc[real].astype(np.int64)
    word, known = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    width, gram, text, texts, pairs, before = max(len(known), 1), word, known, [], [], 0
    for n in range(1, hi + 1):
        at = np.flatnonzero(doc[:max(len(doc) - n + 1, 0)] == doc[n - 1:])  # words with which an n-gram starts
        if n > 1:
            found, distinct = pd.factorize(gram[at] * width + word[at + n - 1])
            text = pc.binary_join_element_wise(text.take(pa.array(distinct // width)), known.take(pa.array(distinct % width)), " ")
            gram = np.zeros(len(doc), np.int64)
            gram[at] = found
        if n >= lo:
            size = max(len(text), 1)
            place, pair = pd.factorize(doc[at] * size + gram[at])
            pairs.append((pair // size, pair % size + before, np.bincount(place, minlength=len(pair))))
            texts.append(text)
            before += len(text)
    doc, term, tf = map(np.concatenate, zip(*pairs))
    order = np.argsort(doc, kind="stable")
    return pa.concat_arrays(texts), doc[order], term[order], tf[order]


def _lists(doc: np.ndarray, n_docs: int, **columns: Iterable) -> pa.Array:
    """Rows of structs as one list for each document; ``doc`` has the document of each row, ascending."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=n_docs))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
        list(columns.values()), list(columns)))


def _words(text: str) -> Column:
    return F.array_join(tokens(text), " ")


def _check_range(lo: int, hi: int) -> None:
    if lo < 1 or hi < lo:
        raise ValueError(f"bad n-gram range ({lo}, {hi})")


def with_term_counts(docs: DataFrame, lo: int, hi: int, text: str = "text") -> DataFrame:
    """Add ``tfs``: array of (term, tf) for the n-grams of each document."""
    _check_range(lo, hi)

    def count(words: pa.Array) -> pa.Array:
        terms, doc, term, tf = count_terms(words, lo, hi)
        return _lists(doc, len(words), term=terms.take(pa.array(term)), tf=pa.array(tf, pa.int64()))

    return docs.withColumn("tfs", F.arrow_udf(count, "array<struct<term:string,tf:bigint>>")(_words(text)))


def ngram_counts(docs: DataFrame, lo: int = 1, hi: int = 2,
                 key: list[str] = DOC_KEY) -> DataFrame:
    """One row per (document, term) with its count in the document."""
    return (with_term_counts(docs.select(*key, "text"), lo, hi)
            # explode_outer: plain explode makes Spark infer a size filter
            # that is pushed below the projections and recomputes the terms.
            .select(*key, F.explode_outer("tfs").alias("t"))
            .where(F.col("t").isNotNull())
            .select(*key, "t.term", "t.tf"))


def term_stats(counts: DataFrame) -> DataFrame:
    """Document frequency and corpus frequency of every term."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"),
                                      F.sum("tf").alias("cf"))


def partial_stats(docs: DataFrame, lo: int, hi: int, by: str) -> DataFrame:
    """Document and corpus frequency of terms among some documents with one value of ``by``, an integer.

    A term has several rows, which are to be added up. They are far fewer than
    those of :func:`ngram_counts`.
    """
    _check_range(lo, hi)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, doc, term, tf = count_terms(batch.column(0), lo, hi)
            group, groups = pd.factorize(batch.column(1).to_numpy(zero_copy_only=False))
            key = group[doc] * len(terms) + term
            df = np.bincount(key)
            found = np.flatnonzero(df)
            yield pa.record_batch({
                "term": terms.take(pa.array(found % max(len(terms), 1))),
                by: pa.array(groups[found // max(len(terms), 1)], pa.int64()), "df": pa.array(df[found], pa.int64()),
                "cf": pa.array(np.bincount(key, tf)[found].astype(np.int64))})

    return docs.select(_words("text").alias("words"), F.col(by).cast("long")) \
        .mapInArrow(add, f"term string, {by} bigint, df bigint, cf bigint")


def corpus_stats(docs: DataFrame, lo: int, hi: int) -> DataFrame:
    """Document and corpus frequency of every n-gram of ``docs``, as :func:`term_stats` of their counts."""
    return partial_stats(docs.withColumn("_all", F.lit(0)), lo, hi, "_all").groupBy("term").agg(
        F.sum("df").alias("df"), F.sum("cf").alias("cf"))


def select_vocabulary(stats: DataFrame, min_df: int, max_features: int | None) -> DataFrame:
    """Frequent-enough terms, capped by corpus frequency, with their index.

    With a cap, the kept terms are at most ``max_features`` rows and are
    numbered in one small window. Without one, the vocabulary grows with the
    corpus, so the index comes from balanced term ranges instead.
    """
    kept = stats.where(F.col("df") >= min_df)
    if max_features is None:
        from sifter.operators.ordering import with_running
        return with_running(kept, [], ["term"], position="_idx") \
            .withColumn("idx", F.col("_idx").cast("int")).drop("_idx")
    kept = kept.orderBy(F.desc("cf"), F.asc("term")).limit(max_features)
    return kept.withColumn(
        "idx", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))


@dataclass(frozen=True)
class TfidfParams:
    ngram_lo: int = 1
    ngram_hi: int = 2
    min_df: int = 5
    max_features: int | None = 10000


#: Parameters and the splits whose documents the features are fitted on.
Setting = tuple[TfidfParams, tuple[str, ...]]


class TfidfModel:
    """A fitted vocabulary with idf; transforms documents to sparse weights."""

    def __init__(self, params: TfidfParams, vocabulary: DataFrame, n_docs: int):
        self.params = params
        self.vocabulary = vocabulary  # term, idx, df, cf, idf
        self.n_docs = n_docs

    @property
    def size(self) -> int:
        return self._size

    def _lookup(self) -> DataFrame:
        v = self.vocabulary.select("term", "idx", "idf")
        limit = self.params.max_features or BROADCAST_VOCAB_LIMIT + 1
        return F.broadcast(v) if limit <= BROADCAST_VOCAB_LIMIT else v

    def raw_weights(self, docs: DataFrame, key: list[str] = DOC_KEY) -> DataFrame:
        """(key, idx, raw) for vocabulary terms of each document."""
        p = self.params
        return (ngram_counts(docs, p.ngram_lo, p.ngram_hi, key)
                .join(self._lookup(), "term")
                .select(*key, "idx", ((1 + F.log("tf")) * F.col("idf")).alias("raw")))

    def vectors(self, docs: DataFrame, key: list[str] = DOC_KEY,
                keep: list[str] | None = None) -> DataFrame:
        """One row per document: ``size``, ascending ``indices`` and L2-normed ``values``.

        Documents without a vocabulary term get empty arrays.
        """
        keep = keep or []
        if self._size <= LOOKUP_LIMIT:
            return self.vectors_of(docs.select(*key, *keep, entries([self], "text")[0].alias("_e")), "_e", [*key, *keep])
        per_doc = (self.raw_weights(docs, key).groupBy(*key)
                   .agg(F.sort_array(F.collect_list(F.struct("idx", "raw"))).alias("e")))
        norm = F.sqrt(F.aggregate("e", F.lit(0.0), lambda acc, x: acc + x["raw"] * x["raw"]))
        per_doc = per_doc.select(
            *key,
            F.transform("e", lambda x: x["idx"]).alias("indices"),
            F.transform("e", lambda x: x["raw"] / norm).alias("values"))
        base = docs.select(*key, *keep)
        out = base.join(per_doc, key, "left")
        return out.select(
            *key, *keep, F.lit(self._size).cast("int").alias("size"),
            F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
            F.coalesce("values", F.array().cast("array<double>")).alias("values"))

    def vectors_of(self, stored: DataFrame, entry: str, keep: list[str]) -> DataFrame:
        """Vectors as :meth:`vectors` gives them from a column made by :func:`entries`."""
        return stored.select(*keep, F.lit(self._size).cast("int").alias("size"),
                             F.col(f"{entry}.idx").alias("indices"), F.col(f"{entry}.value").alias("values"))

    def weights(self, docs: DataFrame, key: list[str] = DOC_KEY) -> DataFrame:
        """Long sparse table (key, idx, weight), rows with weight > 0 only."""
        raw = self.raw_weights(docs, key)
        w = Window.partitionBy(*key)
        return (raw.withColumn("weight", F.col("raw") / F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(w)))
                .where(F.col("weight") > 0).select(*key, "idx", "weight"))

    def save(self, path: str) -> None:
        self.vocabulary.write.parquet(os.path.join(path, "vocabulary"))
        meta = {"params": asdict(self.params), "n_docs": self.n_docs, "size": self._size}
        spark = self.vocabulary.sparkSession
        spark.createDataFrame([(json.dumps(meta),)], "meta string") \
            .coalesce(1).write.text(os.path.join(path, "meta"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TfidfModel":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        vocab = spark.read.parquet(os.path.join(path, "vocabulary"))
        model = cls(TfidfParams(**meta["params"]), vocab, meta["n_docs"])
        model._size = meta["size"]
        if vocab.count() != model._size:
            raise ValueError(f"vocabulary at {path} has {vocab.count()} rows, expected {model._size}")
        return model


def entries(models: list[TfidfModel], text: str) -> Column:
    """For each model the array of (idx, value) of a document's vector, ascending by idx.

    The models share one n-gram range, so the n-grams are counted once for all.
    """
    lo, hi = models[0].params.ngram_lo, models[0].params.ngram_hi
    tables = [m.vocabulary.select("term", "idx", "idf").toArrow().combine_chunks() for m in models]
    sent = models[0].vocabulary.sparkSession.sparkContext.broadcast(
        [(t["term"].combine_chunks().cast(pa.string()), t["idx"].to_numpy(), t["idf"].to_numpy()) for t in tables])

    def weigh(words: pa.Array) -> pa.Array:
        terms, docs, found, tfs = count_terms(words, lo, hi)
        vectors, n = [], len(sent.value)
        for vocabulary, idx, idf in sent.value:
            row = pc.fill_null(pc.index_in(terms, value_set=vocabulary), -1).to_numpy()[found]
            known = row >= 0
            doc, row, tf = docs[known], row[known], tfs[known]
            order = np.lexsort((idx[row], doc))
            doc, row, tf = doc[order], row[order], tf[order]
            raw = (1 + np.log(tf)) * idf[row]
            norm = np.sqrt(np.bincount(doc, raw * raw, minlength=len(words)))
            vectors.append(_lists(doc, len(words), idx=pa.array(idx[row], pa.int32()), value=pa.array(raw / norm[doc])))
        return pa.ListArray.from_arrays(
            pa.array(np.arange(len(words) + 1) * n, pa.int32()),
            pa.concat_arrays(vectors).take(pa.array(np.arange(len(words) * n).reshape(n, -1).T.ravel())))

    return F.arrow_udf(weigh, "array<array<struct<idx:int,value:double>>>")(_words(text))


class TfidfFeaturizer:
    """Fits a :class:`TfidfModel` on a document table (columns key + ``text``)."""

    def __init__(self, params: TfidfParams = TfidfParams()):
        self.params = params

    def vocabulary(self, fit_docs: DataFrame, key: list[str] = DOC_KEY,
                   n_docs: Column | int | None = None) -> DataFrame:
        """Lazy vocabulary (term, idx, df, cf, idf) of ``fit_docs``."""
        p = self.params
        if n_docs is None:
            n_docs = fit_docs.select(F.count(F.lit(1))).scalar()
        return self._weighted(corpus_stats(fit_docs, p.ngram_lo, p.ngram_hi), n_docs)

    def _weighted(self, stats: DataFrame, n_docs: Column | int) -> DataFrame:
        n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
        return select_vocabulary(stats, self.params.min_df, self.params.max_features) \
            .withColumn("idf", F.log((1 + n) / (1 + F.col("df"))) + 1).select("term", "idx", "df", "cf", "idf")

    def fit(self, fit_docs: DataFrame, key: list[str] = DOC_KEY) -> TfidfModel:
        """Fit and materialise the vocabulary (at most ``max_features`` rows).

        Raises when there are fewer documents than ``min_df`` or no term
        survives, as an empty feature space cannot be trained on.
        """
        p = self.params
        return self._model(corpus_stats(fit_docs, p.ngram_lo, p.ngram_hi), fit_docs.count())

    def fit_without_each(self, docs: DataFrame, part: str, parts: int) -> list[TfidfModel]:
        """For each of ``parts``, which the column ``part`` numbers from 0, a model fitted on all other documents.

        The n-grams are counted once; what a part adds to a term is then taken off.
        """
        from sifter.session import checkpoint_dir
        checkpoint_dir(docs.sparkSession)
        p = self.params
        of = [F.coalesce(F.sum(F.when(F.col(part) == i, F.col(c))), F.lit(0)).alias(f"{c}_{i}")
              for i in range(parts) for c in ("df", "cf")]
        stats = partial_stats(docs, p.ngram_lo, p.ngram_hi, part).groupBy("term") \
            .agg(F.sum("df").alias("df"), F.sum("cf").alias("cf"), *of).where(F.col("df") >= p.min_df).checkpoint()
        sizes = {r[0]: r[1] for r in docs.groupBy(part).count().collect()}
        return [self._model(stats.select("term", (F.col("df") - F.col(f"df_{i}")).alias("df"),
                                         (F.col("cf") - F.col(f"cf_{i}")).alias("cf")).where("df > 0"),
                            sum(sizes.values()) - sizes.get(i, 0)) for i in range(parts)]

    def _model(self, stats: DataFrame, n_docs: int) -> TfidfModel:
        from sifter.session import checkpoint_dir
        p = self.params
        if n_docs < p.min_df:
            raise ValueError(f"{n_docs} documents is fewer than min_df={p.min_df}")
        checkpoint_dir(stats.sparkSession)
        vocab = self._weighted(stats, n_docs).checkpoint(eager=True)
        size = vocab.count()
        if size == 0:
            raise ValueError("empty vocabulary: no term reaches min_df")
        model = TfidfModel(p, vocab, n_docs)
        model._size = size
        return model


def settings_stats(docs: DataFrame, settings: list[Setting]) -> list[DataFrame]:
    """For each setting the statistics (term, df, cf) of terms among which its whole vocabulary is.

    The n-grams are counted once for all settings. A coarse histogram of corpus
    frequencies then tells from which frequency on a setting has terms enough, so
    only few terms are left to be ranked.
    """
    lo, hi = min(p.ngram_lo for p, _ in settings), max(p.ngram_hi for p, _ in settings)
    splits = sorted({split for _, fit in settings for split in fit})
    place = F.array_position(F.array(*map(F.lit, splits)), F.col("split")) - 1
    sums = [F.coalesce(F.sum(F.when(F.col("_split") == i, F.col(c))), F.lit(0)).alias(f"{c}_{i}")
            for i in range(len(splits)) for c in ("df", "cf")]
    counted = partial_stats(docs.where(F.col("split").isin(splits)).withColumn("_split", place), lo, hi, "_split") \
        .groupBy("term").agg(*sums).withColumn("n", F.size(F.split("term", " ")))
    stats = written(counted, None, "term-stats")

    def total(column: str, fit: tuple[str, ...]) -> Column:
        return sum((F.col(f"{column}_{splits.index(split)}") for split in fit), F.lit(0).cast("long"))

    levels = {fit: F.floor(8 * F.log2(total("cf", fit))) for _, fit in settings}
    least = sorted({max(p.min_df, 1) for p, _ in settings})
    sizes = {}
    for fit, level in levels.items():
        reached = sum((total("df", fit) >= m).cast("int") for m in least)
        sizes[fit] = stats.where(total("df", fit) > 0).groupBy("n", level.alias("level"), reached.alias("reached")).count().collect()

    def has_place(params: TfidfParams, fit: tuple[str, ...]) -> Column:
        known = F.col("n").between(params.ngram_lo, params.ngram_hi) & (total("df", fit) >= max(params.min_df, 1))
        if params.max_features is None:
            return known
        found, lowest = 0, None
        for row in sorted(sizes[fit], key=lambda r: -r["level"]):
            if lowest is not None and row["level"] < lowest and found >= params.max_features:
                break
            if params.ngram_lo <= row["n"] <= params.ngram_hi and row["reached"] > least.index(max(params.min_df, 1)):
                found, lowest = found + row["count"], row["level"]
        return known & (levels[fit] >= (lowest or 0))

    wanted = [has_place(*setting) for setting in settings]
    few = written(stats.where(reduce(Column.__or__, wanted)), None, "frequent-terms")
    return [few.where(w).select("term", total("df", fit).alias("df"), total("cf", fit).alias("cf"))
            for w, (_, fit) in zip(wanted, settings)]


def fit_settings(docs: DataFrame, settings: list[Setting]) -> list[TfidfModel]:
    """A model for each setting, as :meth:`TfidfFeaturizer.fit` on the documents of its splits."""
    sizes = {r["split"]: r["count"] for r in docs.groupBy("split").count().collect()}
    return [TfidfFeaturizer(params)._model(stats, sum(sizes.get(split, 0) for split in fit))
            for (params, fit), stats in zip(settings, settings_stats(docs, settings))]
