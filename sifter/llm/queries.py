"""Queries that apply the operators of this package to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm import (
    embedding_dedup,
    html_text,
    language_id,
    lexical_search,
    mixing,
    neighbour_graph,
    packing,
    simhash,
    substring_dedup,
    suffix_dedup,
    url_reputation,
    warc,
)
from sifter.llm.stored import stored
from sifter.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words kept of each document after passages of 50 words or more that an earlier document has are cut."""
    cut = substring_dedup.cut_repeats(_table(spark, folder, "documents").select("doc_id", "text"), window=50)
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.regexp_replace(words, r"^ | \z", "").cast("binary"), 256).alias("kept_sha256"), "removed")


def strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes kept of each document after strings of 50 bytes or more that an earlier document has are cut."""
    return suffix_dedup.cut_repeated_bytes(_table(spark, folder, "documents").select("doc_id", "text"), window=50).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, beside its source's size and target."""
    mix = mixing.mix(_table(spark, folder, "documents").select("doc_id", "text", "source"), F.array("source"))
    names = list(mix.sizes)
    of = lambda values, kind: F.element_at(F.array(*[F.lit(values[s]).cast(kind) for s in names]), F.col("place"))
    place = F.coalesce(*[F.when(F.col("source").eqNullSafe(F.lit(s)), i + 1) for i, s in enumerate(names)], F.lit(None))
    return mix.docs.withColumn("place", place.cast("int")).select(
        "doc_id", "size", of(mix.sizes, "long").alias("source_size"), of(mix.targets, "double").alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"), "source")


URL_RULES = [
    url_reputation.Rule("allow", "org"),
    url_reputation.Rule("block", "example.org", "/es/"),
    url_reputation.Rule("block", "example.org", "/en/1"),
    url_reputation.Rule("allow", "com", "/fr/"),
    url_reputation.Rule("block", "com", "/de/"),
]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page: by rule, else by the reputation that rules gave its host."""
    return url_reputation.filter_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES) \
        .select("page_id", "host", "path", "rule", "verdict", "bad_rate")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = language_id.in_fold("doc_id", 1)
    model = language_id.fit(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", "text", held_out.alias("held_out")), model) \
        .select("doc_id", "held_out", "lang_pred", "score", "accepted")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are at most 4 bits apart."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 4,096 tokens."""
    return packing.pack(_table(spark, folder, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equally labelled embeddings with a cosine of 0.98 or more."""
    return embedding_dedup.near_duplicates(_table(spark, folder, "embeddings"), least_cosine=0.98)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return neighbour_graph.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test passages."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract(_table(spark, folder, "pages").select("page_id", "url", "html")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and report what reading them back gives."""
    path = scratch_path(spark, "archive")
    warc.write_archive(_table(spark, folder, "pages"), path, "page_id", "url", "html")
    found = stored(warc.read_archive(spark, path).select(
        "record_id", F.col("page_id").cast("long").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), F.col("kind").alias("record_type"), F.col("refers_to").alias("source")), "records")
    held = found.where("record_type = 'response'")
    source = held.select(F.col("record_id").alias("source"), F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    again = found.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(source, "source")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return held.withColumn("refers_to", F.lit(None).cast("long")).select(columns).unionByName(again.select(columns))
