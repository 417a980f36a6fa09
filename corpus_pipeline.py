"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept. Its result is
written as Parquet and read back as the next stage's input, so a failed run
can go on from the last finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.llm import language_id, mixing, packing, simhash, substring_dedup
from sifter.llm.stored import stored


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """Only the used columns by name; all others travel in one column and can't clash with new ones."""
    others = [F.col(f"`{c}`").alias(c) for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("-"), *others).alias("other columns"))


def _restored(result: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    return result.select([F.col(c) if c in used else F.col(f"`other columns`.`{c}`").alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those unlike every language that labelled documents teach."""
    model = language_id.fit(docs)
    found = language_id.predict(_set_aside(docs, "text"), model)
    return _restored(found.where("accepted"), docs, "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of similar documents.

    Rows under one doc_id are one document and stay or go together; rows
    without a doc_id stay.
    """
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti") \
        .select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop documents that lose every word."""
    cut = substring_dedup.cut_repeats(_set_aside(docs, "doc_id", "text"), window=50)
    out = _restored(cut.where("n_removed = 0 OR n_removed < n_words"), docs, "doc_id", "text")
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each source its share of the mix: documents are left out, or come once or twice."""
    mixed = mixing.mix(_set_aside(docs, "doc_id", "text", "source"), F.array("source")).docs
    repeated = mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return _restored(repeated, docs, "doc_id", "text", "source")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into token sequences for training."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
