"""Stored model outputs: one row per (run, post_id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.functions.scores import argmax, cross_entropy, prob_of, softmax
from sifter.sources.tables import read_table


def scored_once(scored: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows equal in (run, post_id) are copies."""
    w = Window.partitionBy("run", "post_id").orderBy("split")
    return (scored.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_once(read_table(spark, data_dir, "scored_rows"))


def with_predictions(scored: DataFrame) -> DataFrame:
    """Add ``predicted`` (arg max, 0 on ties) and ``p1`` (softmax class 1)."""
    return scored.withColumn("predicted", argmax("logits")).withColumn("p1", prob_of("logits", 1))


def labelled(scored: DataFrame) -> DataFrame:
    """Rows whose label is 0 or 1."""
    return scored.where(F.col("label").isin(0, 1))


def dev_rows(scored: DataFrame) -> DataFrame:
    """Dev rows with a valid label, with predictions: the evaluation set."""
    return with_predictions(labelled(scored.where(F.col("split") == "dev")))


def with_loss(scored: DataFrame) -> DataFrame:
    return scored.withColumn("loss", cross_entropy("logits", "label"))


__all__ = ["scored_once", "read_scores", "with_predictions", "labelled", "dev_rows",
           "with_loss", "softmax"]
