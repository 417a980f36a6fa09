"""Encoder-track queries: WordPiece ids, batches, padding and stored vectors."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.functions.scores import argmax, prob_of
from sifter.operators import batching as B
from sifter.plans.corpus import clean_posts
from sifter.session import scratch_path
from sifter.sources.tables import read_table

MAX_LENGTH = 512
BATCH_SIZE = 32
ATTENTION_HEADS = 4


def batch_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive batches of 32 per split in file order."""
    docs = clean_posts(spark, data_dir).select("split", "post_id", "shard", "line_no")
    return B.assign_batches(docs, BATCH_SIZE).select("split", "post_id", "batch_id", "pos")


def shuffled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train documents reshuffled per epoch (1 to 3) under seed 42, batches of 32."""
    train = clean_posts(spark, data_dir).where(F.col("split") == "train")
    return B.shuffled_batches(train, seed=42, epochs=3, batch_size=BATCH_SIZE)
