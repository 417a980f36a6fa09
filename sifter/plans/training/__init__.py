"""Training jobs: TF-IDF heads, heads on stored encoder vectors, run sweeps.

Every job reads the raw tables, builds its features with Spark, trains with
:func:`sifter.operators.heads.train_head` (one Spark job per epoch) and
scores with the trained model on Spark. Feature vectors are stored once per
feature setting; all runs with that setting train on and score the same table.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool
from threading import Lock

import numpy as np
from pyspark import RDD, inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sifter.functions.scores import cross_entropy
from sifter.operators import tfidf as TF
from sifter.operators.metrics import class_counts
from sifter.plans.corpus import clean_posts
from sifter.session import scratch_path
from sifter.sources.tables import written

DEFAULT_FEATURES = TF.TfidfParams(ngram_lo=1, ngram_hi=2, min_df=5, max_features=10000)
SCORE_COLUMNS = ["post_id", "label", "logits", "p1", "predicted"]
PARALLEL_RUNS = 4
LOG_SCHEMA = "run string, phase string, epoch int, train_loss double, val_loss double"


def _labelled_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean train and dev documents, stored once for a job."""
    docs = clean_posts(spark, data_dir).where(F.col("split").isin("train", "dev"))
    return written(docs.select("split", "post_id", "text", "label"), None, "labelled-posts")


def features_of(run: dict) -> tuple[TF.TfidfParams, tuple[str, ...]]:
    """A TF-IDF run's feature setting and the splits that its features are fitted on."""
    params = TF.TfidfParams(int(run["ngram_lo"]), int(run["ngram_hi"]), int(run["min_df"]), int(run["max_features"]))
    return params, ("train", "dev") if run["train_and_val"] else ("train",)
