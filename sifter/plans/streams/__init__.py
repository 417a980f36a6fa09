"""Queries over tables that are read as streams, new files as they arrive.

Each call starts a job with a checkpoint of its own, takes in every file of
the table and returns the result kept current so far. To go on from an earlier
stop, run :class:`~sifter.streaming.posts.PostsStreamJob` or
:class:`~sifter.streaming.train_log.TrainLogStreamJob` on the same folder again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from sifter.session import scratch_path
from sifter.sources.tables import stream_path
from sifter.streaming.posts import PostsStreamJob, line_stream
from sifter.streaming.train_log import TrainLogStreamJob, log_stream


def _posts_job(spark: SparkSession, data_dir: str, **options) -> PostsStreamJob:
    job = PostsStreamJob(spark, scratch_path(spark, "posts-stream"), **options)
    job.run(line_stream(spark, stream_path(data_dir, "posts")))
    return job


def ingest_posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean document table, kept current from post lines."""
    return _posts_job(spark, data_dir, term_params=None).documents()


def stream_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and positives of each split, kept current from post lines."""
    return _posts_job(spark, data_dir, term_params=None).split_counts()


def stream_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document and corpus frequency of train terms, kept current from post lines."""
    return _posts_job(spark, data_dir).term_stats()
