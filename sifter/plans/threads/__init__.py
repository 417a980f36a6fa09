"""Queries over discussion threads: context of a post, sessions, and splits that keep threads whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sifter.plans.corpus import clean_posts
from sifter.session import scratch_path
from sifter.sources.tables import stream_path, written
from sifter.streaming.posts import line_stream
from sifter.streaming.sessions import ThreadSessionsJob

SHARES = {"train": 0.8, "dev": 0.1, "test": 0.1}


def posts_once(docs: DataFrame) -> DataFrame:
    """One document per post: the train one, else that of dev, else that of test."""
    first = Window.partitionBy("post_id").orderBy(F.array_position(F.array(*map(F.lit, SHARES)), F.col("split")))
    return docs.withColumn("_rn", F.row_number().over(first)).where("_rn = 1").drop("_rn")


def thread_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of activity in each thread with their toxic posts, from post lines read as a stream."""
    job = ThreadSessionsJob(spark, scratch_path(spark, "thread-sessions"))
    job.run(line_stream(spark, stream_path(data_dir, "posts")))
    return job.sessions()
