"""Streamed tables give the rows of the batch queries, also across stops."""

from __future__ import annotations

import os
import tempfile

import pytest

from conftest import assert_same, duck
from sifter.plans import streams
from sifter.plans.sql import reference_sql
from sifter.sources.tables import read_table, stream_path
from sifter.streaming.posts import PostsStreamJob, line_stream
from sifter.streaming.train_log import TrainLogStreamJob, log_stream


@pytest.mark.parametrize("query, same_as", [
    (streams.ingest_posts_stream, "ingest_posts"), (streams.stream_term_stats, "term_stats"),
    ])
def test_stream_equals_batch(spark, odd_dir, query, same_as):
    assert assert_same(query(spark, odd_dir), duck(odd_dir), reference_sql(same_as)) > 0


def in_files(spark, data_dir, name: str, order: str) -> str:
    """A folder with the table's rows in five files."""
    root = tempfile.mkdtemp(prefix="sifter-files-")
    read_table(spark, data_dir, name).repartitionByRange(5, order).write.parquet(f"{root}/{name}.parquet")
    return root


def batches(job, name: str) -> list[str]:
    return [f for f in os.listdir(job.path(name)) if f.startswith("batch_id=")]


def test_all_files_of_posts_are_one_batch(spark, small_dir):
    root = in_files(spark, small_dir, "posts", "line_no")
    job = PostsStreamJob(spark, os.path.join(root, "out"))
    job.run(line_stream(spark, stream_path(root, "posts")))
    assert len(batches(job, "changes")) == len(batches(job, "split_counts")) == 1
    assert len(batches(job, "term_deltas")) == 1
    assert assert_same(job.documents(), duck(small_dir), reference_sql("ingest_posts")) > 0


def test_all_files_of_the_log_are_one_batch(spark, small_dir):
    root = in_files(spark, small_dir, "train_log", "logged_at")
    job = TrainLogStreamJob(spark, os.path.join(root, "out"))
    job.run(log_stream(spark, stream_path(root, "train_log")))
    assert len(batches(job, "epochs")) == 1
    assert len(batches(job, "best")) == 1
