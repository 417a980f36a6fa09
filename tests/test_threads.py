"""Splits without leaks and sessions across restarts."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from conftest import assert_same, duck
from sifter.plans.sql import reference_sql
from sifter.plans.threads import thread_sessions_stream
from sifter.sources.tables import read_table, stream_path
from sifter.streaming.posts import line_stream
from sifter.streaming.sessions import ThreadSessionsJob


def test_sessions_across_stops(spark, small_dir):
    root = tempfile.mkdtemp(prefix="sifter-sessions-")
    lines = read_table(spark, small_dir, "posts")
    job = ThreadSessionsJob(spark, os.path.join(root, "out"))
    for low, high in (("2024-01-01", "2024-05-01"), ("2024-05-01", "2024-05-02"), ("2024-05-02", "2024-09-01"), ("2024-09-01", "2026-01-01")):
        lines.where(f"received_at >= '{low}' AND received_at < '{high}'").coalesce(1).write.mode("append").parquet(f"{root}/posts.parquet")
        job.run(line_stream(spark, stream_path(root, "posts")))
    con = duck(small_dir)
    assert assert_same(job.sessions(), con, reference_sql("thread_sessions_stream")) > 0
    assert_same(job.late_lines().select("split", "shard", "line_no"), con, "SELECT DISTINCT split, shard, line_no FROM posts "
                "WHERE thread_id IS NOT NULL AND received_at > posted_at + INTERVAL 7 DAY")
    newest = spark.read.parquet(f"{root}/out/open/batch_id=3")
    assert newest.count() < lines.count() / 4  # posts of finished sessions have left the state


def test_sessions_from_files_that_overlap_in_time(spark, small_dir):
    root = tempfile.mkdtemp(prefix="sifter-sessions-")
    read_table(spark, small_dir, "posts").repartition(5, "line_no").write.parquet(f"{root}/posts.parquet")
    assert assert_same(thread_sessions_stream(spark, root), duck(small_dir), reference_sql("thread_sessions_stream")) > 0
