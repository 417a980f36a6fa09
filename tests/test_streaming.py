"""Streamed ingest equals batch ingest after stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from sifter.schemas import POSTS
from sifter.sources import posts as P
from sifter.operators import tfidf as TF
from sifter.streaming.posts import PostsStreamJob, line_stream

T0 = dt.datetime(2024, 1, 1)


def line(split, shard, line_no, post_id, text, label, late=0):
    return (post_id, split, shard, line_no, text, label, "en", 7, T0,
            T0 + dt.timedelta(seconds=line_no + late))


# Made-up post lines: a repeated line, a dev repeat of a train post, a
# better (smaller line) copy that arrives later, blank and unlabelled lines.
WAVES = [
    [line("train", 0, 5, 1, "aa bb cc", 0), line("train", 0, 6, 2, "bb dd", 1),
     line("train", 0, 6, 2, "bb dd", 1), line("dev", 0, 1, 1, "aa bb cc", 0),
     line("train", 0, 7, 3, "  ", 1)],
    [line("train", 0, 2, 2, "ee ff bb", 1, late=3600), line("test", 0, 1, 9, "zz yy", None),
     line("train", 0, 8, 4, "cc cc", 9)],
    [line("train", 0, 1, 1, "gg aa", 0, late=7200), line("dev", 1, 4, 5, "hh", 1)],
]


def test_stream_with_restarts_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="sifter-stream-")
    src = os.path.join(root, "in")
    job = PostsStreamJob(spark, os.path.join(root, "out"))
    for i, wave in enumerate(WAVES):
        spark.createDataFrame(wave, POSTS).coalesce(1).write.parquet(os.path.join(src, f"w{i}"))
        job.run(line_stream(spark, os.path.join(src, "*")))
    everything = spark.createDataFrame([r for w in WAVES for r in w], POSTS)
    want = P.clean_documents(everything)
    got = job.documents()
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())

    counts = {r.split: (r.documents, r.positives) for r in job.split_counts().collect()}
    batch = want.groupBy("split").agg(F.count(F.lit(1)).alias("d"),
                                      F.count_if(F.col("label") == 1).alias("p")).collect()
    assert counts == {r.split: (r.d, r.p) for r in batch}

    train = want.where("split = 'train'")
    stats = TF.term_stats(TF.ngram_counts(train, 1, 2))
    assert sorted(job.term_stats().collect()) == sorted(stats.select("term", "df", "cf").collect())
    bad = {(r.split, r.line_no): r.reason for r in job.quarantine().collect()}
    assert bad == {("train", 7): "no_text", ("train", 8): "bad_label"}
