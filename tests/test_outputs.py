"""Written tables and edge cases on small hand-made rows, with results worked out by hand."""

from __future__ import annotations

import datetime
import json

from sifter.operators.sketches import score_histogram_auc
from sifter.plans import corpus, evaluation
from sifter.session import scratch_path
from sifter.sources import posts


def test_histogram_edge_belongs_to_the_upper_bin(spark):
    values = spark.createDataFrame([(1,), (24,), (47,)], "n_words long")  # 1 + 23 is 15 widths of 46/30
    assert [r.bin for r in corpus.histogram(values, 30).where("n > 0").orderBy("bin").collect()] == [0, 15, 29]


def test_approximate_auc_orders_extreme_margins(spark):
    rows = spark.createDataFrame([("r", 0, [0.0, -60.0]), ("r", 1, [0.0, -50.0]), ("r", 1, [0.0, 1e300])],
                                 "run string, label int, logits array<double>")
    assert score_histogram_auc(rows, ["run"]).first().auc_est == 1.0


def test_predictions_are_written_by_run(spark, small_dir):
    for query in (evaluation.predictions_slim, evaluation.predictions_full):
        path = scratch_path(spark, "written")
        got = query(spark, small_dir, path)
        saved = spark.read.parquet(path)
        assert {"run", "post_id", "predicted"} <= set(saved.columns)
        assert saved.count() == got.count() > 0


def test_clean_and_quarantined_posts_are_written(spark, odd_dir):
    raw = corpus.raw_posts(spark, odd_dir)
    clean, bad = posts.write_ingest(raw)
    assert clean.exceptAll(posts.clean_documents(raw)).isEmpty() and clean.count() == posts.clean_documents(raw).count()
    assert bad.count() == posts.quarantine(raw).count() > 0


def test_ingest_writes_both_tables(spark, odd_dir):
    clean, bad = scratch_path(spark, "clean"), scratch_path(spark, "bad")
    got = corpus.ingest_posts(spark, odd_dir, clean, bad)
    assert spark.read.parquet(clean).count() == got.count() == corpus.clean_posts(spark, odd_dir).count() > 0
    assert {r.reason for r in spark.read.parquet(bad).select("reason").distinct().collect()} == {"no_text", "bad_label"}
