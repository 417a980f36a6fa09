"""The stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "sel", "ku"]) for _ in range(3))
    texts = [" ".join(word() for _ in range(150)) for _ in range(40)]
    shared = " ".join(word() for _ in range(60))
    texts += [texts[0], texts[1] + " more", None, "", shared + " " + texts[2][:300], texts[3][:300] + " " + shared]
    rows = [(i, t, "xa", f"s{i % 2}" if i % 9 else None, len(t or ""), "kept", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string, copies long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "").cache()
        assert after.columns == docs.columns and after.where("size != 'kept'").count() == 0
        left = {r.doc_id: r.text for r in after.collect()}
        if name == "language":
            assert set(left) == set(range(len(texts))) - {42, 43}
        if name == "near_duplicates":
            assert 40 not in left and 0 in left
        if name == "passages":
            assert shared in left[44] and shared not in left[45]
        docs = after
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in pieces.collect()} == set(left)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], docs.schema), "").count() == 0
