"""Source targets, flow and document selection."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sifter.llm.mixing import by_turns, capped_targets, mix, route


def test_targets_are_capped_and_reshared():
    got = capped_targets({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}, 210)
    assert got == {"a": 20, "b": pytest.approx(190 * 2 / 3), "c": pytest.approx(190 / 3)}
    assert by_turns([None, "b", "a", "c"]) == {"a": 5, "b": 2, "c": 1, None: 5}


def test_flow_repeats_only_what_must_be_repeated():
    patterns = {("a",): 10, ("a", "b"): 10, ("b",): 10}
    assert route(patterns, {"a": 15, "b": 15}) == {p: pytest.approx(10) for p in patterns}
    assert route(patterns, {"a": 20, "b": 10}) == {p: pytest.approx(10) for p in patterns}
    got = route(patterns, {"a": 35, "b": 5})
    assert (got["a",], got["a", "b"], got["b",]) == (pytest.approx(15, abs=5), pytest.approx(20, abs=5), pytest.approx(5))
    assert sum(got.values()) == pytest.approx(40)


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 13), ["a", "b", None][i % 7 % 3], "x") for i in range(2000)]
    docs = spark.createDataFrame([*rows, (None, None, "a", None), (7, "w " * 7, "a", "x")],
                                 "doc_id long, text string, source string, size string")
    result = mix(docs, F.array("source"))
    got = result.docs.collect()
    assert len(got) == 2002 and {r.copies for r in got} <= {0, 1, 2}
    for source, target in result.targets.items():
        assert abs(sum(r["size"] * r.copies for r in got if r.source == source) - target) <= 13
    again = mix(docs.repartition(5), F.array("source")).docs.collect()
    key = lambda r: (str(r.doc_id), r["size"], r.copies)
    assert sorted(map(key, got)) == sorted(map(key, again))
    assert mix(docs.limit(0), F.array("source")).docs.count() == 0
