"""Calibrated scores and confidence intervals against plain versions."""

from __future__ import annotations

import numpy as np
import pytest

from sifter.operators.intervals import resampled, with_intervals
from sifter.operators.isotonic import calibrate, fit_isotonic
from sifter.plans import evaluation


def isotonic_by_formula(scores, labels):
    """Value at each score: the largest, over starts at or before it, of the least mean up to an end at or after it."""
    levels = sorted(set(scores))
    n = np.array([sum(s == x for s in scores) for x in levels])
    pos = np.array([sum(y for s, y in zip(scores, labels) if s == x) for x in levels])
    mean = lambda a, b: pos[a:b + 1].sum() / n[a:b + 1].sum()
    return {x: max(min(mean(a, b) for b in range(i, len(levels))) for a in range(i + 1)) for i, x in enumerate(levels)}


def test_isotonic_equals_its_formula(spark):
    rng = np.random.default_rng(8)
    rows = [(run, round(float(p), 2 if run == "ties" else 9), int(rng.random() < p ** 2)) for run in ("ties", "many") for p in rng.random(150)]
    rows += [("one", 0.3, 1), ("flat", 0.1, 1), ("flat", 0.9, 0)]
    dev = spark.createDataFrame(rows, "run string, p1 double, label int")
    steps = fit_isotonic(dev, "run")
    asked = dev.select("run", "p1").union(spark.createDataFrame([("one", 0.0), ("one", 1.0), ("no dev rows", 0.5)], "run string, p1 double"))
    got = {(r.run, r.p1): r.calibrated for r in calibrate(asked, steps, "run").collect()}
    for run in ("ties", "many", "one", "flat"):
        own = [(p, y) for r, p, y in rows if r == run]
        for p, value in isotonic_by_formula(*zip(*own)).items():
            assert got[run, p] == pytest.approx(value)
    assert got["one", 0.0] == got["one", 1.0] == 1 and ("no dev rows", 0.5) not in got


def test_calibrated_scores_of_the_tables(spark, odd_dir):
    rows = evaluation.calibrated_test_scores(spark, odd_dir).collect()
    assert rows and len({(r.run, r.post_id) for r in rows}) == len(rows)
    for run in {r.run for r in rows}:
        values = [r.calibrated for r in sorted((r for r in rows if r.run == run), key=lambda r: r.p1)]
        assert values == sorted(values) and 0 <= values[0] <= values[-1] <= 1


def test_intervals_cover_the_true_value():
    """Of many samples with a known F1, about 95% have it in their interval."""
    rng, share = np.random.default_rng(5), np.array([0.08, 0.03, 0.04, 0.85])
    true, hits = 2 * 0.08 / (2 * 0.08 + 0.03 + 0.04), 0
    for k in range(300):
        f1 = resampled(*rng.multinomial(2000, share).tolist(), 2000, k)["f1"]
        low, high = np.quantile(f1, [0.025, 0.975])
        hits += low <= true <= high
    assert 0.91 <= hits / 300 <= 0.98


def test_intervals_equal_resampled_rows(spark):
    outcomes = np.repeat(np.arange(4), [60, 20, 30, 400])  # tp, fp, fn, others
    rng = np.random.default_rng(3)
    tp, fp, fn, _ = np.array([np.bincount(rng.choice(outcomes, 510), minlength=4) for _ in range(4000)]).T
    rows = [("a", 60, 20, 30, 510, 0.75, 2 / 3, 120 / 170), ("none", 0, 0, 0, 5, 0.0, 0.0, 0.0)]
    counts = spark.createDataFrame(rows, "run string, tp long, fp long, fn long, n long, precision double, recall double, f1 double")
    got = {(r.run, r.metric): r for r in with_intervals(counts, "run").collect()}
    assert len(got) == 6 and got["none", "f1"][2:] == (0.0, 0.0, 0.0)
    for metric, values in (("precision", tp / (tp + fp)), ("recall", tp / (tp + fn)), ("f1", 2 * tp / (2 * tp + fp + fn))):
        low, high = np.quantile(values, [0.025, 0.975])
        r = got["a", metric]
        assert r.low <= r.value <= r.high and max(abs(r.low - low), abs(r.high - high)) < 0.1 * (high - low)
