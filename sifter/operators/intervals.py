"""Confidence intervals of classification metrics by resampling."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def resampled(tp: int, fp: int, fn: int, others: int, draws: int, seed: int) -> dict[str, np.ndarray]:
    """Precision, recall and F1 of ``draws`` resamples, each of as many rows as there are, with replacement.

    The metrics only depend on how many rows of each outcome a resample has,
    and these counts follow a multinomial distribution.
    """
    n = max(tp + fp + fn + others, 1)
    counts = np.random.default_rng(seed).multinomial(n, np.array([tp, fp, fn, n - tp - fp - fn]) / n, draws)
    a, b, c, _ = counts.T
    ratio = lambda x, y: np.divide(x, y, out=np.zeros(draws), where=y > 0)
    return {"precision": ratio(a, a + b), "recall": ratio(a, a + c), "f1": ratio(2 * a, 2 * a + b + c)}


def with_intervals(counts: DataFrame, key: str, draws: int = 20_000, level: float = 0.95) -> DataFrame:
    """``key``, ``metric``, ``value``, ``low`` and ``high`` for each row of ``counts``.

    ``counts`` has the columns ``tp``, ``fp``, ``fn``, ``n`` (all rows) and the
    three metrics. The draws depend on the key and the counts alone.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for r in frame.to_dict("records"):
                seed = zlib.crc32(repr((str(r[key]), r["tp"], r["fp"], r["fn"], r["n"])).encode())
                for metric, values in resampled(r["tp"], r["fp"], r["fn"], r["n"] - r["tp"] - r["fp"] - r["fn"], draws, seed).items():
                    low, high = np.quantile(values, [(1 - level) / 2, (1 + level) / 2])
                    out.append((r[key], metric, r[metric], low, high))
            yield pd.DataFrame(out, columns=[key, "metric", "value", "low", "high"])

    kind = counts.schema[key].dataType.simpleString()
    return counts.select(key, "tp", "fp", "fn", "n", "precision", "recall", "f1") \
        .mapInPandas(run, f"`{key}` {kind}, metric string, value double, low double, high double")
