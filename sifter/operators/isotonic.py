"""Isotonic regression: the rising step function closest to 0/1 outcomes, for calibrated probabilities."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANGES = 64


def pooled(frame: pd.DataFrame) -> pd.DataFrame:
    """Pool neighbouring blocks (``start``, ``n``, ``pos``) until the share of positives rises from block to block."""
    blocks: list[list[float]] = []
    for start, n, pos in frame.sort_values("start")[["start", "n", "pos"]].itertuples(index=False):
        blocks.append([start, n, pos])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            _, n, pos = blocks.pop()
            blocks[-1][1] += n
            blocks[-1][2] += pos
    return pd.DataFrame(blocks, columns=["start", "n", "pos"]).astype({"n": np.int64, "pos": np.int64})


def fit_isotonic(rows: DataFrame, group: str, score: str = "p1", label: str = "label") -> DataFrame:
    """Steps of the fitted function: ``group``, ``start`` (least score of the step) and ``value``.

    Equal scores are counted first. Each group is cut into ranges of scores with
    about as many rows, which are pooled on their own; pooling what is left of
    them gives the same steps as pooling all scores at once. Labels are 0 or 1.
    """
    levels = rows.groupBy(group, F.col(score).alias("start")).agg(F.count("*").alias("n"), F.sum(F.col(label).cast("long")).alias("pos"))
    cuts = levels.groupBy(group).agg(F.percentile_approx("start", [i / _RANGES for i in range(1, _RANGES)], 1000).alias("cuts"))
    ranged = levels.join(cuts, group).withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col("start"))))
    kind = f"`{group}` {rows.schema[group].dataType.simpleString()}, start double, n long, pos long"

    def pool(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        found = pooled(frame)
        found.insert(0, group, key[0])
        return found

    parts = ranged.groupBy(group, "range").applyInPandas(pool, kind)
    return parts.groupBy(group).applyInPandas(pool, kind).select(group, "start", (F.col("pos") / F.col("n")).alias("value"))


def calibrate(rows: DataFrame, steps: DataFrame, group: str, score: str = "p1") -> DataFrame:
    """Add ``calibrated`` to ``rows``: the value of the last step that starts at or below the score, else of the first."""
    told = steps.groupBy(group).agg(F.sort_array(F.collect_list(F.struct("start", "value"))).alias("steps"))
    below = F.size(F.filter("steps", lambda s: s["start"] <= F.col(score)))
    return rows.join(told, group).withColumn("calibrated", F.element_at("steps", F.greatest(below, F.lit(1)))["value"]).drop("steps")
