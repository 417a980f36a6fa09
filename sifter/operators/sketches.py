"""Fixed-memory summaries built as Spark aggregations.

Count-min sketch: ``depth`` hash rows of ``width`` counters. Each (row,
bucket) counter is a grouped count with map-side combine, so a task emits
at most depth x width rows, and the finished sketch is one small array that
every task reads as a constant. An item's estimate is the minimum of its
counters: never below the true count, and above it by at most e/width of
the total with probability 1 - exp(-depth) (Cormode and Muthukrishnan 2005).
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cms_shape(epsilon: float, delta: float) -> tuple[int, int]:
    """(depth, width) for error epsilon x total with probability 1 - delta."""
    return max(1, math.ceil(math.log(1 / delta))), math.ceil(math.e / epsilon)


def _bucket(item: Column, row: int, width: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed + 7919 * row).cast("long"), item), F.lit(width))


MAX_CELLS = 1 << 22


def count_min_sketch(items: DataFrame, item: str, depth: int, width: int,
                     weight: str | None = None, seed: int = 17) -> Column:
    """The dense counter array (row-major) of the sketch of ``items``, as a literal column.

    Counters are summed by a grouped aggregation with map-side combine; only
    the finished ``depth x width`` counters (a size set by the error bounds,
    not by the data, and checked against ``MAX_CELLS``) reach the driver,
    and they return to the tasks as one constant.
    """
    if depth * width > MAX_CELLS:
        raise ValueError(f"sketch of {depth} x {width} counters is too large")
    w = F.col(weight) if weight else F.lit(1).cast("long")
    cells = items.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("r"), _bucket(F.col(item), r, width, seed).alias("b"))
        for r in range(depth)])).alias("c"), w.alias("w"))
    counts = cells.groupBy(F.col("c.r").alias("r"), F.col("c.b").alias("b")).agg(
        F.sum("w").alias("n"))
    dense = [0] * (depth * width)
    for r, b, n in counts.collect():
        dense[r * width + b] = int(n)
    # One JSON literal: constant folding turns it into the array once.
    return F.from_json(F.lit(json.dumps(dense)), "array<bigint>")


def cms_estimate(sketch: Column, item: str | Column, depth: int, width: int,
                 seed: int = 17) -> Column:
    """Minimum over the rows of the item's counters: never below its true count."""
    it = F.col(item) if isinstance(item, str) else item
    cells = [F.element_at(sketch, (F.lit(r * width + 1) + _bucket(it, r, width, seed)).cast("int"))
             for r in range(depth)]
    return F.least(*cells) if depth > 1 else cells[0]


def score_histogram_auc(rows: DataFrame, group: list[str], resolution: float = 1e-3) -> DataFrame:
    """AUC from a histogram of the logit margin z1 - z0 (monotone in p1).

    Each (group, bin, label) cell is a count; pairs in different bins are
    ordered exactly and pairs sharing a bin count one half, so the summary is
    no larger than the range of margins over the resolution, whatever the row
    count. Bin numbers are doubles, so no margin is too large for them.
    """
    from sifter.operators.ordering import with_running
    d = F.element_at("logits", 2) - F.element_at("logits", 1)
    b = F.rint(d / resolution)
    cells = rows.groupBy(*group, b.alias("bin")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    lv = with_running(cells, group, ["bin"],
                      values={"neg_below": F.col("neg")}, position=None)
    agg = lv.groupBy(*group).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_w"))
    return agg.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0)).select(
        *group, (F.col("_w") / (F.col("n_pos") * F.col("n_neg"))).alias("auc_est"))
