"""Positions and running sums in a total order, without a one-task window.

A window ordered over a whole group (``row_number() over (partition by split
order by ...)``) runs each group in one task, and one split may hold most
of the data. Here the rows are range-partitioned once by group and order and
stored with the number of their range. Each range is then ranked on its own,
and the counts (or sums) of the group's earlier ranges are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sifter.sources.tables import written


def with_running(df: DataFrame, group: list[str], order: list[str | Column],
                 values: dict[str, Column] | None = None,
                 position: str | None = "pos") -> DataFrame:
    """Add a 0-based ``position`` within ``group`` in ``order`` and, for each
    entry of ``values``, the exclusive running sum of that value.

    ``order`` must be a total order within each group (add a unique tie
    breaker). Groups are not null.
    """
    values = dict(values or {})
    if position:
        values[position] = F.lit(1).cast("long")
    valued = df.select("*", *[v.alias(f"_v_{n}") for n, v in values.items()])
    ranges = written(valued.repartitionByRange(*group, *order)
                     .withColumn("_range", F.spark_partition_id()), None, "ordered")
    part = [*group, "_range"]
    totals = ranges.groupBy(*part).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    # One row per group and range that the group reaches into.
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, *[
        F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in values])
    inside = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranges.select("*", *[
        F.coalesce(F.sum(f"_v_{n}").over(inside), F.lit(0)).alias(f"_i_{n}") for n in values])
    kept = [c for c in df.columns if c not in values]
    return ranked.join(offsets, part).select(
        *kept, *[(F.col(f"_o_{n}") + F.col(f"_i_{n}")).alias(n) for n in values])
