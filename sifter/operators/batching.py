"""Mini-batch shaping: consecutive batches in file order, seeded shuffles,
and padding to the longest sequence of a batch.

Positions come from :func:`sifter.operators.ordering.with_running`, so a
split's order is computed over balanced ranges in parallel rather than in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sifter.operators.ordering import with_running


def assign_batches(docs: DataFrame, batch_size: int = 32, group: list[str] = ["split"]) -> DataFrame:
    """Add batch_id and pos (0-based within the batch) in (shard, line_no) order."""
    ranked = with_running(docs, group, ["shard", "line_no"], position="_r")
    return (ranked.withColumn("batch_id", F.floor(F.col("_r") / batch_size).cast("long"))
            .withColumn("pos", (F.col("_r") % batch_size).cast("int")).drop("_r"))


def shuffle_key(seed: int, epoch, post_id: str = "post_id") -> F.Column:
    """Repeatable pseudo-random order key from (seed, epoch, post_id) only."""
    e = epoch if isinstance(epoch, F.Column) else F.lit(epoch)
    return F.xxhash64(F.lit(seed).cast("long"), e.cast("long"), F.col(post_id))


def shuffled_batches(docs: DataFrame, seed: int = 42, epochs: int = 3,
                     batch_size: int = 32) -> DataFrame:
    """One row per (epoch, post_id): batch_id and pos in a seeded order per epoch."""
    per_epoch = docs.select("post_id", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    keyed = per_epoch.withColumn("_h", shuffle_key(seed, F.col("epoch")))
    ranked = with_running(keyed, ["epoch"], ["_h", "post_id"], position="_r")
    return ranked.select(
        "epoch", "post_id", F.floor(F.col("_r") / batch_size).cast("long").alias("batch_id"),
        (F.col("_r") % batch_size).cast("int").alias("pos"))


def pad_batches(rows: DataFrame, group: list[str], ids: str = "input_ids",
                mask: str = "attention_mask", pad_id: int = 0) -> DataFrame:
    """Extend ids with ``pad_id`` and mask with 0 to the longest row of each batch.

    The window is per batch: ``batch_size`` rows.
    """
    m = F.max(F.size(ids)).over(Window.partitionBy(*group, "batch_id"))
    return (rows.withColumn("_pad", m - F.size(ids))
            .withColumn(ids, F.concat(F.col(ids), F.array_repeat(F.lit(pad_id), F.col("_pad"))))
            .withColumn(mask, F.concat(F.col(mask), F.array_repeat(F.lit(0), F.col("_pad"))))
            .drop("_pad"))
