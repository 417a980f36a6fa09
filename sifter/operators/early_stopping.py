"""Early stopping replayed over logged validation losses, as window functions.

Per (run, phase) in epoch order, with v the validation loss when it is a
finite number: an epoch improves when v is below every earlier value (the
first valued epoch improves; NaN never does). The counter is 0 on an
improvement, else the previous counter + 1; training stops once the counter
reaches the patience. Each group is one run phase, bounded by its epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sifter.sources.train_log import finite_or_null

PHASE = ["run", "phase"]


def trace(epochs: DataFrame, patience: str = "patience") -> DataFrame:
    """Add v, improved, counter, checkpoint and stopped to resolved epoch rows."""
    order = Window.partitionBy(*PHASE).orderBy("epoch")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    v = finite_or_null("val_loss")
    t = (epochs.withColumn("v", v)
         .withColumn("_ord", F.row_number().over(order))
         .withColumn("_prev", F.min("v").over(earlier)))
    improved = F.col("v").isNotNull() & (F.col("_prev").isNull() | (F.col("v") < F.col("_prev")))
    t = t.withColumn("improved", improved)
    last_imp = F.max(F.when(F.col("improved"), F.col("_ord"))).over(upto)
    t = t.withColumn("counter", (F.col("_ord") - F.coalesce(last_imp, F.lit(0))).cast("int"))
    return (t.withColumn("checkpoint", F.col("improved"))
            .withColumn("stopped", F.col("counter") >= F.col(patience))
            .drop("_ord", "_prev"))


def best_and_stop(traced: DataFrame) -> DataFrame:
    """Per run phase: last logged epoch, first stop epoch, and the best epoch
    (lowest valued loss up to the stop, earliest on ties) with its loss."""
    stop = F.min(F.when(F.col("stopped"), F.col("epoch"))).over(Window.partitionBy(*PHASE))
    t = traced.withColumn("_stop", stop)
    eligible = F.col("v").isNotNull() & (F.col("_stop").isNull() | (F.col("epoch") <= F.col("_stop")))
    best = F.min(F.when(eligible, F.struct(F.col("v"), F.col("epoch"))))
    out = t.groupBy(*PHASE).agg(
        F.max("epoch").alias("last_epoch"), best.alias("_best"),
        F.min("_stop").alias("stop_epoch"))
    return out.select(*PHASE, F.col("last_epoch").cast("int"),
                      F.col("_best.epoch").cast("int").alias("best_epoch"),
                      F.col("_best.v").alias("best_val_loss"),
                      F.col("stop_epoch").cast("int"))
