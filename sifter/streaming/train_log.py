"""Live training-log ingest: the resolved epoch table and best epochs.

Epoch lines are folded by a streaming aggregation keyed by (run, phase,
epoch) that keeps the line with the highest (attempt, logged_at); repeated
deliveries change nothing and a late line still updates its row. The
``foreachBatch`` sink writes each batch's updated epochs and then recomputes
the best epoch and stop state of only the run phases touched in that batch
(a run phase holds at most its epoch count of rows).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.operators import early_stopping as ES
from sifter.schemas import TRAIN_LOG
from sifter.sources import train_log as TL
from sifter.streaming import changelog as CL

EPOCH_DDL = ("run string, phase string, epoch int, attempt int, train_loss double, "
             "val_loss double, logged_at timestamp")
BEST_DDL = ("run string, phase string, last_epoch int, best_epoch int, best_val_loss double, "
            "stop_epoch int")


def epoch_updates(lines: DataFrame) -> DataFrame:
    w = F.max(F.struct("attempt", "logged_at", "train_loss", "val_loss")).alias("w")
    return (lines.where(F.col("kind") == "epoch").groupBy(*TL.EPOCH_KEY).agg(w)
            .select(*TL.EPOCH_KEY, "w.attempt", "w.train_loss", "w.val_loss", "w.logged_at"))


class TrainLogStreamJob:
    def __init__(self, spark: SparkSession, out_dir: str, runs: DataFrame | None = None):
        self.spark, self.out, self.runs = spark, out_dir, runs

    def path(self, name: str) -> str:
        return os.path.join(self.out, name)

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        from sifter.plans.runs import with_patience
        CL.write_batch(updates, self.path("epochs"), batch_id)
        touched = updates.select("run", "phase").distinct()
        epochs = self.epochs().join(touched, ["run", "phase"], "left_semi")
        monitored = epochs.where(F.col("phase").isin("train", "combined"))
        runs = self.runs if self.runs is not None else self.spark.createDataFrame(
            [], "run string, patience int, final_patience int")
        traced = ES.trace(with_patience(monitored, runs))
        final = ES.trace(epochs.where(~F.col("phase").isin("train", "combined"))
                         .withColumn("patience", F.lit(None).cast("int"))) \
            .withColumn("stopped", F.lit(False))
        best = ES.best_and_stop(traced.unionByName(final))
        CL.write_batch(best, self.path("best"), batch_id)

    def run(self, source: DataFrame) -> None:
        q = (epoch_updates(source).writeStream.outputMode("update")
             .foreachBatch(self._apply)
             .option("checkpointLocation", self.path("_checkpoint/epochs"))
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def epochs(self) -> DataFrame:
        e = CL.read_batches(self.spark, self.path("epochs"), EPOCH_DDL)
        return CL.latest(e, TL.EPOCH_KEY).drop("batch_id")

    def best_epochs(self) -> DataFrame:
        b = CL.read_batches(self.spark, self.path("best"), BEST_DDL)
        return CL.latest(b, ["run", "phase"]).drop("batch_id")


def log_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Training log lines as a file stream; a micro-batch takes in all new files, or ``files_per_trigger`` of them."""
    return CL.file_stream(spark, source_dir, TRAIN_LOG, files_per_trigger)
