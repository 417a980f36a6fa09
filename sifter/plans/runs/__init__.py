"""Run configuration and training-log queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.operators import early_stopping as ES
from sifter.sources import train_log as TL
from sifter.sources.tables import read_table

DEFAULT_PATIENCE = {"train": 5, "combined": 3}


def ingest_train_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (run, phase, epoch): highest attempt, then latest line."""
    return TL.read_epochs(spark, data_dir)


def with_patience(epochs: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach the patience of each epoch's phase (defaults without a valid config)."""
    cfg = runs.select("run", "patience", "final_patience")
    p = (F.when(F.col("phase") == "train", F.coalesce("patience", F.lit(DEFAULT_PATIENCE["train"])))
         .otherwise(F.coalesce("final_patience", F.lit(DEFAULT_PATIENCE["combined"]))))
    # Run configs are one small row per run: broadcast.
    return epochs.join(F.broadcast(cfg), "run", "left").withColumn("patience", p.cast("int")) \
        .drop("final_patience")


def restart_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epochs logged by attempt 1 and attempt 2, losses side by side."""
    lines = TL.epoch_lines(read_table(spark, data_dir, "train_log"))
    w = Window.partitionBy(*TL.EPOCH_KEY, "attempt").orderBy(F.desc("logged_at"))
    last = lines.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    a1, a2 = F.col("attempt") == 1, F.col("attempt") == 2
    return (last.groupBy(*TL.EPOCH_KEY).agg(
        F.count_if(a1).alias("_n1"), F.count_if(a2).alias("_n2"),
        F.first(F.when(a1, F.col("train_loss")), ignorenulls=True).alias("train_loss_1"),
        F.first(F.when(a2, F.col("train_loss")), ignorenulls=True).alias("train_loss_2"),
        F.first(F.when(a1, F.col("val_loss")), ignorenulls=True).alias("val_loss_1"),
        F.first(F.when(a2, F.col("val_loss")), ignorenulls=True).alias("val_loss_2"))
        .where("_n1 > 0 AND _n2 > 0").drop("_n1", "_n2"))


def diverged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run phases whose epoch losses became NaN or infinite."""
    e = ingest_train_log(spark, data_dir)
    bad = TL.is_bad("train_loss") | TL.is_bad("val_loss")
    out = e.groupBy("run", "phase").agg(
        F.min(F.when(bad, F.col("epoch"))).alias("first_bad_epoch"),
        F.count_if(bad).cast("int").alias("n_bad"),
        F.max(F.when(~bad, F.col("epoch"))).alias("_last_good"))
    return out.where(F.col("n_bad") > 0).select(
        "run", "phase", F.col("first_bad_epoch").cast("int"), "n_bad",
        (F.col("_last_good").isNull() | (F.col("_last_good") < F.col("first_bad_epoch")))
        .alias("all_bad_after"))


def step_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch: step lines of the highest attempt and their train-loss statistics."""
    steps = TL.lines_once(read_table(spark, data_dir, "train_log").where(F.col("kind") == "step"))
    top = F.max("attempt").over(Window.partitionBy(*TL.EPOCH_KEY))
    s = steps.withColumn("_top", top).where(F.col("attempt") == F.col("_top"))
    finite = TL.finite_or_null("train_loss")
    return s.groupBy(*TL.EPOCH_KEY).agg(
        F.max("attempt").alias("attempt"),
        F.count(F.lit(1)).cast("int").alias("n_steps"),
        F.count_if(TL.is_bad("train_loss")).cast("int").alias("n_nan"),
        F.avg(finite).alias("mean_loss"), F.min(finite).alias("min_loss"),
        F.max(finite).alias("max_loss"))
