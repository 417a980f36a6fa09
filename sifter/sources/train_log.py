"""Training log lines: one resolved row per (run, phase, epoch).

Lines delivered twice are identical copies (equal in run and logged_at).
When a restart logged an epoch again, the highest attempt wins; within one
attempt the latest ``logged_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.sources.tables import read_table

EPOCH_KEY = ["run", "phase", "epoch"]


def lines_once(log: DataFrame) -> DataFrame:
    """Repeated deliveries once (copies agree on every column)."""
    return log.dropDuplicates(["run", "logged_at"])


def epoch_lines(log: DataFrame) -> DataFrame:
    return lines_once(log.where(F.col("kind") == "epoch"))


def resolve_epochs(log: DataFrame) -> DataFrame:
    """Winning epoch line per (run, phase, epoch), losses copied as logged."""
    w = Window.partitionBy(*EPOCH_KEY).orderBy(F.desc("attempt"), F.desc("logged_at"))
    return (epoch_lines(log).withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select(*EPOCH_KEY, "attempt", "train_loss", "val_loss", "logged_at"))


def read_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_epochs(read_table(spark, data_dir, "train_log"))


def finite_or_null(c: str | Column) -> Column:
    """The value when it is a finite number, else null (NaN and infinities too)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)
                  .cast("double")).otherwise(x)


def is_bad(c: str | Column) -> Column:
    """NaN or infinite (null is not bad)."""
    x = F.col(c) if isinstance(c, str) else c
    return x.isNotNull() & (F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
