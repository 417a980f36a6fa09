"""Batch-addressed output folders for ``foreachBatch`` sinks.

Micro-batch ``N`` writes its rows to ``<root>/batch_id=N`` with overwrite,
so a batch replayed after a failure replaces its own output instead of
adding to it: together with the query checkpoint this gives exactly-once
results. Readers fold the batches: the latest row per key, or the sum of
delta rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files as a stream. A micro-batch has a fixed cost, so one takes in all new files unless told otherwise."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.option("basePath", root)
    if schema:
        reader = reader.schema(schema + ", batch_id long")
    return reader.parquet(root)


def latest(df: DataFrame, key: list[str], order: list[str] = ["batch_id"]) -> DataFrame:
    """The row with the highest ``order`` per key (keys are small groups)."""
    w = Window.partitionBy(*key).orderBy(*[F.desc(c) for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def exists(spark: SparkSession, root: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)
