"""Read the raw tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sifter.schemas import TABLES
from sifter.session import scratch_path


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """The table's path for a file stream, which takes a single file only through a pattern."""
    return os.path.join(data_dir, f"{{{name}.parquet}}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the schema declared for it.

    The schema is given, never inferred, so a file with drifted types fails
    loudly instead of changing a column's meaning.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def written(df: DataFrame, path: str | None, name: str, by: str | None = None,
            schema: StructType | None = None) -> DataFrame:
    """Write a job's output once and return the rows as read back.

    ``path`` must not exist yet; without one, the table gets a new folder named
    after ``name`` in the shared checkpoint folder. With ``by``, each value of
    that column has its own folder; a value with many rows is written by many
    tasks. ``schema`` is the one to read with, if it is not that of ``df``.
    """
    path = path or scratch_path(df.sparkSession, name)
    out = df.hint("rebalance", by).write.partitionBy(by) if by else df.write
    out.parquet(path)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path).select(df.columns)
