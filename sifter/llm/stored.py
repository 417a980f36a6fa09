"""Intermediate tables in the shared folder.

A stored table cuts the lineage: its rows are read back from shared files, so
neither a lost executor nor a second use recomputes what produced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.session import scratch_path

_DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the session's shared checkpoint folder and read it back.

    Nothing needs the shuffles behind it any more, so Spark deletes their files
    as soon as the table is written, not when the driver next collects garbage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(_DELETE_SHUFFLES, "false")
    spark.conf.set(_DELETE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_DELETE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def with_columns_of(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns that a result is about to add (names compare without case)."""
    taken = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])
