"""Tab-separated files with a header and quoting off.

Quotes and backslashes are ordinary characters. Such a file cannot hold a
tab or a line break inside a field, so each run of tab, CR and LF in text is
written as one space; nothing else changes (no trimming, empty stays empty).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNION_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("split", T.StringType()),
])

_DIALECT = {
    "sep": "\t",
    "header": "true",
    "quote": "",
    "escape": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def flatten_text(c: str = "text") -> F.Column:
    return F.regexp_replace(F.col(c), r"[\t\r\n]+", " ")


def write_tsv(df: DataFrame, path: str, text_cols: tuple[str, ...] = ("text",),
              single_file: bool = False) -> None:
    out = df
    for c in text_cols:
        out = out.withColumn(c, flatten_text(c))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**_DIALECT).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).options(**_DIALECT)
            .option("mode", "FAILFAST").option("multiLine", "false").csv(path))
