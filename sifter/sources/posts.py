"""Ingest of raw post lines: validation, quarantine and one row per post.

A raw line is identified by (split, shard, line_no); repeated deliveries of a
line are identical copies. A line is bad when its text is missing or only
white space (``no_text``), else when a train or dev line has a label other
than 0 or 1 (``bad_label``). Among the good lines of one (split, post_id)
the smallest (shard, line_no) wins, so a post keeps exactly one document row
per split, and a post found in train and in dev keeps one row in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sifter.functions.text import is_blank
from sifter.sources.tables import written

LABELLED_SPLITS = ("train", "dev")
DOC_COLUMNS = ["split", "post_id", "shard", "line_no", "text", "label", "lang",
               "thread_id", "posted_at", "received_at"]
LINE_KEY = ["split", "shard", "line_no"]
DOC_KEY = ["split", "post_id"]


def text_problem(text: str = "text") -> F.Column:
    """``null``, ``empty`` or ``blank`` for unusable text, else null."""
    t = F.col(text)
    return (F.when(t.isNull(), F.lit("null"))
            .when(F.length(t) == 0, F.lit("empty"))
            .when(is_blank(t), F.lit("blank")))


def line_problem() -> F.Column:
    """Quarantine reason of a raw line (null for a good line)."""
    label_ok = F.col("label").isNotNull() & F.col("label").isin(0, 1)
    return (F.when(text_problem().isNotNull(), F.lit("no_text"))
            .when(F.col("split").isin(*LABELLED_SPLITS) & ~label_ok, F.lit("bad_label")))


def with_line_problem(posts: DataFrame) -> DataFrame:
    return posts.withColumn("reason", line_problem())


def pick_first_line(lines: DataFrame, key: list[str]) -> DataFrame:
    """Keep, per key, the row with the smallest (shard, line_no).

    A row_number filter over a window on the key: Spark places a partial
    group limit before the shuffle, so repeated copies are dropped map-side.
    Keys here are posts, whose groups hold only a few lines each.
    """
    w = Window.partitionBy(*key).orderBy("shard", "line_no")
    return (lines.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def clean_documents(posts: DataFrame) -> DataFrame:
    """One document row per (split, post_id) from good lines.

    Test lines keep a null label whatever the raw value says, since test
    files carry no label.
    """
    good = with_line_problem(posts).where(F.col("reason").isNull()).drop("reason")
    good = good.withColumn(
        "label", F.when(F.col("split").isin(*LABELLED_SPLITS), F.col("label")))
    return pick_first_line(good, DOC_KEY).select(*DOC_COLUMNS)


def quarantine(posts: DataFrame) -> DataFrame:
    """Distinct bad lines with their reason."""
    return (with_line_problem(posts).where(F.col("reason").isNotNull())
            .select("split", "shard", "line_no", "post_id", "reason", "label")
            .dropDuplicates(LINE_KEY))


def write_ingest(posts: DataFrame, clean_path: str | None = None,
                 quarantine_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the clean table partitioned by split and the quarantine table.

    Returns both as read back. Paths must not exist yet; without one, the table
    gets a new folder in the shared checkpoint folder.
    """
    return (written(clean_documents(posts), clean_path, "clean-posts", by="split"),
            written(quarantine(posts), quarantine_path, "quarantine"))
