"""Corpus queries over raw post lines: cleaning, quarantine and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.functions.text import word_count
from sifter.sources import posts as P
from sifter.sources import tsv
from sifter.sources.tables import read_table, written


def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean documents: one row per (split, post_id) from the good lines."""
    return P.clean_documents(raw_posts(spark, data_dir))


def ingest_posts(spark: SparkSession, data_dir: str, clean_path: str | None = None,
                 quarantine_path: str | None = None) -> DataFrame:
    """Write the clean documents by split and the bad lines with their reason; returns the documents.

    Without a path, a table gets a new folder in the shared checkpoint folder.
    """
    return P.write_ingest(raw_posts(spark, data_dir), clean_path, quarantine_path)[0]


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: raw lines, distinct lines, quarantined lines by reason, documents."""
    posts = P.with_line_problem(raw_posts(spark, data_dir))
    per_line = posts.groupBy(*P.LINE_KEY).agg(F.count(F.lit(1)).alias("copies"),
                                             F.min("reason").alias("reason"))
    per_split = per_line.groupBy("split").agg(
        F.sum("copies").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("reason") == "no_text").alias("no_text"),
        F.count_if(F.col("reason") == "bad_label").alias("bad_label"))
    docs = P.clean_documents(raw_posts(spark, data_dir)).groupBy("split") \
        .agg(F.count(F.lit(1)).alias("documents"))
    return (per_split.join(docs, "split", "left")
            .select("split", "lines", "distinct_lines", "no_text", "bad_label",
                    F.coalesce("documents", F.lit(0)).alias("documents")))


def bad_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines whose text is null, empty or only white space."""
    posts = raw_posts(spark, data_dir)
    return (posts.withColumn("reason", P.text_problem())
            .where(F.col("reason").isNotNull())
            .select("split", "shard", "line_no", "post_id", "reason")
            .dropDuplicates(P.LINE_KEY))


def bad_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct train/dev lines with usable text but a missing or invalid label."""
    q = P.quarantine(raw_posts(spark, data_dir))
    return q.where(F.col("reason") == "bad_label").select(
        "split", "shard", "line_no", "post_id", "label")


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read more than once, and whether all their copies are identical.

    Copies are compared by two independent hashes of the whole row (96 bits),
    so the check stays a single map-side-combined aggregation.
    """
    posts = raw_posts(spark, data_dir)
    cols = [c for c in posts.columns]
    h1 = F.xxhash64(*cols)
    h2 = F.hash(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in cols])
    return (posts.groupBy(*P.LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        ((F.min(h1) == F.max(h1)) & (F.min(h2) == F.max(h2))).alias("identical"))
        .where(F.col("copies") > 1))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per (split, label) and their share of the split."""
    counts = clean_posts(spark, data_dir).groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n"))
    # One row per (split, label): a handful of rows per split.
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("split")))


def union_train_dev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and dev documents together; a post in both appears once per split."""
    docs = clean_posts(spark, data_dir)
    train = docs.where(F.col("split") == "train").select("split", "post_id", "text", "label")
    dev = docs.where(F.col("split") == "dev").select("split", "post_id", "text", "label")
    return train.unionByName(dev, allowMissingColumns=True)


def export_union_tsv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the train+dev union as one header TSV without quoting and read it back."""
    from sifter.session import scratch_path
    path = path or scratch_path(spark, "union-tsv")
    union = union_train_dev(spark, data_dir).select("post_id", "text", "label", "split")
    tsv.write_tsv(union, path)
    return tsv.read_tsv(spark, path, tsv.UNION_SCHEMA)


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` training documents in file order."""
    train = clean_posts(spark, data_dir).where(F.col("split") == "train")
    first = train.orderBy("shard", "line_no").limit(n)
    # At most n rows: the window runs over the limited rows only.
    return first.select(
        F.row_number().over(Window.orderBy("shard", "line_no")).cast("int").alias("pos"),
        "post_id", "text", "label")


def cross_split_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train documents whose post_id is also a dev or test document."""
    docs = clean_posts(spark, data_dir)
    train = docs.where(F.col("split") == "train").select("post_id", F.col("text").alias("t_text"))
    other = docs.where(F.col("split").isin("dev", "test")).select(
        "post_id", F.col("split").alias("other_split"), F.col("text").alias("o_text"))
    return train.join(other, "post_id").select(
        "post_id", "other_split", (F.col("t_text") == F.col("o_text")).alias("same_text"))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space separated word count of every document."""
    return clean_posts(spark, data_dir).select(
        "split", "post_id", word_count("text").alias("n_words"))


def explore_corpus(spark: SparkSession, data_dir: str, union_path: str | None = None) -> DataFrame:
    """Split sizes, union size, longest train text in words and positives.

    The train+dev union is written as a Parquet table with its split column, at
    ``union_path`` or in a new folder of the shared checkpoint folder.
    """
    docs = clean_posts(spark, data_dir)
    written(union_train_dev(spark, data_dir), union_path, "union")
    split, label = F.col("split"), F.col("label")
    row = docs.agg(
        F.count_if(split == "train").alias("n_train"),
        F.count_if(split == "dev").alias("n_dev"),
        F.count_if(split.isin("train", "dev")).alias("n_union"),
        F.count_if(split == "test").alias("n_test"),
        F.coalesce(F.max(F.when(split == "train", word_count("text"))), F.lit(0))
        .cast("long").alias("max_words_train"),
        F.count_if((split == "train") & (label == 1)).alias("positives_train"),
        F.count_if((split == "dev") & (label == 1)).alias("positives_dev"))
    names = ["n_train", "n_dev", "n_union", "n_test", "max_words_train",
             "positives_train", "positives_dev"]
    stacked = ", ".join(f"'{n}', {n}" for n in names)
    return row.selectExpr(f"stack({len(names)}, {stacked}) as (measure, value)")


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of train word counts; all bins present."""
    return histogram(word_counts(spark, data_dir).where(F.col("split") == "train"), bins)


def histogram(values: DataFrame, bins: int) -> DataFrame:
    """Equal-width histogram of ``n_words``; a value on an edge belongs to the upper bin, the maximum to the last."""
    stats = values.agg(F.min("n_words").alias("mn"), F.max("n_words").alias("mx"))
    mn, mx = stats.select("mn").scalar(), stats.select("mx").scalar()
    lo = F.when(mn == mx, mn - 0.5).otherwise(mn).cast("double")
    hi = F.when(mn == mx, mx + 0.5).otherwise(mx).cast("double")
    width = (hi - lo) / bins
    counts = values.groupBy(
        F.least(F.floor((F.col("n_words") - lo) * bins / (hi - lo)), F.lit(bins - 1)).cast("int").alias("bin")
    ).agg(F.count(F.lit(1)).alias("n"))
    edges = values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).where(mn.isNotNull())
    return (edges.join(F.broadcast(counts), "bin", "left")
            .select("bin", (lo + F.col("bin") * width).alias("bin_lo"),
                    (lo + (F.col("bin") + 1) * width).alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).alias("n")))
