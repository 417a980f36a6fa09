"""Continuous ingest of post lines and the statistics kept current from it.

Lines arrive in any order and with any delay. The good line with the smallest
(shard, line_no) is the document of its (split, post_id). Each micro-batch is
merged into the stored table: where one of its lines beats the stored one, the
old document is retracted (op -1) and the new one added (op +1). Beside these
change rows the ``foreachBatch`` sink writes the deltas derived from them:
per-split document and positive counts, train term document and corpus
frequencies, and predictions of a fixed model. Folding the batches gives the
clean table, the counts and the term statistics. A batch reads only what its
predecessors wrote and replaces its own output, and the source progress lives in
the checkpoint, so a restart neither drops nor doubles a line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.operators import tfidf as TF
from sifter.schemas import POSTS
from sifter.sources import posts as P
from sifter.streaming import changelog as CL

CHANGE_DDL = ("split string, post_id bigint, op int, shard int, line_no bigint, text string, "
              "label int, lang string, thread_id bigint, posted_at timestamp, "
              "received_at timestamp")


def document_changes(docs: DataFrame, stored: DataFrame) -> DataFrame:
    """Change rows that bring the ``stored`` documents up to date with ``docs``, one for each key.

    ``stored`` may also hold documents that were replaced since.
    """
    old = P.pick_first_line(stored.join(docs.select(*P.DOC_KEY), P.DOC_KEY, "left_semi"), P.DOC_KEY)
    line = F.struct("shard", "line_no")
    new = docs.join(old.select(*P.DOC_KEY, line.alias("_old")), P.DOC_KEY, "left") \
        .where(F.col("_old").isNull() | (line < F.col("_old"))).drop("_old")
    replaced = old.join(new.select(*P.DOC_KEY), P.DOC_KEY, "left_semi")
    return new.withColumn("op", F.lit(1)).unionByName(replaced.withColumn("op", F.lit(-1)))


class PostsStreamJob:
    """Runs the ingest stream into ``out_dir`` and reads its results.

    ``model`` (a fitted feature model and head) optionally scores every
    winning document as it arrives.
    """

    def __init__(self, spark: SparkSession, out_dir: str, term_params: TF.TfidfParams | None =
                 TF.TfidfParams(1, 2, 1, None), model=None):
        self.spark, self.out = spark, out_dir
        self.term_params, self.model = term_params, model

    def path(self, name: str) -> str:
        return os.path.join(self.out, name)

    def _changes(self, before: int | None = None) -> DataFrame:
        """All change rows, or those of the micro-batches ``before`` one."""
        found = CL.read_batches(self.spark, self.path("changes"), CHANGE_DDL)
        return found if before is None else found.where(F.col("batch_id") < before)

    def _apply(self, lines: DataFrame, batch_id: int) -> None:
        docs = P.clean_documents(lines)
        if batch_id:
            stored = self._changes(before=batch_id).where("op = 1").select(*P.DOC_COLUMNS)
            changes = document_changes(docs, stored)
        else:
            changes = docs.withColumn("op", F.lit(1))
        CL.write_batch(changes, self.path("changes"), batch_id)
        changes = self._changes().where(F.col("batch_id") == batch_id)
        counts = changes.groupBy("split").agg(
            F.sum("op").alias("documents"),
            F.sum(F.when(F.col("label") == 1, F.col("op")).otherwise(0)).alias("positives"))
        CL.write_batch(counts, self.path("split_counts"), batch_id)
        if self.term_params is not None:
            p = self.term_params
            train = changes.where(F.col("split") == "train")
            delta = TF.partial_stats(train, p.ngram_lo, p.ngram_hi, "op").groupBy("term").agg(
                F.sum(F.col("op") * F.col("df")).alias("df"), F.sum(F.col("op") * F.col("cf")).alias("cf"))
            CL.write_batch(delta, self.path("term_deltas"), batch_id)
        if self.model is not None:
            feats, head = self.model
            new = changes.where(F.col("op") == 1).select("split", "post_id", "text")
            scored = head.transform(feats.vectors(new, key=["split", "post_id"]), keep=["split"])
            CL.write_batch(scored.select("split", "post_id", "predicted"),
                           self.path("predictions"), batch_id)

    def run(self, source: DataFrame) -> None:
        """Process everything available in ``source`` (a streaming DataFrame of
        raw lines) and stop; a later call resumes from the checkpoint."""
        q1 = (source.writeStream
              .foreachBatch(self._apply)
              .option("checkpointLocation", self.path("_checkpoint/documents"))
              .trigger(availableNow=True).start())
        bad = (P.with_line_problem(source).where(F.col("reason").isNotNull())
               .select("split", "shard", "line_no", "post_id", "reason", "label")
               .dropDuplicates(P.LINE_KEY))
        q2 = (bad.writeStream.format("parquet").outputMode("append")
              .option("path", self.path("quarantine"))
              .option("checkpointLocation", self.path("_checkpoint/quarantine"))
              .trigger(availableNow=True).start())
        q1.awaitTermination()
        q2.awaitTermination()

    def documents(self) -> DataFrame:
        """The current clean table: one row per (split, post_id)."""
        return CL.latest(self._changes().where("op = 1"), P.DOC_KEY).select(*P.DOC_COLUMNS)

    def split_counts(self) -> DataFrame:
        d = CL.read_batches(self.spark, self.path("split_counts"),
                            "split string, documents bigint, positives bigint")
        return d.groupBy("split").agg(F.sum("documents").alias("documents"),
                                      F.sum("positives").alias("positives")) \
            .where(F.col("documents") > 0)

    def term_stats(self) -> DataFrame:
        d = CL.read_batches(self.spark, self.path("term_deltas"), "term string, df bigint, cf bigint")
        return d.groupBy("term").agg(F.sum("df").alias("df"), F.sum("cf").alias("cf")) \
            .where(F.col("df") > 0)

    def predictions(self) -> DataFrame:
        d = CL.read_batches(self.spark, self.path("predictions"),
                            "split string, post_id bigint, predicted int")
        current = self.documents().select("split", "post_id")
        return CL.latest(d, P.DOC_KEY).join(current, P.DOC_KEY, "left_semi") \
            .select("split", "post_id", "predicted")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.path("quarantine"))


def line_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw post lines as a file stream (Parquet files with the posts schema).

    A micro-batch takes in all files that are there, or ``files_per_trigger`` of them.
    """
    return CL.file_stream(spark, source_dir, POSTS, files_per_trigger)
