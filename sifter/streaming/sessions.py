"""Sessions of discussion threads, kept current while post lines arrive.

Lines come in the order in which they were received. A line that was received
more than a week after it was posted is too late and only reported. So a session
is finished once the newest line was received a week after the session's end:
it is written out, and its posts leave the state. The state is a table of the
posts of open sessions, one for each micro-batch. A batch that is replayed
after a failure reads the table of its predecessor and replaces its own output,
so stops and restarts neither drop nor double lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.streaming import changelog as CL

LATEST = "INTERVAL 7 DAYS"
PAUSE = "INTERVAL 1 HOUR"
POST = ["thread_id", "post_id", "posted_at"]
OPEN_DDL = "thread_id bigint, post_id bigint, posted_at timestamp, toxic boolean, received_at timestamp"
SESSION_DDL = "thread_id bigint, started_at timestamp, ended_at timestamp, n_posts bigint, n_toxic bigint"


def with_session(posts: DataFrame) -> DataFrame:
    """Add the number of the session in its thread (``session``): a longer pause than ``PAUSE`` starts a new one."""
    order = Window.partitionBy("thread_id").orderBy("posted_at", "post_id")
    new = F.coalesce(F.col("posted_at") > F.lag("posted_at").over(order) + F.expr(PAUSE), F.lit(True))
    return posts.withColumn("new", new.cast("int")).withColumn("session", F.sum("new").over(order)).drop("new")


def sessions_of(posts: DataFrame) -> DataFrame:
    return posts.groupBy("thread_id", "session").agg(
        F.min("posted_at").alias("started_at"), F.max("posted_at").alias("ended_at"),
        F.count("*").alias("n_posts"), F.count_if("toxic").alias("n_toxic")).drop("session")


class ThreadSessionsJob:
    """Reads post lines into ``out_dir``; a later run on the same folder goes on where the last one stopped."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out = spark, out_dir

    def path(self, name: str) -> str:
        return os.path.join(self.out, name)

    def _apply(self, lines: DataFrame, batch_id: int) -> None:
        lines = lines.where("thread_id IS NOT NULL")
        late = F.col("received_at") > F.col("posted_at") + F.expr(LATEST)
        CL.write_batch(lines.where(late).select("split", "shard", "line_no", *POST, "received_at").distinct(), self.path("late"), batch_id)
        posts = lines.where(~late).select(*POST, F.coalesce(F.col("label") == 1, F.lit(False)).alias("toxic"), "received_at")
        if batch_id:
            posts = posts.unionByName(self.spark.read.schema(OPEN_DDL).parquet(self.path(f"open/batch_id={batch_id - 1}")))
        posts = posts.groupBy(*POST).agg(F.max("toxic").alias("toxic"), F.max("received_at").alias("received_at")).persist()
        newest = posts.agg(F.max("received_at").alias("newest"))
        ended = F.max("posted_at").over(Window.partitionBy("thread_id", "session"))
        known = with_session(posts).withColumn("ended", ended).join(F.broadcast(newest)) \
            .withColumn("finished", F.col("ended") + F.expr(PAUSE) + F.expr(LATEST) < F.col("newest"))
        CL.write_batch(sessions_of(known.where("finished")), self.path("finished"), batch_id)
        CL.write_batch(known.where("NOT finished").select(*POST, "toxic", "received_at"), self.path("open"), batch_id)
        posts.unpersist()

    def run(self, source: DataFrame) -> None:
        """Take in everything that ``source``, a stream of raw lines, has, and stop."""
        source.writeStream.foreachBatch(self._apply).option("checkpointLocation", self.path("_checkpoint")) \
            .trigger(availableNow=True).start().awaitTermination()

    def sessions(self) -> DataFrame:
        """All finished sessions and, as they stand, the open ones."""
        finished = CL.read_batches(self.spark, self.path("finished"), SESSION_DDL).drop("batch_id")
        posts = CL.read_batches(self.spark, self.path("open"), OPEN_DDL)
        # The post received last is never finished, so the newest table has rows if any has.
        last = posts.agg(F.max("batch_id").alias("batch_id"))
        return finished.unionByName(sessions_of(with_session(posts.join(F.broadcast(last), "batch_id", "left_semi"))))

    def late_lines(self) -> DataFrame:
        """Lines that came too late to be used."""
        return CL.read_batches(self.spark, self.path("late")).drop("batch_id")
