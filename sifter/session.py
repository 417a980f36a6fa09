"""Spark session defaults for sifter jobs."""

from __future__ import annotations

import os
import re

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "sifter",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    UTC timestamps, adaptive execution with skew-join splitting and
    partition coalescing (with a small minimum partition size, as text
    stages are CPU-bound), Arrow batches for pandas UDFs, and no web UI.
    On a cluster pass ``master=None`` so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Text stages (tokenizing, n-grams) cost far more CPU per byte than
        # the shuffles that feed them; keep small shuffles spread over cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    }
    if master and master.startswith("local"):
        # Local mode runs the tasks inside the driver JVM, whose default
        # 1 GB heap cannot hold a head's per-task weight updates.
        conf["spark.driver.memory"] = "8g"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the checkpoint folder of the Spark context, as the cluster sets it
    through ``spark.checkpoint.dir``. Without one, a local session gets a fresh
    folder under the system temp directory; on a cluster that is an error, as
    executors could not read it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir")
    if not conf_dir:
        if not re.match(r"local($|\[)", sc.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        import tempfile
        conf_dir = tempfile.mkdtemp(prefix="sifter-ckpt-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for a job's own output."""
    import uuid
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
