"""Session settings and the shared work folder.

Every job pins the session time zone to UTC: instants in the tick store are
UTC and wall-clock columns (``TIMESTAMP_NTZ``) are converted explicitly.

Jobs that write (ingest, populate, archive, snapshot) put their output under
the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.  On a
cluster that folder must be configured; only a local session without one
gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every tick job relies on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def small_batches(spark: SparkSession) -> None:
    """Hand rows with whole texts to Python few at a time, as every worker and its task hold a batch each."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, the same one for the whole session.

    Spark keeps a folder of its own below the configured one and appends a new
    one each time it is set, so it is set at most once.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if current is None:
            context.setCheckpointDir(root)
        return root
    if current is None:
        if not str(context.master).startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tickframe-ckpt-"))
        current = context.getCheckpointDir()
    return current


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder name for one run of ``job`` under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tickframe-work/{job}-{uuid.uuid4().hex[:12]}"
