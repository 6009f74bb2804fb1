"""Spark session and shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "killboard") -> SparkSession:
    """Session with the settings every job here relies on.

    UTC session time so dates and hours of ``received_at`` mean the same
    everywhere, AQE for runtime coalescing and skew splitting, and no UI.
    On a cluster, pass ``master=None`` and let spark-submit decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and keep their working tables there.  Only a local
    session without the setting gets a folder of its own; a cluster
    session must name one, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="killboard-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def keep_partitions_open(spark: SparkSession) -> None:
    """From now on, let each writing task keep up to 32 partition folders open.

    Else Spark sorts all rows by folder before it writes them, which spills
    large tasks to disk. A task that meets more folders sorts only the rest.
    The setting stays, since a running stream reads it for each micro-batch; a
    number that the session already has is left alone.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    if int(spark.conf.get(key, "0")) == 0:
        spark.conf.set(key, "32")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/killboard-{purpose}-{uuid.uuid4().hex}"
