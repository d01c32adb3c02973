"""Session helpers: a UTC session and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

APP_FOLDER = "paytrust"


def builder(master: str | None = None, app_name: str = APP_FOLDER) -> SparkSession.Builder:
    """A session builder with the settings the jobs assume.

    UTC session time, adaptive execution with skew-join splitting and
    partition coalescing, checkpoint files removed once unreferenced, and no
    web UI.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``.  Only a local session without the
    setting gets a private folder of its own; on a cluster the setting is
    required, because executors must all reach the folder.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="paytrust-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{APP_FOLDER}/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the copy.

    Used between stages whose input is read several times: the copy survives
    executor loss, and the plans adaptive execution re-optimises after every
    stage stay small.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
