"""Session helpers: defaults for a new session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app: str = "dinerlytics", conf: dict | None = None) -> SparkSession:
    """Return the active session, or build one with sensible defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Shared folder named by ``spark.checkpoint.dir``, or else the context's checkpoint folder.

    Written tables and streaming checkpoints go below it, so that every
    executor (and a restarted job) sees them. Raises when neither is set: a
    machine-local fallback would not survive executor loss.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    if path and context.getCheckpointDir() is None:
        context.setCheckpointDir(path.rstrip("/") + "/rdd")
    path = path or context.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/dinerlytics/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Reliable checkpoint of ``df`` into the shared folder, which cuts its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
