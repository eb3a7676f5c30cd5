"""Spark session helpers shared by the jobs.

Every iterative job cuts its lineage with reliable checkpoints, so it needs a
checkpoint folder on storage that all executors share. The folder is read from
the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``);
jobs never invent a machine-local one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "hopscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Timestamps are interpreted in UTC, AQE is on so that joins and
    aggregations re-plan from runtime sizes, and skewed shuffle partitions are
    split. ``conf`` overrides or extends the defaults, for example with
    ``spark.checkpoint.dir`` pointing at shared storage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, activating it if needed.

    The folder comes from ``spark.checkpoint.dir``. Only a single-machine
    session (master ``local[...]``) that names none gets a fresh scratch
    folder; on a cluster a missing setting raises ``RuntimeError``, because
    iterative searches must not checkpoint to one machine's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage; iterative "
                "searches checkpoint every round")
        import tempfile

        configured = tempfile.mkdtemp(prefix="hopscope-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder for intermediate tables."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
