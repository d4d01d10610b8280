"""Session settings and shared-storage locations for jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Keys are computed with session-independent
# arithmetic, but writers and readers of timestamps behave best in UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints, job state and scratch tables.

    Taken from the session's ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).  Only a local-mode session with neither set gets a
    fresh temporary folder of its own, which is also registered as the
    session's checkpoint directory; a cluster session must name one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if configured and not context_dir:
        # Dataset.checkpoint() writes under the context's directory.
        spark.sparkContext.setCheckpointDir(configured)
    configured = configured or context_dir
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "that every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="headway-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
