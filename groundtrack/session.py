"""Session settings the jobs rely on, and where they keep their outputs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job needs: instants are shown in UTC, and a JSON key written
# twice keeps its last value, as most JSON decoders do.
# Many folders are listed by a few tasks, not by one task each.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

WORKSPACE_KEY = "spark.groundtrack.workspace"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to a session and return it."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def workspace(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    Taken from ``spark.groundtrack.workspace`` when set, else a folder under the
    session's warehouse directory, which on a cluster is shared storage.
    """
    root = spark.conf.get(WORKSPACE_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/groundtrack"
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    The cluster names it in ``spark.checkpoint.dir`` (or the context's
    checkpoint directory); only a session that names none, such as a local
    test session, falls back to a folder under the workspace.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured or f"{workspace(spark)}/checkpoints"
