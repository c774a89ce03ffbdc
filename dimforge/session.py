"""Session settings the warehouse relies on, and the shared work folder.

Strict typing needs ANSI mode, timestamps are handled in UTC, and adaptive query
execution re-plans joins and skewed shuffles from runtime statistics.  Work that
must survive the loss of executors (checkpoints, staged tables, published
versions) lives below the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a session and make sure checkpoints can be taken."""
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory when
    one was set programmatically).  When neither exists, a session running in local
    mode (one machine) gets a fresh temporary folder; on a cluster this raises, since
    a machine-local folder would not be visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        # The context appends a random sub-folder; its parent is the shared root.
        return current.rstrip("/").rsplit("/", 1)[0]
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="dimforge-")
        sc.setCheckpointDir(f"{folder}/checkpoints")
        return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared root, for tables this library stages or publishes."""
    return "/".join([checkpoint_root(spark), "dimforge", *parts])
