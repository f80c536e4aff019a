"""Session helpers: recommended settings and the shared work folder.

Intermediate tables, streaming checkpoints and job outputs that have no
caller-given location live under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster it must be a shared file system
(HDFS, object store, NFS), and nothing is written to a machine-local folder;
only a single-machine session without the setting falls back to a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on or recommends at scale. The caller owns the
# session; ``configure`` only sets values that are still unset.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set: executors and the driver need one shared
    folder. Only a single-machine session (a ``local`` master) without the
    setting gets a fresh folder of its own in the temporary directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="run-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "checkpoints and intermediate tables"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A path under the shared folder; a new one per call unless ``fresh`` is False."""
    base = f"{checkpoint_root(spark)}/panelkit/{name}"
    return f"{base}-{uuid.uuid4().hex[:12]}" if fresh else base
