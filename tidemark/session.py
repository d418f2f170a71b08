"""Session construction and the shared folder that jobs write into.

Jobs that persist tables or cut lineage write under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).  A local session without one
gets a fresh temporary folder; a cluster session without one is an error,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "tidemark.warehouse.dir"


def build_session(master: str = "local[*]", app: str = "tidemark", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the engine expects: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a temporary one only on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tidemark-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the warehouse or checkpoint folder."""
    base = spark.conf.get(WAREHOUSE_CONF, None) or checkpoint_dir(spark) + "/tidemark"
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
