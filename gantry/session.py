"""Session settings and the shared work folder.

Jobs that must cut lineage or keep state (streaming checkpoints, staged
tables) write under the folder the cluster names in ``spark.checkpoint.dir``.
The setting is read from the running session; a folder is made only for a
local session that has none.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall clock (times are UTC), adaptive
# execution for runtime re-planning (partition coalescing, skew-join
# splitting, broadcast of sides measured small at run time).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster: many shuffle partitions that adaptive execution
# coalesces to about 256 MB each, 256 MB scan splits, and skewed join partitions
# split when five times the median. Streaming state lives in RocksDB, off the
# JVM heap, so window state can grow beyond executor memory.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, app_name: str = "gantry", cluster: bool = False, **conf: str
) -> SparkSession:
    """Return a session configured for the gantry jobs (``cluster=True`` adds
    ``CLUSTER_CONF``; keyword settings override both)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**SESSION_CONF, **(CLUSTER_CONF if cluster else {}), **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one gets a fresh folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="gantry-")
    sc.setCheckpointDir(folder)
    return folder


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job made with ``fresh_path`` and has finished with."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the work folder for one run of a job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
