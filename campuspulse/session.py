"""Session settings the jobs rely on.

``configure`` applies the settings to an existing session; ``local_session``
builds a small local session for tests and command-line runs.  On a cluster
the session comes from the platform and only ``configure`` is applied.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job expects.  Adaptive execution re-plans joins from
# runtime sizes (a dimension is broadcast only when it is measured small),
# coalesces small shuffle partitions and splits skewed join partitions.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Folders of local sessions that name no shared folder, by application id.
_LOCAL_ROOTS: dict[str, str | None] = {}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "campuspulse") -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, written tables and lineage cuts.

    The platform names it in ``spark.checkpoint.dir``.  A local session without
    that setting gets one fresh folder for its whole life; on a cluster there
    is no folder that every executor would see, so the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not root:
        if not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = _LOCAL_ROOTS.setdefault(context.applicationId, None) or tempfile.mkdtemp(prefix="campuspulse-")
        _LOCAL_ROOTS[context.applicationId] = root
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(os.path.join(root, "rdd"))
    return root
