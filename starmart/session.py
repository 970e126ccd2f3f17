"""Spark session settings and shared storage locations.

The jobs assume adaptive query execution: joins against tables whose size is only known at
run time are planned as sort-merge joins and switched to broadcast joins when the measured
side is small, and hot join keys are split by the skew-join rule instead of landing in one
task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "starmart", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for; ``conf`` overrides them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and job output.

    It is the folder named by ``spark.checkpoint.dir``; when a session has none (as in local
    tests) the session's warehouse folder is used instead. On a cluster that folder may be each
    machine's own, so a session without the setting is refused there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_starmart"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable; keeps a folder the cluster already names."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    sc.setCheckpointDir(root + "/checkpoints")
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
