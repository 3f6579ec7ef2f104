"""Session settings and the shared work folder.

Jobs that write (landing, reports, state tables) put their output under the folder
the cluster names in ``spark.checkpoint.dir``: it is shared by every executor and
survives the loss of one. Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a telemetry session wants: UTC for timestamps without an offset, adaptive
# execution for join strategy, partition coalescing and skewed join keys.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(app_name: str = "telemetry_lake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings (overridable)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint directory.

    Raises if the cluster names none; set ``spark.checkpoint.dir`` (or call
    ``SparkContext.setCheckpointDir``) to a shared folder first.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("no shared work folder: set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the work root for one run of one job."""
    return f"{work_root(spark)}/telemetry_lake/{purpose}-{uuid.uuid4().hex[:12]}"
