"""Session construction and the shared folder for checkpoints and snapshots.

Snapshots, stream checkpoints and lineage checkpoints all live under one root: the
``spark.checkpoint.dir`` the cluster names.  Only a local-mode session without that setting
(tests, a laptop) gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # JSON objects with a repeated key keep the last value, as JavaScript's JSON.parse does.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "hotspot-analytics",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"):
        spark.conf.set(key, {**SESSION_DEFAULTS, **(conf or {})}[key])
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and snapshots, taken from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder; any other
    session without it is an error, since executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="hotspot-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, never used folder under the checkpoint root for one output of one run."""
    return f"{checkpoint_root(spark)}/{label}/{uuid.uuid4().hex}"
