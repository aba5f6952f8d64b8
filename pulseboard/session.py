"""Session settings every job relies on, and where jobs keep their outputs.

Days and 15-minute buckets are UTC, so the session time zone must be UTC.
Output tables go below ``spark.sql.warehouse.dir`` (shared storage on a
cluster); lineage is cut in ``spark.checkpoint.dir``.  Both are read from the
session; nothing here picks a machine-local folder on its own.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on (UTC days, AQE, dynamic overwrite)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "pulseboard", **conf) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    # Checkpoint files go once nothing refers to them any more.
    own = {"spark.ui.enabled": "false", "spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
    for key, value in {**SESSION_DEFAULTS, **own, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def warehouse_dir(spark: SparkSession) -> str:
    return _strip_scheme(spark.conf.get("spark.sql.warehouse.dir"))


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, the same from every working directory."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables a job writes when it was given input tables from ``data_dir``.

    One folder per input location, so runs over different inputs never mix.
    """
    tag = hashlib.sha1(_qualified(spark, data_dir).encode()).hexdigest()[:10]
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    return os.path.join(warehouse_dir(spark), "pulseboard", f"{base}-{tag}")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    When a local session has none, a folder below the warehouse is set.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
    path = os.path.join(warehouse_dir(spark), "pulseboard", "_checkpoints")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path
