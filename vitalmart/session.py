"""Session settings and the shared work folder where jobs write table versions."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on.

    Times are interpreted in UTC, and adaptive execution re-plans joins and
    coalesces shuffle partitions from runtime sizes.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # a JSON object that repeats a key is read with the key's last value, not dropped
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage.  When it is unset and the
    session runs in local mode (tests, a laptop), a private folder is created and
    registered; in any other mode an unset value is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="vitalmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run under the shared root (never reused)."""
    base = checkpoint_root(spark).rstrip("/")
    return f"{base}/vitalmart-runs/{label}-{uuid.uuid4().hex[:12]}"
