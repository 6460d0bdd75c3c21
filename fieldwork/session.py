"""Session settings and the shared scratch area.

Jobs that cut lineage or stage intermediate files use the folder named by the
session's ``spark.checkpoint.dir``; on a cluster that is shared storage. Only
when the setting is absent (a laptop or a test run) is a private folder made.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on: UTC for epoch arithmetic,
# adaptive execution for skewed joins and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "fieldwork", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for ``DataFrame.checkpoint``.

    Uses ``spark.checkpoint.dir`` when the cluster names one; otherwise makes a
    private folder if the session runs on this machine alone, and refuses otherwise. Sessions
    without a local SparkContext (Spark Connect) rely on the setting alone.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        root = configured or current
    elif configured:
        if sc is not None:
            sc.setCheckpointDir(configured)
        root = configured
    elif sc is None or not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to shared storage: a folder of one machine is out of others' reach")
    else:
        root = tempfile.mkdtemp(prefix="fieldwork-checkpoints-")
        sc.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint area."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
