"""Locations for the files a job writes.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``; without one, a cluster whose warehouse is a local
folder is refused.  Only when a session has none is one set, under the
session's warehouse folder, which is shared storage on a cluster.  Each run
gets a fresh sub-folder, so a job never overwrites or removes a path it did
not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set under the warehouse folder only if missing."""
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() if sc else None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_lakestar_checkpoints"
        master = spark.conf.get("spark.master", "local")
        if not master.startswith("local") and root.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of ``label``."""
    return f"{checkpoint_root(spark)}/lakestar-runs/{label}-{uuid.uuid4().hex}"
