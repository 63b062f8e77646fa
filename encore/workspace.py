"""Where a job may write intermediate and stored tables.

Jobs write only below the shared folder the cluster names in
``spark.checkpoint.dir``; that folder is reachable from every executor, so
written tables and checkpoints survive executor loss.  A local-mode session
without the setting gets a fresh private folder, so tests run anywhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session (set for local runs if unset)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="encore-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/encore/{purpose}-{uuid.uuid4().hex[:12]}"
