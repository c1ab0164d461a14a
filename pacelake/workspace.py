"""Where jobs keep intermediate and side-output folders.

Jobs write into a run folder below the shared checkpoint directory the cluster names in
``spark.checkpoint.dir``, so that every executor sees the same files and a lost executor does
not lose them.  A local session without that setting gets a fresh temporary folder instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory; on a local master without one, a new temporary folder."""
    sc = spark.sparkContext
    existing = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pacelake-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
