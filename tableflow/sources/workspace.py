"""Shared work folders for staged files, snapshots and stream checkpoints.

Jobs that write intermediate or published tables put them under the folder
the cluster names in ``spark.checkpoint.dir``, which every executor can reach.
A machine-local temporary folder would be lost with its executor, so on a
cluster the setting is required.  Only a ``local[...]`` session, whose
executors all live in one process on one machine, gets a fresh temporary
folder when the setting is missing; it is then recorded in the session so
later jobs reuse it.  Each call takes a new, uniquely named sub-folder, so
concurrent or repeated runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder from ``spark.checkpoint.dir``."""
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    sc = spark.sparkContext
    if not base:
        base = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="tableflow-")
        spark.conf.set(CHECKPOINT_DIR_KEY, base)
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run of ``purpose`` under the shared folder."""
    return f"{shared_dir(spark)}/tableflow/{purpose}/{uuid.uuid4().hex}"
