"""Where jobs write their tables and streaming checkpoints.

Jobs write below the session's checkpoint directory (``spark.checkpoint.dir``,
or the directory set with ``SparkContext.setCheckpointDir``), which on a
cluster is a shared file system every executor can reach. Each run takes a
fresh sub-folder, so no run ever overwrites or deletes another run's output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    A local session that names none gets a fresh one, set on its context;
    cluster sessions are expected to configure ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="orderlens-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/orderlens/{job}/{uuid.uuid4().hex}"
