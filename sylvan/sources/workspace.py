"""Where jobs write their tables and streaming checkpoints.

Output goes under the session's ``spark.checkpoint.dir``, a folder every
executor can reach on a cluster.  Only a local-mode session with no such
setting gets a fresh temporary folder of its own.  Each run writes into a new
sub-folder, so a job never overwrites or removes data it did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="sylvan-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running sylvan jobs")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/sylvan/{job}/{uuid.uuid4().hex}"
