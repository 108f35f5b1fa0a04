"""Where jobs write their tables and checkpoints.

On a cluster every executor must see the same folder, so jobs write below the folder named by
`spark.checkpoint.dir`, which the cluster sets to shared storage. Only when a session has none
(a local run or a test) is a fresh local folder taken and set as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder, which is also where `DataFrame.checkpoint` writes. A local
    folder is taken only when none is configured."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="shoplens-")
        _log.warning("spark.checkpoint.dir is not set; using local folder %s (local runs only)", root)
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A fixed path below the shared folder for a job's output, so a rerun replaces it."""
    return "/".join([shared_root(spark), "shoplens", *parts])


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Where a job over the tables of `data_dir` writes unless told otherwise: a rerun over the same
    folder replaces the output, a run over another folder leaves it alone."""
    folder = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return job_path(spark, "outputs", folder, *parts)
