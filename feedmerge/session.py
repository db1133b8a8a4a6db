"""Where a job may write its own intermediate and output folders.

Jobs that need a scratch location use the shared folder named by the
session's ``spark.checkpoint.dir`` or, where it is unset, by the environment
variable FEEDMERGE_SCRATCH.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

SCRATCH_VARIABLE = "FEEDMERGE_SCRATCH"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if SCRATCH_VARIABLE in os.environ:
        sc.setCheckpointDir(os.environ[SCRATCH_VARIABLE])
        return os.environ[SCRATCH_VARIABLE].rstrip("/")
    raise RuntimeError(f"set spark.checkpoint.dir or {SCRATCH_VARIABLE} to a folder that all executors share")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/feedmerge/{name}/{uuid.uuid4().hex}"
