"""Shared folders for intermediate and output tables.

Jobs that write tables, and streaming queries that keep progress, need a
folder every executor can reach.  It is taken from the session's
``spark.checkpoint.dir`` setting (shared storage on a cluster), so nothing is
written to a machine-local temporary folder.
"""

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage to run jobs that write tables"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of job ``name``, under the shared root."""
    return f"{shared_root(spark)}/blotter/{name}-{uuid.uuid4().hex[:12]}"
