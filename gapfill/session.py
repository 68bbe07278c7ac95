"""Where jobs keep the tables they write for themselves.

Stateful and incremental jobs (stream checkpoints, stored tables, merge
staging) live under the shared folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. A job never falls
back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; fails when none is configured."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:
            d = None
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return d.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/gapfill/{job}/{uuid.uuid4().hex}"
