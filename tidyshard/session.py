"""Where jobs keep what they write between steps.

Jobs write intermediate tables and stores under the folder the session names
in ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder), which on
a cluster is shared storage every executor can reach.  Only a local session
without that setting gets a private temporary folder, as tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidyshard-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running tidyshard jobs")
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for one job's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def keep_small(df: DataFrame, name: str) -> DataFrame:
    """Write a small table (one row per file or per request) that several steps
    read, and read it back, so none of them repeats its work."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
