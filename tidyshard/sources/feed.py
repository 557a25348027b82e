"""The three tables a loading job finds: the landing listing, the text of
every file line by line, and the log of load requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_FILES = "shard_files"
SHARD_LINES = "shard_lines"
LOAD_REQUESTS = "load_requests"


@dataclass(frozen=True)
class Feed:
    """The landing listing, the file lines and the load requests."""

    shard_files: DataFrame
    shard_lines: DataFrame
    load_requests: DataFrame


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, folder: str) -> Feed:
    """Read the feed tables stored as ``<folder>/<table>.parquet``.

    Columns are selected and typed explicitly so later steps prune what they
    do not use and see the same types whatever wrote the files.
    """
    files = _table(spark, folder, SHARD_FILES).select(
        F.col("file_path").cast("string"),
        F.col("arrived_at").cast("timestamp_ntz"))
    lines = _table(spark, folder, SHARD_LINES).select(
        F.col("file_path").cast("string"),
        F.col("line_no").cast("long"),
        F.col("line").cast("string"))
    requests = _table(spark, folder, LOAD_REQUESTS).select(
        F.col("request_id").cast("long"),
        F.col("run_id").cast("long"),
        F.col("requested_at").cast("timestamp_ntz"),
        F.col("file_path").cast("string"),
        F.col("loaded_by").cast("string"))
    return Feed(files, lines, requests)
