"""Outcome of every load request, decided before anything is written.

Whether a request can be applied depends only on the feed: its file must be
listed, its header must name the eight order columns once, and no other
request of the same run may name a file with the same base name.  None of
this depends on what earlier runs wrote, which is what lets a replay of many
runs be computed as one set-based job (see ``tidyshard.plans.replay``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyshard.sources.shards import ShardText, base_name, header_check

MISSING_FILE = "missing file"
NAME_COLLISION = "name collision"


def unique_requests(load_requests: DataFrame) -> DataFrame:
    """Requests with repeated ``request_id`` records counted once."""
    return (load_requests
            .groupBy("request_id")
            .agg(F.min("run_id").alias("run_id"),
                 F.min("requested_at").alias("requested_at"),
                 F.min("file_path").alias("file_path"),
                 F.min("loaded_by").alias("loaded_by")))


def request_outcomes(shard_files: DataFrame, text: ShardText, load_requests: DataFrame) -> DataFrame:
    """One row per request: ``ok`` and, when not ok, the first error of
    ``missing file``, the header check's error, or ``name collision``."""
    reqs = unique_requests(load_requests).withColumn("source_shard", base_name("file_path"))
    checks = header_check(shard_files, text).select(
        "file_path", F.col("ok").alias("header_ok"), F.col("error").alias("header_error"))
    per_name = (reqs.groupBy("run_id", "source_shard")
                .agg(F.count(F.lit(1)).alias("same_name")))
    error = (F.when(F.col("header_ok").isNull(), F.lit(MISSING_FILE))
             .when(~F.col("header_ok"), F.col("header_error"))
             .when(F.col("same_name") > 1, F.lit(NAME_COLLISION)))
    return (reqs.join(checks, "file_path", "left")
            .join(per_name, ["run_id", "source_shard"])
            .select("request_id", "run_id", "requested_at", "file_path", "source_shard",
                    "loaded_by", error.isNull().alias("ok"), error.alias("error")))


def failed_requests(outcomes: DataFrame) -> DataFrame:
    return (outcomes.filter(~F.col("ok"))
            .select("request_id", "run_id", "file_path", "source_shard", "error"))
