"""Reconcile deliveries, loads and reports: orders that were delivered but are not
stored, months that later loads changed, and sources whose exports get worse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyshard.functions.values import round_money
from tidyshard.operators.cleaning import RULES, typed_orders
from tidyshard.operators.loading import load_files
from tidyshard.plans.replay import LoadContext, last_successes
from tidyshard.session import keep_small

HUGE = 1e20  # amounts from here on are summed as doubles


def unstored_orders(ctx: LoadContext) -> DataFrame:
    """Every order id that a listed file holds but the store lacks after all runs.

    The reason is ``rejected`` if no file has a valid row of the id, ``replaced`` if
    a file with one was loaded and a later load of its shard removed it, and ``not
    loaded`` otherwise.  A stored id is one with a valid row in a file that the store
    holds, so the store itself need not be built."""
    loaded = ctx.outcomes.filter("ok").select("file_path").distinct().withColumn("loaded", F.lit(True))
    current = last_successes(ctx.outcomes).select("file_path", F.lit(True).alias("current"))
    files = (ctx.feed.shard_files.join(loaded, "file_path", "left").join(current, "file_path", "left")
             .fillna(False, ["loaded", "current"]))
    keep = ("arrived_at", "loaded", "current")
    # Nothing below counts lines, so repeated ones need not be found first.
    rows = typed_orders(ctx.text.rows(files, keep=keep, with_repeats=True), keep=keep)
    valid = F.col("is_valid")
    # A row per id and file first: an id repeated within a file meets itself there.
    per_file = (rows.groupBy("order_id", "file_path", *keep).agg(F.bool_or(valid).alias("is_valid"))
                .filter(F.length("order_id") > 0))
    return (per_file.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("files"), F.max("arrived_at").alias("last_arrival"),
                 F.bool_or(valid).alias("valid"), F.bool_or(valid & F.col("loaded")).alias("was_loaded"),
                 F.bool_or(valid & F.col("current")).alias("stored"))
            .filter(~F.col("stored"))
            .select("order_id", "files", "last_arrival",
                    F.when(~F.col("valid"), "rejected").when(F.col("was_loaded"), "replaced")
                    .otherwise("not loaded").alias("reason")))


def revenue_restatements(ctx: LoadContext) -> DataFrame:
    """Orders and revenue of each month just before and after every run that loaded
    a shard with orders in that month, or replaced one.

    ``restated`` tells whether a shard loaded in the run already had orders there.
    Only the totals of each file and month take part, so rows are grouped once."""
    ok = ctx.outcomes.filter("ok")
    replaced = F.lag("file_path").over(Window.partitionBy("source_shard").orderBy("run_id"))
    loads = ok.select("run_id", "file_path", replaced.alias("replaced"))
    # Decimals add and subtract without rounding noise; amounts that they cannot hold are summed as doubles.
    fits = F.abs("revenue") < HUGE
    months = keep_small(load_files(ctx.text, ok.select("file_path").distinct()).orders
                        .groupBy("file_path", F.trunc("order_date", "month").alias("month"))
                        .agg(F.count(F.lit(1)).alias("orders"),
                             F.coalesce(F.sum(F.when(fits, F.col("revenue")).try_cast("decimal(38,6)")), F.lit(0)).alias("revenue"),
                             F.count_if(~fits).alias("huge"),
                             F.coalesce(F.sum(F.when(~fits, F.col("revenue"))), F.lit(0.0)).alias("huge_revenue")), "months")
    added = loads.select("run_id", "file_path", F.lit(1).alias("sign"))
    removed = loads.select("run_id", F.col("replaced").alias("file_path"), F.lit(-1).alias("sign"))
    sums = ["orders", "revenue", "huge", "huge_revenue"]
    signed = lambda c: F.sum(F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c))).alias(c)
    steps = (added.unionByName(removed).join(months, "file_path").groupBy("run_id", "month")
             .agg(*map(signed, sums), F.bool_or(F.col("sign") < 0).alias("restated")))
    by_run = Window.partitionBy("month").orderBy("run_id")
    so_far = by_run.rowsBetween(Window.unboundedPreceding, 0)
    after = steps.select("run_id", "month", "restated", *(F.sum(c).over(so_far).alias(c) for c in sums))
    total = F.when(F.col("huge") > 0, F.col("revenue").cast("double") + F.col("huge_revenue")).otherwise(round_money("revenue").cast("double"))
    states = after.select("run_id", "month", "restated", F.col("orders").alias("orders_after"), total.alias("revenue_after"))
    return states.select("run_id", "month", F.lag("orders_after", 1, 0).over(by_run).alias("orders_before"), "orders_after",
                         F.lag("revenue_after", 1, 0.0).over(by_run).alias("revenue_before"), "revenue_after", "restated")


def reject_trend(ctx: LoadContext) -> DataFrame:
    """Share of rows that break each validation rule, per day and source of the files
    loaded, beside the share over all earlier days of the source.

    The source is the second part of a file's path, null for paths of fewer than
    three parts.  A share without rows to divide by is null."""
    parts = F.split("file_path", "/")
    loads = ctx.outcomes.filter("ok").select(
        "file_path", F.to_date("requested_at").alias("day"), F.when(F.size(parts) > 2, parts[1]).alias("source"))
    counts = (typed_orders(ctx.text.rows(loads.select("file_path").distinct())).groupBy("file_path")
              .agg(F.count(F.lit(1)).alias("rows_in"), *[F.count_if(F.array_contains("reasons", rule)).alias(rule) for rule in RULES]))
    daily = (loads.join(counts, "file_path", "left").groupBy("day", "source")
             .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_in", *RULES)]))
    by_rule = daily.select("day", "source", "rows_in", F.inline(F.array(
        *[F.struct(F.lit(rule).alias("reason"), F.col(rule).alias("rejected")) for rule in RULES])))
    earlier = Window.partitionBy("source", "reason").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return by_rule.select("day", "source", "reason", "rows_in", "rejected",
                          F.try_divide("rejected", "rows_in").alias("rate"),
                          F.try_divide(F.sum("rejected").over(earlier), F.sum("rows_in").over(earlier)).alias("prior_rate"))


# -- jobs over a feed folder ------------------------------------------------------

def unstored_orders_job(spark: SparkSession, source: str) -> DataFrame:
    return unstored_orders(LoadContext.read(spark, source))


def revenue_restatements_job(spark: SparkSession, source: str) -> DataFrame:
    return revenue_restatements(LoadContext.read(spark, source))


def reject_trend_job(spark: SparkSession, source: str) -> DataFrame:
    return reject_trend(LoadContext.read(spark, source))
