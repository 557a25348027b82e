"""Apply load runs to the store.

Every successful request for shard B replaces all of B's rows, and whether a
request succeeds does not depend on the store (see ``plans.requests``).  So
applying a batch of consecutive runs one after another leaves each shard
exactly as its last successful load in the batch left it, and shards the
batch does not touch keep their rows.  A batch is therefore loaded in one
Spark job: pick each shard's last successful request, transform those files
together, then overwrite the affected partitions of ``orders`` and
``load_audit``.  Replaying all runs is one batch; a daily load is a batch of
one run; an interrupted replay resumes with the runs not yet recorded as
complete.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshard.operators.loading import FileLoad, load_files
from tidyshard.plans.requests import request_outcomes
from tidyshard.plans.store import ORDERS_SCHEMA, Store, load_time
from tidyshard.session import keep_small, new_work_path
from tidyshard.sources.feed import Feed, read_feed
from tidyshard.sources.shards import ShardText


@dataclass(frozen=True)
class LoadContext:
    """The feed, its parsed text and the outcome of every request."""

    feed: Feed
    text: ShardText
    outcomes: DataFrame

    @classmethod
    def from_feed(cls, feed: Feed) -> "LoadContext":
        text = ShardText(feed.shard_lines)
        outcomes = keep_small(request_outcomes(feed.shard_files, text, feed.load_requests), "outcomes")
        return cls(feed, text, outcomes)

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> "LoadContext":
        return cls.from_feed(read_feed(spark, source))

    def run_ids(self, after: int | None = None) -> list[int]:
        """Distinct run ids in increasing order, optionally only later runs.
        One id per load run (about one a day), so the list stays small."""
        runs = self.outcomes.select("run_id").distinct()
        if after is not None:
            runs = runs.filter(F.col("run_id") > after)
        return [r.run_id for r in runs.orderBy("run_id").collect()]


def last_successes(outcomes: DataFrame, runs: Column | None = None) -> DataFrame:
    """Per shard, the last successful request among the selected runs.

    A run cannot hold two successful requests for one shard name (they would
    collide), so the latest run identifies the request."""
    ok = outcomes.filter(F.col("ok"))
    if runs is not None:
        ok = ok.filter(runs)
    last = F.max_by(F.struct("request_id", "run_id", "file_path", "loaded_by"), "run_id")
    return (ok.groupBy("source_shard").agg(last.alias("w"))
            .select("source_shard", "w.request_id", "w.run_id", "w.file_path", "w.loaded_by"))


def stamp_orders(orders: DataFrame, load_ts: Column, loaded_by: Column | None = None) -> DataFrame:
    """Clean rows with provenance, in the stored column order."""
    if loaded_by is not None:
        orders = orders.withColumn("loaded_by", loaded_by)
    return orders.withColumn("load_ts", load_ts).select(*ORDERS_SCHEMA.fieldNames())


def converged(ctx: LoadContext, runs: Column | None = None) -> FileLoad:
    """The files the store holds after the selected runs, transformed, with
    each file's loader label.  Lazy; nothing is written."""
    winners = last_successes(ctx.outcomes, runs).select("file_path", "loaded_by")
    return load_files(ctx.text, winners, keep=("loaded_by",))


def converged_orders(ctx: LoadContext, at: dt.datetime | None = None) -> DataFrame:
    """The orders a replay of all runs leaves in the store, without writing."""
    return stamp_orders(converged(ctx).orders, load_time(at))


def write_load(store: Store, load: FileLoad, at: dt.datetime | None = None,
               between_writes: Callable[[], None] | None = None) -> DataFrame:
    """Write a transformed batch: orders first, then the audit rows.

    Returns the audit rows written.  ``between_writes`` runs after the orders
    write and before the audit write (a crash there leaves the audit stale
    until the batch is applied again)."""
    ts = load_time(at)
    groups = load.groups.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        audit = keep_small(load.audit.withColumn("load_ts", ts), "audit")
        emptied = audit.filter(F.col("rows_loaded") == 0)
        store.replace_orders(stamp_orders(load.orders, ts), emptied, together=True)
        if between_writes is not None:
            between_writes()
        store.replace_audit(audit)
        return audit
    finally:
        groups.unpersist()


def apply_runs(store: Store, ctx: LoadContext, runs: Column | None = None,
               at: dt.datetime | None = None,
               between_writes: Callable[[], None] | None = None) -> DataFrame:
    """Apply the selected runs (all when None) as one batch and record them
    as complete.  Returns the audit rows written."""
    audit = write_load(store, converged(ctx, runs), at, between_writes)
    outcomes = ctx.outcomes if runs is None else ctx.outcomes.filter(runs)
    store.record_outcomes(outcomes)
    store.record_runs(outcomes.select("run_id").distinct(), at)
    return audit


def replay(store: Store, ctx: LoadContext, runs_per_batch: int | None = None,
           between_writes: Callable[[int], None] | None = None) -> None:
    """Apply every run not yet recorded as complete, in run order.

    With ``runs_per_batch`` the runs are applied in batches of that many,
    each recorded when done; a restart then resumes after the last complete
    batch and applies an interrupted batch again as a whole."""
    last = store.last_completed_run()
    pending = ctx.run_ids(after=last)
    if not pending:
        return
    size = runs_per_batch or len(pending)
    for i in range(0, len(pending), size):
        batch = pending[i:i + size]
        hook = (lambda b=batch[-1]: between_writes(b)) if between_writes else None
        cond = (F.col("run_id") >= batch[0]) & (F.col("run_id") <= batch[-1])
        apply_runs(store, ctx, cond, between_writes=hook)


# -- jobs over a feed folder ------------------------------------------------------

def new_store(spark: SparkSession) -> Store:
    return Store(spark, new_work_path(spark, "store"))


def replayed_store(spark: SparkSession, source: str) -> tuple[Store, LoadContext]:
    ctx = LoadContext.read(spark, source)
    store = new_store(spark)
    replay(store, ctx)
    return store, ctx


def replay_load_runs(spark: SparkSession, source: str) -> DataFrame:
    """Replay every load run into a new, empty store; return its orders."""
    store, _ = replayed_store(spark, source)
    return store.orders()


def final_load_audit(spark: SparkSession, source: str) -> DataFrame:
    """The audit table after replaying all runs: one row per shard."""
    store, _ = replayed_store(spark, source)
    return store.audit()
