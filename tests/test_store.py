"""Store scenarios on small feeds made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidyshard.plans.replay import LoadContext, apply_runs, converged, replay
from tidyshard.plans.store import AUDIT_SCHEMA, Store
from tidyshard.session import new_work_path

from feeds import make_feed

HEADER = "order_id,order_date,region,category,customer,quantity,unit_price,currency\n"


def shard(*rows):
    return HEADER + "".join(r + "\n" for r in rows)


GOOD_A = shard("A1,2026-01-02,north,tools,C1,2,10.00,USD", "A2,2026-01-03,south,tools,C2,1,5.00,USD")
GOOD_A2 = shard("A1,2026-01-02,north,tools,C1,3,10.00,USD", "A3,2026-01-04,south,tools,C2,1,7.00,USD")
BAD_A = shard("A1,,north,tools,C1,2,10.00,USD")
GOOD_B = shard("B1,2026-02-02,east,paint,C3,1,2.50,USD")
ODD_NAMES = {"x/007": shard("N1,2026-01-02,r,c,k,1,1.00,USD"),
             "x/a b+c's \"q\".csv": shard("N2,2026-01-02,r,c,k,1,1.00,USD"),
             "x/ORDERS.CSV": shard("N3,2026-01-02,r,c,k,1,1.00,USD")}


def ctx_for(spark, files, requests, listed=None):
    return LoadContext.from_feed(make_feed(spark, files, requests, listed=listed))


def orders_of(store):
    return sorted((r.source_shard, r.order_id, r.quantity, r.loaded_by)
                  for r in store.orders().collect())


def audit_of(store):
    return sorted((r.source_shard, r.loaded_by, r.rows_in, r.rows_loaded, r.rows_rejected, r.rows_dupe)
                  for r in store.audit().collect())


def assert_files_hold_the_stored_rows(spark, store):
    """Any other reader of the Parquet files finds what the store itself gives."""
    for path, own in ((store.orders_path, store.orders()), (store.audit_path, store.audit())):
        plain = spark.read.parquet(path)
        as_rows = lambda df: sorted(tuple(map(str, r)) for r in df.select(*own.columns[:-1]).collect())
        assert as_rows(plain.withColumn("source_shard", F.col("source_shard").cast("string"))) == as_rows(own)


@pytest.fixture()
def store(spark):
    return Store(spark, new_work_path(spark, "test-store"))


def test_reload_replaces_and_emptied_shard(spark, store):
    files = {"d1/orders_shard_a.csv": GOOD_A, "d2/orders_shard_a.csv": GOOD_A2,
             "d3/orders_shard_a.csv": BAD_A, "d1/orders_shard_b.csv": GOOD_B}
    reqs = [(1, 1, "d1/orders_shard_a.csv", "w1"), (2, 1, "d1/orders_shard_b.csv", "w2"),
            (3, 2, "d2/orders_shard_a.csv", "w3"), (4, 3, "d3/orders_shard_a.csv", "w1"),
            (5, 3, "missing/orders_shard_c.csv", "w2")]
    ctx = ctx_for(spark, files, reqs)
    apply_runs(store, ctx, F.col("run_id") == 1)
    assert orders_of(store) == [("orders_shard_a.csv", "A1", 2, "w1"), ("orders_shard_a.csv", "A2", 1, "w1"),
                                ("orders_shard_b.csv", "B1", 1, "w2")]
    apply_runs(store, ctx, F.col("run_id") == 2)
    assert orders_of(store) == [("orders_shard_a.csv", "A1", 3, "w3"), ("orders_shard_a.csv", "A3", 1, "w3"),
                                ("orders_shard_b.csv", "B1", 1, "w2")]
    apply_runs(store, ctx, F.col("run_id") == 3)
    assert orders_of(store) == [("orders_shard_b.csv", "B1", 1, "w2")]
    assert audit_of(store) == [("orders_shard_a.csv", "w1", 1, 0, 1, 0), ("orders_shard_b.csv", "w2", 1, 1, 0, 0)]
    assert_files_hold_the_stored_rows(spark, store)
    # Run by run equals all runs at once.
    other = Store(spark, new_work_path(spark, "test-store"))
    replay(other, ctx)
    assert orders_of(other) == orders_of(store) and audit_of(other) == audit_of(store)


def test_reload_same_run_is_idempotent(spark, store):
    files = {"d1/orders_shard_a.csv": GOOD_A, "d1/orders_shard_b.csv": GOOD_B}
    ctx = ctx_for(spark, files, [(1, 1, "d1/orders_shard_a.csv", "w1"), (2, 1, "d1/orders_shard_b.csv", "w2")])
    apply_runs(store, ctx, F.col("run_id") == 1)
    first = (orders_of(store), audit_of(store))
    apply_runs(store, ctx, F.col("run_id") == 1, at=dt.datetime(2030, 1, 1))
    assert (orders_of(store), audit_of(store)) == first
    assert {r.load_ts for r in store.orders().collect()} == {dt.datetime(2030, 1, 1)}


def test_audit_rows_of_many_shards_are_written_by_several_tasks(spark, store):
    names = spark.range(40).select(F.format_string("s%d.csv", "id").alias("source_shard"))
    store.replace_audit(names.select("source_shard", *[F.lit(None).alias(f.name) for f in AUDIT_SCHEMA if f.name != "source_shard"]))
    assert store.audit().count() == 40
    assert len({path.rsplit("/", 1)[1].split("-")[1] for path in store.audit().inputFiles()}) > 1


def test_audit_files_do_not_grow_with_the_shards(spark, store):
    def rows(first, last, label):
        names = spark.range(first, last).select(F.format_string("s%d.csv", "id").alias("source_shard"), F.lit(label).alias("loaded_by"))
        return names.select(*[f.name if f.name in names.columns else F.lit(None).alias(f.name) for f in AUDIT_SCHEMA])

    store.replace_audit(rows(0, 300, "w1"))
    store.replace_audit(rows(290, 310, "w2"))
    assert len(store.audit().inputFiles()) <= 32
    store.clear_shards(rows(0, 285, "any").select("source_shard"))
    assert {r.source_shard: r.loaded_by for r in store.audit().collect()} == {f"s{i}.csv": "w1" if i < 290 else "w2" for i in range(285, 310)}


def test_a_load_shuffles_its_rows_once_and_cuts_large_files(spark, store, monkeypatch):
    monkeypatch.setattr("tidyshard.sources.shards.LINES_A_PART", 10)
    # Made-up rows: every id twice, some without an id, and each fifth line recorded twice.
    rows = [f"{'' if i % 10 == 7 else f' A{i % 50} '},2026-01-{1 + i // 50:02d},n,t,C,1,2.00,USD" for i in range(100)]
    path = "d1/orders_shard_a.csv"
    feed = make_feed(spark, {path: shard(*rows)}, [(1, 1, path, "w1")], repeat_lines=tuple((path, n) for n in range(2, 102, 5)))
    ctx = LoadContext.from_feed(feed)
    groups = converged(ctx).groups
    assert groups.select("part").distinct().count() > 1
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    replay(store, ctx)
    assert audit_of(store) == [("orders_shard_a.csv", "w1", 100, 45, 10, 45)]
    assert {(r.order_id, str(r.order_date)) for r in store.orders().collect()} == {(f"A{i}", "2026-01-01") for i in range(50) if i % 10 != 7}
