"""Reconciliation of deliveries, loads and reports.  All file contents are made up
for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from feeds import make_feed
from tidyshard.operators.cleaning import typed_orders
from tidyshard.plans import diagnostics, reconciliation
from tidyshard.plans.replay import LoadContext, converged_orders
from tidyshard.plans.reports import monthly_trend
from tidyshard.sources.shards import STANDARD_HEADER


def order(name, date, quantity=1, price="10.00"):
    return f"{name},{date},north,tools,C1,{quantity},{price},USD\n"


def small_feed(spark):
    """Shard a is loaded, then corrected; shard b is never requested."""
    head = STANDARD_HEADER + "\n"
    files = {
        "in/s1/d1/a.csv": head + order("A1", "2026-01-05") + order("A2", "2026-01-06") + order("A3", "") + order(" ", "2026-01-06"),
        "in/s1/d2/a.csv": head + order("A1", "2026-01-05", 3) + order("A4", "2026-02-01", 0),
        "in/s2/d2/b.csv": head + order("B1", "2026-02-01") + order("A3", "2026-13-01") + order("A2", "2026-02-01"),
        "c.csv": head,
    }
    return LoadContext.from_feed(make_feed(spark, files, [
        (1, 1, "in/s1/d1/a.csv", "w1"), (2, 2, "in/s1/d2/a.csv", "w1"), (3, 2, "c.csv", "w2")]))


def test_unstored_orders(spark):
    got = {r.order_id: (r.files, r.last_arrival.hour, r.reason) for r in reconciliation.unstored_orders(small_feed(spark)).collect()}
    assert got == {"A2": (2, 2, "replaced"), "A3": (2, 2, "rejected"), "A4": (1, 1, "rejected"), "B1": (1, 2, "not loaded")}


def test_revenue_restatements(spark):
    got = sorted(tuple(r) for r in reconciliation.revenue_restatements(small_feed(spark)).collect())
    january = dt.date(2026, 1, 1)
    assert got == [(1, january, 0, 2, 0.0, 20.0, False), (2, january, 2, 1, 20.0, 30.0, True)]


def test_reject_trend(spark):
    got = {(r.day.day, r.source, r.reason): (r.rows_in, r.rejected, r.rate, r.prior_rate)
           for r in reconciliation.reject_trend(small_feed(spark)).collect()}
    assert got == {
        (2, "s1", "missing_id"): (4, 1, 0.25, None), (3, "s1", "missing_id"): (2, 0, 0.0, 0.25),
        (2, "s1", "bad_date"): (4, 1, 0.25, None), (3, "s1", "bad_date"): (2, 0, 0.0, 0.25),
        (2, "s1", "bad_quantity"): (4, 0, 0.0, None), (3, "s1", "bad_quantity"): (2, 1, 0.5, 0.0),
        (2, "s1", "bad_price"): (4, 0, 0.0, None), (3, "s1", "bad_price"): (2, 0, 0.0, 0.0),
        **{(3, None, rule): (0, 0, None, None) for rule in ("missing_id", "bad_date", "bad_quantity", "bad_price")}}


def test_restatements_end_at_the_monthly_trend(spark, sf0001):
    ctx = LoadContext.read(spark, sf0001)
    rows = reconciliation.revenue_restatements(ctx).orderBy("month", "run_id").collect()
    last = {}
    for r in rows:
        assert (r.orders_before, r.revenue_before) == last.get(r.month, (0, 0.0))
        last[r.month] = (r.orders_after, r.revenue_after)
    trend = {r.month: (r.orders, r.revenue) for r in monthly_trend(converged_orders(ctx)).collect()}
    assert {month: totals for month, totals in last.items() if totals[0]} == trend


def test_unstored_and_stored_orders_make_up_all(spark, odd):
    ctx = LoadContext.read(spark, odd)
    unstored = {r.order_id for r in reconciliation.unstored_orders(ctx).select("order_id").collect()}
    stored = {r.order_id for r in converged_orders(ctx).select("order_id").collect()}
    listed = ctx.text.rows(ctx.feed.shard_files.select("file_path"))
    every = {r.id for r in listed.select(F.trim("order_id").alias("id")).distinct().collect() if r.id}
    assert not unstored & stored
    assert every - stored == unstored


def test_absurd_prices_do_not_stop_the_restatements(spark):
    head, january, huge = STANDARD_HEADER + "\n", dt.date(2026, 1, 1), "9" * 40
    ctx = LoadContext.from_feed(make_feed(spark, {
        "d1/a.csv": head + order("A1", "2026-01-05", price="0.10"), "d1/b.csv": head + order("B1", "2026-01-05", price=huge),
        "d2/b.csv": head + order("B1", "2026-01-05", price="0.20")}, [(1, 1, "d1/a.csv", "w1"), (2, 2, "d1/b.csv", "w1"), (3, 3, "d2/b.csv", "w1")]))
    got = sorted(tuple(r) for r in reconciliation.revenue_restatements(ctx).collect())
    assert got == [(1, january, 0, 1, 0.0, 0.1, False), (2, january, 1, 2, 0.1, 1e40, False), (3, january, 2, 2, 1e40, 0.3, True)]


def test_dropped_revenue_is_the_sum_of_the_other_copies(spark):
    text = STANDARD_HEADER + "\n" + order("A1", "2026-01-05", price="123456789012.50") + order("A1", "2026-01-06", price="0.10") + order("A2", "2026-01-06")
    ctx = LoadContext.from_feed(make_feed(spark, {"d1/a.csv": text}))
    assert [tuple(r) for r in diagnostics.duplicate_copies(typed_orders(ctx.text.rows())).collect()] == [("d1/a.csv", "A1", 2, 2, 123456789012.5, 0.1)]


def test_unstored_orders_do_not_gather_repeated_lines_first(spark):
    text, path = STANDARD_HEADER + "\n" + order("A1", "2026-01-05") + order("A2", ""), "d1/a.csv"
    ctx = LoadContext.from_feed(make_feed(spark, {path: text}, [(1, 1, path, "w1")], repeat_lines=((path, 2), (path, 3))))
    unstored = reconciliation.unstored_orders(ctx)
    assert [(r.order_id, r.files, r.reason) for r in unstored.collect()] == [("A2", 1, "rejected")]
    moved = [line for line in unstored._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not [line for line in moved if "line_no" in line]
