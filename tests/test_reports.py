"""Reports, checks and quarantine with expected values worked out by hand, in
their stated order.  The feed is made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidyshard.operators.loading import load_files
from tidyshard.plans import diagnostics, reports
from tidyshard.session import new_work_path
from tidyshard.sources.shards import STANDARD_HEADER, ShardText

from feeds import make_feed

A, B = "d1/orders_shard_a.csv", "d1/orders_shard_b.csv"
FILES = {
    A: STANDARD_HEADER + "\nA1,2026-01-02,north,tools,C1,2,10.00,USD\nA1,2026-01-05,north,tools,C1,1,10.00,USD\n"
                         "A2,,south,tools,C2,1,5.00,USD\nA3,2026-01-03\n",
    B: STANDARD_HEADER + "\nB1,2026-02-02,east,paint,C3,1,2.50,EUR\nB2,2026-02-03,east,paint,C1,4,2.50,EUR\n",
}


@pytest.fixture(scope="module")
def folder(spark):
    feed = make_feed(spark, FILES, [(1, 1, A, "w1"), (2, 2, B, "w2")], repeat_lines=((A, 4), (A, 5)))
    path = new_work_path(spark, "test-feed")
    for name in ("shard_files", "shard_lines", "load_requests"):
        getattr(feed, name).write.parquet(f"{path}/{name}.parquet")
    return path


def test_converged_report(spark, folder):
    got = {name: [tuple(r) for r in df.collect()] for name, df in reports.converged_report(spark, folder).items()}
    assert got == {
        "store_summary": [(3, 2, 2)],
        "revenue_by_region": [("NORTH", 1, 20.0, 20.0), ("EAST", 2, 12.5, 6.25)],
        "revenue_by_category": [("tools", 1, 20.0), ("paint", 2, 12.5)],
        "monthly_trend": [(dt.date(2026, 1, 1), 1, 20.0), (dt.date(2026, 2, 1), 2, 12.5)],
        "top_customers": [("C1", 2, 30.0), ("C3", 1, 2.5)],
        "audit_report": [("w1", "orders_shard_a.csv", 3, 1, 1, 1, 33.3), ("w2", "orders_shard_b.csv", 2, 2, 0, 0, 100.0)],
        "quality_summary": [(5, 3, 1, 1, 60.0)],
    }
    lines = [(r.report, json.loads(r.line)) for r in reports.converged_report_job(spark, folder).collect()]
    assert len(lines) == 12
    assert ("store_summary", {"n": 3, "shards": 2, "workers": 2}) in lines
    assert [line["region"] for name, line in lines if name == "revenue_by_region"] == ["NORTH", "EAST"]


def test_quarantine_holds_rejected_and_malformed_lines_once(spark, folder):
    got = sorted((r.file_path, r.source_shard, r.line_no, r.reasons, r.line) for r in diagnostics.quarantine_rejects_job(spark, folder).collect())
    assert got == [(A, "orders_shard_a.csv", 4, ["bad_date"], "A2,,south,tools,C2,1,5.00,USD"),
                   (A, "orders_shard_a.csv", 5, ["malformed"], "A3,2026-01-03")]


def test_provenance(spark):
    at = dt.datetime(2026, 5, 1, 12)
    orders = load_files(ShardText(make_feed(spark, FILES).shard_lines)).orders
    got = {r.order_id: (r.source_shard, r.loaded_by, r.load_ts) for r in diagnostics.stamp_provenance(orders, "w7", at).collect()}
    assert got == {"A1": ("orders_shard_a.csv", "w7", at), "B1": ("orders_shard_b.csv", "w7", at), "B2": ("orders_shard_b.csv", "w7", at)}


def test_quarantine_writes_one_file_for_a_small_shard(spark):
    rows = spark.range(400).repartition(8).select(F.format_string("s%d.csv", F.col("id") % 5).alias("source_shard"), F.col("id").alias("line_no"))
    back = diagnostics.write_quarantine(rows, new_work_path(spark, "test-quarantine"))
    assert back.count() == 400 and len(back.inputFiles()) == 5
