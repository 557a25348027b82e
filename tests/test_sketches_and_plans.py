"""Sketch reports against exact answers, and plan properties that matter at
scale: no Python in the hot path and map-side reduction before shuffles."""

import bisect

from pyspark.sql import functions as F

from tidyshard.operators.loading import load_files
from tidyshard.plans import diagnostics, reports
from tidyshard.plans.replay import LoadContext, converged_orders
from tidyshard.sources.feed import read_feed
from tidyshard.sources.shards import STANDARD_HEADER, ShardText

from feeds import make_feed


def made_up_orders(spark, n=20000):
    # One customer holds a third of the rows, as a skewed feed can.
    rows = [(f"O{i}", "R" + str(i % 3), "cat" + str(i % 4),
             "HOT" if i % 3 == 0 else f"C{i % 5000}", float(1 + (i * 7919) % 1000), "s.csv")
            for i in range(n)]
    return spark.createDataFrame(rows, "order_id string, region string, category string, customer string, "
                                       "revenue double, source_shard string")


def test_approx_distinct_within_five_percent(spark):
    orders = made_up_orders(spark)
    exact = {r.region: r.n for r in orders.filter("customer != ''").groupBy("region")
             .agg(F.count_distinct("customer").alias("n")).collect()}
    for r in reports.approx_distinct_customers_by_region(orders).collect():
        assert abs(r.customers - exact[r.region]) <= 0.05 * exact[r.region]


def test_quantile_rank_error(spark):
    orders = made_up_orders(spark)
    values = {}
    for r in orders.select("category", "revenue").collect():
        values.setdefault(r.category, []).append(r.revenue)
    for r in reports.approx_revenue_quantiles_by_category(orders).collect():
        vals = sorted(values[r.category])
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_frequent_customers_exact(spark):
    orders = made_up_orders(spark)
    got = {r.customer: r.orders for r in reports.frequent_customers(orders, 0.01).collect()}
    assert got == {"HOT": 6667}


def test_no_python_udf_and_partial_aggregation(spark, sf001):
    ctx = LoadContext.read(spark, sf001)
    plan = reports.revenue_by_region(converged_orders(ctx))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    groups_plan = load_files(ctx.text).groups._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in groups_plan and "partial_count" in groups_plan


def test_results_do_not_depend_on_the_join(spark, sf0001):
    text = LoadContext.read(spark, sf0001).text
    most = "spark.sql.autoBroadcastJoinThreshold"

    def orders():
        return sorted(map(tuple, load_files(text).orders.collect()), key=str)

    with_broadcast = orders()
    assert "BroadcastHashJoin" in text.rows()._jdf.queryExecution().executedPlan().toString()
    spark.conf.set(most, "-1")
    try:
        assert "SortMergeJoin" in text.rows()._jdf.queryExecution().executedPlan().toString()
        assert orders() == with_broadcast
    finally:
        spark.conf.unset(most)


def test_choosing_rows_by_parsed_values_does_not_parse_in_a_filter(spark, sf0001):
    feed = read_feed(spark, sf0001)
    rejected = diagnostics.quarantine(ShardText(feed.shard_lines), diagnostics.listed_files(feed.shard_files))
    for rows in (rejected, diagnostics.derive_revenue_job(spark, sf0001), diagnostics.dedup_first_per_shard_job(spark, sf0001)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert "RLIKE" in plan and not [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line]


def test_census_counts_repeated_lines_once_without_grouping_by_line(spark):
    lines = spark.range(1, 70001).select(F.lit("d/a.csv").alias("file_path"), F.col("id").alias("line_no"), F.when(F.col("id") == 1, STANDARD_HEADER)
                                         .when(F.col("id") % 7 == 0, "").when(F.col("id") % 5 == 0, "x,y").otherwise("A,2026-01-02,n,t,C,1,2.0,USD").alias("line"))
    census = ShardText(lines.unionByName(lines.filter("line_no % 3 = 0"))).census()
    assert [tuple(r) for r in census.collect()] == [("d/a.csv", 70000, True, 47999, 10000, 12000)]
    groups = [line for line in census._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert groups and not [line for line in groups if "line_no" in line.split("]")[0]]


def test_a_load_reads_dates_without_patterns_and_builds_no_reasons(spark):
    text = ShardText(make_feed(spark, {"d1/orders_shard_a.csv": "order_id,order_date,region,category,customer,quantity,unit_price,currency\nA1,2026-01-02,n,t,C1,1,2.00,USD\n"}).shard_lines)
    plan = load_files(text).groups._jdf.queryExecution().optimizedPlan().toString()
    assert "gettimestamp" not in plan and "missing_id" not in plan


def test_a_load_counts_repeated_lines_once_without_removing_them_first(spark):
    path = "d1/orders_shard_a.csv"
    # Made-up rows: an id three times, one of its lines recorded twice, and a rejected line recorded twice.
    rows = ["A1,2026-01-03,n,t,C,1,2.00,USD", "A1,2026-01-02,n,t,C,1,2.00,USD", "A1,2026-01-04,n,t,C,1,2.00,USD", "A2,,n,t,C,1,2.00,USD", "A3,,n,t,C,1,2.00,USD"]
    load = load_files(ShardText(make_feed(spark, {path: "\n".join([STANDARD_HEADER, *rows])}, repeat_lines=((path, 3), (path, 5))).shard_lines))
    assert load.audit.select("rows_in", "rows_loaded", "rows_rejected", "rows_dupe").collect() == [(5, 1, 2, 2)]
    assert [(r.order_id, str(r.order_date)) for r in load.orders.collect()] == [("A1", "2026-01-02")]
    assert "HashAggregate" not in load.groups._jdf.queryExecution().executedPlan().toString()
