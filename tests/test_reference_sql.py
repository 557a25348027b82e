"""Spark jobs against the DuckDB reference statements, on the shared feed
and on the small copy with nulls, repeated rows and repeated keys."""

import pytest

from tidyshard.operators.cleaning import typed_orders
from tidyshard.plans import reports
from tidyshard.plans import reference_sql as R
from tidyshard.plans.replay import LoadContext, converged, converged_orders
from tidyshard.plans.requests import failed_requests
from tidyshard.sources.shards import header_check

from frames import assert_same, feed_connection


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    return LoadContext.read(spark, folder), feed_connection(folder)


def test_header_check(case):
    ctx, con = case
    assert_same(header_check(ctx.feed.shard_files, ctx.text), con, R.HEADER_CHECK_SQL)


def test_line_census(case):
    ctx, con = case
    assert_same(ctx.text.census(), con, R.LINE_CENSUS_SQL)


def test_rows_read(case):
    ctx, con = case
    assert_same(ctx.text.rows(), con, R.READ_SHARD_ROWS_SQL)


def test_clean_orders_and_audit(case):
    from tidyshard.operators.loading import load_files
    ctx, con = case
    load = load_files(ctx.text)
    assert_same(load.orders, con, R.CLEAN_ORDERS_SQL)
    listed = ctx.feed.shard_files.select("file_path").distinct()
    assert_same(load_files(ctx.text, listed).audit, con, R.AUDIT_COUNTS_SQL)


def test_failed_requests(case):
    ctx, con = case
    assert_same(failed_requests(ctx.outcomes), con, R.FAILED_REQUESTS_SQL)


def test_converged_orders_and_audit(case):
    ctx, con = case
    assert_same(converged_orders(ctx).drop("load_ts"), con, R.CONVERGED_ORDERS_SQL)
    assert_same(converged(ctx).audit.drop("file_path"), con, R.FINAL_AUDIT_SQL)


@pytest.mark.parametrize("name,sql", [
    ("revenue_by_region", R.REVENUE_BY_REGION_SQL),
    ("revenue_by_category", R.REVENUE_BY_CATEGORY_SQL),
    ("monthly_trend", R.MONTHLY_TREND_SQL),
    ("customer_retention", R.CUSTOMER_RETENTION_SQL),
    ("top_customers", R.TOP_CUSTOMERS_SQL),
    ("store_summary", R.STORE_SUMMARY_SQL),
])
def test_order_reports(case, name, sql):
    ctx, con = case
    orders = converged_orders(ctx)
    assert_same(getattr(reports, name)(orders), con, sql)


@pytest.mark.parametrize("name,sql", [
    ("audit_report", R.AUDIT_REPORT_SQL),
    ("quality_summary", R.QUALITY_SUMMARY_SQL),
])
def test_audit_reports(case, name, sql):
    ctx, con = case
    assert_same(getattr(reports, name)(converged(ctx).audit), con, sql)
