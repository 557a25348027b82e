"""Reports over the converged store.

Each report is a function of the stored ``orders`` or ``load_audit``
DataFrame, so it runs the same on a store read from disk or on the orders a
replay would write.  Grouped reports aggregate partially on every task
before the shuffle, so a customer or region holding a large share of the
rows costs no more than any other.  Money is rounded once, to cents with
halves away from zero, after summing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyshard.functions.values import ascii_lower, percent_kept, round_money
from tidyshard.plans.replay import LoadContext, converged, converged_orders, replayed_store
from tidyshard.session import keep_small


def _counts(*extra):
    return [F.count(F.lit(1)).alias("orders"), *extra]


def store_summary(orders: DataFrame) -> DataFrame:
    """The banner: clean rows, distinct shards and distinct loaders."""
    return orders.agg(F.count(F.lit(1)).alias("n"),
                      F.count_distinct("source_shard").alias("shards"),
                      F.count_distinct("loaded_by").alias("workers"))


def revenue_by_region(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("region")
            .agg(*_counts(round_money(F.sum("revenue")).alias("revenue"),
                          round_money(F.avg("revenue")).alias("avg_order")))
            .orderBy(F.desc("revenue"), F.asc_nulls_last("region")))


def revenue_by_category(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("category")
            .agg(*_counts(round_money(F.sum("revenue")).alias("revenue")))
            .orderBy(F.desc("revenue"), F.asc_nulls_last("category")))


def monthly_trend(orders: DataFrame) -> DataFrame:
    """Orders and revenue per calendar month of order date; months without
    orders are absent."""
    return (orders.groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(*_counts(round_money(F.sum("revenue")).alias("revenue")))
            .orderBy("month"))


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers come back: for each month of first orders (cohort), the
    customers, orders and revenue of that month and every later one.

    Orders without a customer are left out, months without orders are absent, and
    revenue is not rounded.  Orders are added up per customer and month first, so the
    windows see one row for each month that a customer, or a cohort, has orders in."""
    months = (orders.where(F.col("customer") != "")
              .groupBy("customer", F.trunc("order_date", "month").alias("month"))
              .agg(*_counts(F.sum("revenue").alias("revenue")))
              .withColumn("cohort", F.min("month").over(Window.partitionBy("customer"))))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return (months.groupBy("cohort", "month")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
            .withColumn("cohort_size", size)
            .select("cohort", "month", F.months_between("month", "cohort").cast("long").alias("months_since"), "cohort_size",
                    "customers", (F.col("customers") / F.col("cohort_size")).alias("retained"), "orders", "revenue"))


def top_customers(orders: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with the greatest rounded spend (a distributed top-k)."""
    return (orders.groupBy("customer")
            .agg(*_counts(round_money(F.sum("revenue")).alias("spend")))
            .orderBy(F.desc("spend"), F.asc_nulls_last("customer"))
            .limit(k))


def audit_report(audit: DataFrame) -> DataFrame:
    return (audit.select("loaded_by", "source_shard", "rows_in", "rows_loaded",
                         "rows_rejected", "rows_dupe",
                         percent_kept("rows_loaded", "rows_in").alias("pct_kept"))
            .orderBy("source_shard"))


def quality_summary(audit: DataFrame) -> DataFrame:
    """Store-wide totals; the share kept is a ratio of sums."""
    sums = audit.agg(F.sum("rows_in").alias("total_raw"),
                     F.sum("rows_loaded").alias("total_clean"),
                     F.sum("rows_rejected").alias("total_rejected"),
                     F.sum("rows_dupe").alias("total_dupe"))
    return sums.select("*", percent_kept("total_clean", "total_raw").alias("pct_kept"))


def store_status(orders: DataFrame, audit: DataFrame) -> DataFrame:
    """Stored order rows and audited shards, as one row."""
    tagged = (orders.select(F.lit(1).alias("o"), F.lit(0).alias("a"))
              .unionByName(audit.select(F.lit(0).alias("o"), F.lit(1).alias("a"))))
    return tagged.agg(F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("orders"),
                      F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("shards_loaded"))


def monthly_trend_by_region(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("region", F.trunc("order_date", "month").alias("month"))
            .agg(*_counts(round_money(F.sum("revenue")).alias("revenue")))
            .orderBy(F.asc_nulls_last("region"), "month"))


def revenue_by_region_category(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("region", "category")
            .agg(*_counts(round_money(F.sum("revenue")).alias("revenue")))
            .orderBy(F.asc_nulls_last("region"), F.asc_nulls_last("category")))


def revenue_by_currency(orders: DataFrame) -> DataFrame:
    """Orders and revenue per stated currency, in that currency's own units,
    with the number of shards using it."""
    return (orders.groupBy("currency")
            .agg(*_counts(round_money(F.sum("revenue")).alias("revenue"),
                          F.count_distinct("source_shard").alias("shards")))
            .orderBy(F.desc("orders"), F.asc_nulls_last("currency")))


def top_customers_by_region(orders: DataFrame, k: int = 5) -> DataFrame:
    """The k customers with the greatest spend within each region.

    ``row_number() <= k`` right after the window lets Spark keep only the
    top k of each region on every task before the shuffle, so a region with
    millions of customers moves k rows per task."""
    spend = (orders.groupBy("region", "customer")
             .agg(*_counts(round_money(F.sum("revenue")).alias("spend"))))
    rank = Window.partitionBy("region").orderBy(F.desc("spend"), F.asc_nulls_last("customer"))
    return (spend.withColumn("rank", F.row_number().over(rank))
            .filter(F.col("rank") <= k)
            .select("region", F.col("rank").cast("int"), "customer", "orders", "spend"))


def customer_activity(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("customer")
            .agg(*_counts(F.min("order_date").alias("first_order"),
                          F.max("order_date").alias("last_order"),
                          round_money(F.sum("revenue")).alias("spend"),
                          F.count_distinct("source_shard").alias("shards"))))


def cross_shard_duplicate_ids(orders: DataFrame) -> DataFrame:
    """Order ids stored under two or more shards (deduplication works only
    within a shard).  Rows are first reduced to one per (id, shard)."""
    per_shard = (orders.groupBy("order_id", "source_shard")
                 .agg(F.sum("revenue").alias("revenue")))
    return (per_shard.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("shards"),
                 F.array_sort(F.collect_list("source_shard")).alias("source_shards"),
                 F.sum("revenue").alias("revenue"))
            .filter(F.col("shards") >= 2)
            .select("order_id", "shards", "source_shards",
                    round_money("revenue").alias("revenue")))


def customer_case_variants(orders: DataFrame) -> DataFrame:
    """Customers stored under spellings that differ only in ASCII letter
    case.  Spellings are reduced first, so a group lists each once."""
    spellings = (orders.filter(F.col("customer").isNotNull() & (F.col("customer") != ""))
                 .groupBy("customer")
                 .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
                 .withColumn("customer_key", ascii_lower("customer")))
    return (spellings.groupBy("customer_key")
            .agg(F.array_sort(F.collect_list("customer")).alias("variants"),
                 F.sum("orders").alias("orders"),
                 round_money(F.sum("revenue")).alias("spend"))
            .filter(F.size("variants") >= 2))


def approx_distinct_customers_by_region(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-empty customers per region (HyperLogLog++,
    relative standard deviation ``rsd``) with the exact row count.  The
    sketches merge across tasks, so a huge region costs one sketch per task."""
    named = F.when(F.col("customer") != "", F.col("customer"))
    return (orders.groupBy("region")
            .agg(F.approx_count_distinct(named, rsd).cast("long").alias("customers"),
                 F.count(F.lit(1)).alias("orders")))


def approx_revenue_quantiles_by_category(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of revenue per category from
    mergeable quantile sketches; the rank error is about 1/accuracy of the
    group's rows, and every value returned occurs in the group."""
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy("category")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("category", "orders", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def frequent_customers(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers (as stored, null and empty included) holding at least
    ``share`` of all order rows.  Counts are exact: a grouped count reduces
    every task's rows to one per customer before the shuffle, and the total
    is the sum of these counts."""
    counts = keep_small(orders.groupBy("customer").agg(F.count(F.lit(1)).alias("orders")), "customers")
    total = counts.agg(F.sum("orders")).first()[0] or 0
    return counts.filter(F.col("orders") >= F.lit(share * total))


# -- jobs over a feed folder ------------------------------------------------------

def _orders(spark: SparkSession, source: str) -> DataFrame:
    """The orders a replay of every load run leaves in the store."""
    return converged_orders(LoadContext.read(spark, source))


def _audit(spark: SparkSession, source: str) -> DataFrame:
    """The audit rows a replay of every load run leaves in the store."""
    return converged(LoadContext.read(spark, source)).audit


def store_summary_job(spark: SparkSession, source: str) -> DataFrame:
    return store_summary(_orders(spark, source))


def revenue_by_region_job(spark: SparkSession, source: str) -> DataFrame:
    return revenue_by_region(_orders(spark, source))


def revenue_by_category_job(spark: SparkSession, source: str) -> DataFrame:
    return revenue_by_category(_orders(spark, source))


def monthly_trend_job(spark: SparkSession, source: str) -> DataFrame:
    return monthly_trend(_orders(spark, source))


def top_customers_job(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    return top_customers(_orders(spark, source), k)


def audit_report_job(spark: SparkSession, source: str) -> DataFrame:
    return audit_report(_audit(spark, source))


def quality_summary_job(spark: SparkSession, source: str) -> DataFrame:
    return quality_summary(_audit(spark, source))


def store_status_job(spark: SparkSession, source: str) -> DataFrame:
    store, _ = replayed_store(spark, source)
    return store_status(store.orders(), store.audit())


def monthly_trend_by_region_job(spark: SparkSession, source: str) -> DataFrame:
    return monthly_trend_by_region(_orders(spark, source))


def revenue_by_region_category_job(spark: SparkSession, source: str) -> DataFrame:
    return revenue_by_region_category(_orders(spark, source))


def revenue_by_currency_job(spark: SparkSession, source: str) -> DataFrame:
    return revenue_by_currency(_orders(spark, source))


def top_customers_by_region_job(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    return top_customers_by_region(_orders(spark, source), k)


def customer_retention_job(spark: SparkSession, source: str) -> DataFrame:
    return customer_retention(_orders(spark, source))


def customer_activity_job(spark: SparkSession, source: str) -> DataFrame:
    return customer_activity(_orders(spark, source))


def cross_shard_duplicate_ids_job(spark: SparkSession, source: str) -> DataFrame:
    return cross_shard_duplicate_ids(_orders(spark, source))


def customer_case_variants_job(spark: SparkSession, source: str) -> DataFrame:
    return customer_case_variants(_orders(spark, source))


def approx_distinct_customers_by_region_job(spark: SparkSession, source: str) -> DataFrame:
    return approx_distinct_customers_by_region(_orders(spark, source))


def approx_revenue_quantiles_by_category_job(spark: SparkSession, source: str) -> DataFrame:
    return approx_revenue_quantiles_by_category(_orders(spark, source))


def frequent_customers_job(spark: SparkSession, source: str, share: float = 0.01) -> DataFrame:
    return frequent_customers(_orders(spark, source), share)


def converged_report(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """The whole run: replay every load run into a new store, then the banner
    and the six reports over what it holds."""
    store, _ = replayed_store(spark, source)
    orders, audit = store.orders(), store.audit()
    return {
        "store_summary": store_summary(orders),
        "revenue_by_region": revenue_by_region(orders),
        "revenue_by_category": revenue_by_category(orders),
        "monthly_trend": monthly_trend(orders),
        "top_customers": top_customers(orders),
        "audit_report": audit_report(audit),
        "quality_summary": quality_summary(audit),
    }


def converged_report_job(spark: SparkSession, source: str) -> DataFrame:
    """The converged report as one table: one row per report line, with the
    report's name, the line's position and its values as a JSON object."""
    parts = []
    for name, df in converged_report(spark, source).items():
        ordered = df.withColumn("_line", F.monotonically_increasing_id())
        parts.append(ordered.select(F.lit(name).alias("report"),
                                    F.to_json(F.struct(*df.columns)).alias("line"), "_line"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
