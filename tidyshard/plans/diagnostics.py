"""Per-file views of the raw feed: rows read, each parsing and validation
step on its own, where rejected rows come from, and how dates and prices
are written.  They explain the load's audit counts line by line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshard.functions import values as V
from tidyshard.operators import cleaning
from tidyshard.operators.dedup import TIE_BREAK, dedup_first_per_shard, order_key
from tidyshard.operators.loading import load_files
from tidyshard.plans.store import load_time
from tidyshard.session import keep_small, new_work_path
from tidyshard.sources.feed import read_feed
from tidyshard.sources.shards import ShardText, header_check, header_layout_census


def _text(spark: SparkSession, source: str):
    feed = read_feed(spark, source)
    return feed, ShardText(feed.shard_lines)


def listed_files(shard_files: DataFrame) -> DataFrame:
    """The files of the landing listing, as a selection for a load."""
    return shard_files.select("file_path").distinct()


def reject_reasons(text: ShardText, files: DataFrame) -> DataFrame:
    """Rows per (file, reason): each failed rule, duplicates dropped and
    malformed lines; only counts above zero.  The lines are read once: counts
    per order id are summed per file."""
    malformed = F.col("malformed")
    typed = cleaning.typed_orders(text.rows(files, with_malformed=True), keep=("malformed",))
    failed = lambda rule: F.count_if(~malformed & F.array_contains("reasons", rule)).alias(rule)
    orders = (typed.groupBy("file_path", "source_shard", F.when(F.col("is_valid") & ~malformed, F.col("order_id")).alias("order_id"))
              .agg(F.count(F.lit(1)).alias("copies"), F.count_if(malformed).alias("malformed"), *map(failed, cleaning.RULES)))
    counted = ["malformed", *cleaning.RULES]
    dropped = F.coalesce(F.sum(F.when(F.col("order_id").isNotNull(), F.col("copies") - 1)), F.lit(0))
    sums = orders.groupBy("file_path", "source_shard").agg(dropped.alias("duplicate"), *(F.sum(c).alias(c) for c in counted))
    each = F.array(*(F.struct(F.lit(c).alias("reason"), F.col(c).cast("long").alias("rows")) for c in ["duplicate", *counted]))
    return sums.select("file_path", "source_shard", F.inline(each)).filter("rows > 0")


def quarantine(text: ShardText, files: DataFrame) -> DataFrame:
    """Every rejected row with its reasons and every malformed data line,
    with the raw line text."""
    malformed = F.col("malformed")
    typed = cleaning.typed_orders(text.rows(files, with_text=True), keep=("text", "malformed"))
    return cleaning.rows_where(
        typed, malformed | ~F.col("is_valid"), "file_path", "source_shard", "line_no",
        F.when(malformed, F.array(F.lit("malformed"))).otherwise(F.col("reasons")).alias("reasons"),
        F.col("text").alias("line"))


def write_quarantine(rows: DataFrame, path: str) -> DataFrame:
    """Write the quarantine table, partitioned by shard, and read it back."""
    # Each shard's rows are brought together first, else every task writes a file for every shard.
    rows.hint("rebalance", "source_shard").write.mode("overwrite").partitionBy("source_shard").parquet(path)
    spark = rows.sparkSession
    back = spark.read.schema(rows.schema).parquet(path)
    return back.select(*rows.columns)


def duplicate_copies(typed: DataFrame) -> DataFrame:
    """Per (file, order id) with at least two valid copies: the copies, their
    distinct dates, the kept copy's revenue and the revenue dropped."""
    kept = order_key(["order_date", *TIE_BREAK], payload=["line_no", "revenue"])
    key = ["file_path", "order_id"]
    valid = keep_small(cleaning.rows_where(typed, F.col("is_valid"), *key, "line_no", "revenue", "order_date", *TIE_BREAK), "valid-rows")
    stats = (valid.groupBy(*key)
             .agg(F.count(F.lit(1)).alias("copies"),
                  F.count_distinct("order_date").alias("dates"),
                  F.min(kept).alias("kept"))
             .filter(F.col("copies") >= 2)
             .select(*key, "copies", "dates", F.col("kept.line_no").alias("kept_line"), F.col("kept.revenue").alias("kept_revenue")))
    # The dropped copies are summed by themselves: taking the kept one from a total loses small amounts.
    others = F.sum(F.when(F.col("line_no") != F.col("kept_line"), F.col("revenue")))
    return (valid.select(*key, "line_no", "revenue").join(stats, key)
            .groupBy(*key, "copies", "dates", "kept_revenue").agg(others.alias("dropped_revenue")))


def date_format_mix(rows: DataFrame) -> DataFrame:
    t = F.trim(F.col("order_date"))
    form = (F.when(F.col("order_date").isNull() | (t == ""), F.lit("blank"))
            .otherwise(F.coalesce(V.date_layout("order_date"), F.lit("unparsed"))))
    return (rows.groupBy("file_path", form.alias("format"))
            .agg(F.count(F.lit(1)).alias("rows")))


def price_form(text: str = "unit_price"):
    """Class of a unit price text: blank, dollar, code_prefix, decimal_comma,
    plain or other, the first that holds."""
    t = F.trim(F.col(text))
    return (F.when(F.col(text).isNull() | (t == ""), F.lit("blank"))
            .when(t.startswith("$"), F.lit("dollar"))
            .when(t.rlike(r"^[A-Za-z]{3} "), F.lit("code_prefix"))
            .when(t.contains(",") & ~t.contains("."), F.lit("decimal_comma"))
            .when(t.rlike(r"^[0-9]*\.?[0-9]*$") & t.rlike("[0-9]"), F.lit("plain"))
            .otherwise(F.lit("other")))


def price_format_mix(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("file_path", price_form().alias("form"))
            .agg(F.count(F.lit(1)).alias("rows")))


def ambiguous_dates(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: dates that parse, and dates whose day and month could be
    swapped (``a/b/yyyy`` or ``a-b-yyyy`` with a, b in 1..12, a != b)."""
    t = F.trim(F.col("order_date"))
    a = F.regexp_extract(t, r"^(\d{1,2})([/-])(\d{1,2})\2\d{4}$", 1).try_cast("int")
    b = F.regexp_extract(t, r"^(\d{1,2})([/-])(\d{1,2})\2\d{4}$", 3).try_cast("int")
    swappable = t.rlike(r"^(\d{1,2})([/-])(\d{1,2})\2\d{4}$") & a.between(1, 12) & b.between(1, 12) & (a != b)
    counts = (rows.groupBy("file_path")
              .agg(F.count_if(V.parse_order_date("order_date").isNotNull()).alias("dated"),
                   F.count_if(F.coalesce(swappable, F.lit(False))).alias("ambiguous")))
    return (files.join(counts, "file_path", "left")
            .select("file_path",
                    F.coalesce("dated", F.lit(0)).cast("long").alias("dated"),
                    F.coalesce("ambiguous", F.lit(0)).cast("long").alias("ambiguous"))
            .withColumn("share", F.when(F.col("dated") > 0,
                                        F.col("ambiguous") / F.col("dated"))))


# -- jobs over a feed folder ------------------------------------------------------

def read_shard_rows_job(spark: SparkSession, source: str) -> DataFrame:
    return _text(spark, source)[1].rows()


def line_census_job(spark: SparkSession, source: str) -> DataFrame:
    return _text(spark, source)[1].census()


def shard_header_check_job(spark: SparkSession, source: str) -> DataFrame:
    feed, text = _text(spark, source)
    return header_check(feed.shard_files, text)


def header_layout_census_job(spark: SparkSession, source: str) -> DataFrame:
    feed, text = _text(spark, source)
    return header_layout_census(feed.shard_files, text)


def normalize_text_job(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.normalize_text(_text(spark, source)[1].rows())


def parse_dates_job(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.parse_dates(_text(spark, source)[1].rows())


def parse_quantity_job(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.parse_quantity(_text(spark, source)[1].rows())


def parse_price_job(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.parse_price(_text(spark, source)[1].rows())


def default_currency_job(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.default_currency(_text(spark, source)[1].rows())


def validate_orders_job(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.validate_orders(_text(spark, source)[1].rows())


def derive_revenue_job(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.derive_revenue(_text(spark, source)[1].rows())


def dedup_first_per_shard_job(spark: SparkSession, source: str) -> DataFrame:
    typed = cleaning.typed_orders(_text(spark, source)[1].rows())
    valid = cleaning.rows_where(typed, F.col("is_valid"), "file_path", "order_id", "line_no", "order_date", *TIE_BREAK)
    return dedup_first_per_shard(valid).select(
        "file_path", "order_id", "line_no", "order_date", "region", "category",
        "customer", "quantity", "unit_price", "currency")


def clean_orders_job(spark: SparkSession, source: str) -> DataFrame:
    return load_files(_text(spark, source)[1]).orders


def audit_counts_job(spark: SparkSession, source: str) -> DataFrame:
    feed, text = _text(spark, source)
    return load_files(text, listed_files(feed.shard_files)).audit


def stamp_provenance(orders: DataFrame, loaded_by: str = "w1", at: dt.datetime | None = None) -> DataFrame:
    """Clean rows with a loader label and one load time for the whole call."""
    return (orders.withColumn("loaded_by", F.lit(loaded_by))
            .withColumn("load_ts", load_time(at))
            .select("order_id", "order_date", "region", "category", "customer", "quantity",
                    "unit_price", "currency", "revenue", "file_path", "source_shard",
                    "loaded_by", "load_ts"))


def stamp_provenance_job(spark: SparkSession, source: str, loaded_by: str = "w1",
                         at: dt.datetime | None = None) -> DataFrame:
    return stamp_provenance(load_files(_text(spark, source)[1]).orders, loaded_by, at)


def reject_reasons_by_file_job(spark: SparkSession, source: str) -> DataFrame:
    feed, text = _text(spark, source)
    return reject_reasons(text, listed_files(feed.shard_files))


def quarantine_rejects_job(spark: SparkSession, source: str) -> DataFrame:
    feed, text = _text(spark, source)
    rows = quarantine(text, listed_files(feed.shard_files))
    return write_quarantine(rows, new_work_path(spark, "quarantine"))


def duplicate_copies_report_job(spark: SparkSession, source: str) -> DataFrame:
    feed, text = _text(spark, source)
    return duplicate_copies(cleaning.typed_orders(text.rows(listed_files(feed.shard_files))))


def date_format_mix_job(spark: SparkSession, source: str) -> DataFrame:
    feed, text = _text(spark, source)
    return date_format_mix(text.rows(listed_files(feed.shard_files)))


def price_format_mix_job(spark: SparkSession, source: str) -> DataFrame:
    feed, text = _text(spark, source)
    return price_format_mix(text.rows(listed_files(feed.shard_files)))


def ambiguous_dates_job(spark: SparkSession, source: str) -> DataFrame:
    feed, text = _text(spark, source)
    files = listed_files(feed.shard_files)
    loadable = text.layouts.filter("header_ok").select("file_path").join(files, "file_path")
    return ambiguous_dates(text.rows(files), loadable)
