"""Row-level transforms from raw order text to typed, validated values.

Each function takes the rows read from the shards (the eight order columns
as text, plus ``file_path`` and ``line_no``) and adds or replaces columns
with native Spark expressions, so the whole transform stays in one code-
generated stage next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyshard.functions import values as V

DEFAULT_CURRENCY = "USD"

# Validation rules in report order; each names the rule a row breaks.
RULES = ("missing_id", "bad_date", "bad_quantity", "bad_price")

CLEAN_COLUMNS = ("order_id", "order_date", "region", "category", "customer",
                 "quantity", "unit_price", "currency", "revenue")


def normalize_text(rows: DataFrame) -> DataFrame:
    """Trim ``order_id`` and ``customer``; trim and upper-case ``region``;
    trim and lower-case ``category``; trim and upper-case ``currency``, with
    blank as null."""
    return rows.select(
        "file_path", "line_no",
        V.trim_spaces("order_id").alias("order_id"),
        V.upper_trimmed("region").alias("region"),
        V.lower_trimmed("category").alias("category"),
        V.trim_spaces("customer").alias("customer"),
        V.currency_code("currency").alias("currency"))


def parse_dates(rows: DataFrame) -> DataFrame:
    return rows.select("file_path", "line_no",
                       F.col("order_date").alias("order_date_text"),
                       V.parse_order_date("order_date").alias("order_date"))


def parse_quantity(rows: DataFrame) -> DataFrame:
    return rows.select("file_path", "line_no",
                       F.col("quantity").alias("quantity_text"),
                       V.parse_quantity("quantity").alias("quantity"))


def parse_price(rows: DataFrame) -> DataFrame:
    return rows.select("file_path", "line_no",
                       F.col("unit_price").alias("unit_price_text"),
                       V.parse_price("unit_price").alias("unit_price"))


def default_currency(rows: DataFrame) -> DataFrame:
    """Normalised currency with a missing value filled as USD; amounts are
    never converted."""
    return rows.select("file_path", "line_no",
                       F.coalesce(V.currency_code("currency"), F.lit(DEFAULT_CURRENCY)).alias("currency"))


def rule_failures(order_id: Column, order_date: Column, quantity: Column, unit_price: Column) -> Column:
    """Array of the rules a row breaks, in rule order; empty when valid.
    A null value fails its rule."""
    checks = (
        order_id.isNull() | (order_id == ""),
        order_date.isNull(),
        F.coalesce(quantity <= 0, F.lit(True)),
        F.coalesce(unit_price <= 0, F.lit(True)),
    )
    flagged = [F.when(c, F.lit(name)) for c, name in zip(checks, RULES)]
    return F.array_compact(F.array(*flagged))


def typed_orders(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row read from the shards with normalised and parsed values,
    currency defaulted, validity and reasons, and revenue for valid rows."""
    # The date text is trimmed in its own step, so the three layout tests
    # read one column rather than each repeating the trim.
    staged = rows.select(
        "file_path", "source_shard", "line_no",
        V.trim_spaces("order_id").alias("order_id"),
        F.trim("order_date").alias("_date_text"),
        V.upper_trimmed("region").alias("region"),
        V.lower_trimmed("category").alias("category"),
        V.trim_spaces("customer").alias("customer"),
        V.parse_quantity("quantity").alias("quantity"),
        V.parse_price("unit_price").alias("unit_price"),
        F.coalesce(V.currency_code("currency"), F.lit(DEFAULT_CURRENCY)).alias("currency"),
        *keep)
    typed = staged.select(
        "file_path", "source_shard", "line_no", "order_id",
        V.parse_order_date("_date_text", trimmed=True).alias("order_date"),
        "region", "category", "customer", "quantity", "unit_price", "currency", *keep)
    reasons = rule_failures(F.col("order_id"), F.col("order_date"),
                            F.col("quantity"), F.col("unit_price"))
    # Stated by itself, so loads that need no reasons build no array for each row.
    valid = F.coalesce((F.col("order_id") != "") & F.col("order_date").isNotNull()
                       & ~(F.col("quantity") <= 0) & ~(F.col("unit_price") <= 0), F.lit(False))
    return typed.select(
        "*", reasons.alias("reasons"), valid.alias("is_valid"),
        F.when(valid, F.col("quantity").cast("double") * F.col("unit_price")).alias("revenue"))


def rows_where(typed: DataFrame, condition: Column, *columns: str | Column) -> DataFrame:
    """``columns`` of the typed rows that meet a condition on parsed values.

    Spark moves a plain filter below the removal of repeated lines, into the
    scan, and there works out the whole parse anew for every mention of a value.
    Unpacking an array that is null for other rows uses the values parsed once."""
    return typed.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def validate_orders(rows: DataFrame) -> DataFrame:
    return typed_orders(rows).select("file_path", "line_no", "is_valid", "reasons")


def derive_revenue(rows: DataFrame) -> DataFrame:
    """Valid rows only, with revenue = quantity x unit price, unrounded."""
    return rows_where(typed_orders(rows), F.col("is_valid"), "file_path", "line_no", "quantity", "unit_price", "revenue")
