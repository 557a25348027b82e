"""Defect injection: rates within three standard deviations, draws fixed
by the row key, and the laws linking each operator to the parsers."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from tidyshard.functions import values as V
from tidyshard.operators import defects
from tidyshard.operators.cleaning import typed_orders

from feeds import FILES_DDL


def clean_rows(spark, n=6000):
    # Made-up clean orders: three shards, one of them holding most rows.
    rows = []
    for i in range(n):
        shard = "orders_shard_big.csv" if i % 10 < 7 else f"orders_shard_{i % 3}.csv"
        rows.append((f"SO-{i:07d}", dt.date(2026, 1 + i % 12, 1 + i % 28), "na-east" if i % 2 else "apac",
                     "toys" if i % 3 else "home goods", f"ACCT-{i % 97:05d}", 1 + i % 12,
                     round(4 + (i * 37 % 39600) / 100, 2), "USD", shard))
    df = spark.createDataFrame(rows, "order_id string, order_date date, region string, category string, "
                                     "customer string, quantity int, unit_price double, currency string, "
                                     "source_shard string")
    return defects.render_clean_rows(df)


def within(share, w, n):
    return abs(share - w) <= 3 * math.sqrt(w * (1 - w) / n)


def test_render_is_canonical_and_parses_back(spark):
    rows = clean_rows(spark, 500)
    out = rows.select(V.parse_order_date("order_date").alias("d"), V.parse_price("unit_price").alias("p"),
                      "unit_price", "order_date").collect()
    assert all(r.d is not None and r.p is not None for r in out)
    assert all(len(r.unit_price.split(".")[1]) == 2 for r in out)


def test_mess_dates_weights_and_law(spark):
    rows = clean_rows(spark)
    messed = defects.mess_dates(rows).withColumnRenamed("order_date", "messy").join(
        rows.select("source_shard", "order_id", "order_date"), ["source_shard", "order_id"])
    out = messed.select("messy", "order_date", V.parse_order_date("messy").alias("back")).collect()
    n = len(out)
    blank = sum(r.messy == "" for r in out)
    us = sum("/" in r.messy for r in out)
    assert within(blank / n, 0.07, n) and within(us / n, 0.25, n)
    assert all(r.back.isoformat() == r.order_date for r in out if r.messy != "")
    again = defects.mess_dates(rows.repartition(7))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, defects.mess_dates(rows).collect()))


def test_mess_prices_and_text_laws(spark):
    rows = clean_rows(spark)
    prices = defects.mess_prices(rows).select(V.parse_price("unit_price").alias("p"), "order_id").join(
        rows.select("order_id", F.col("unit_price").cast("double").alias("orig")), "order_id").collect()
    assert all(abs(r.p - r.orig) < 1e-9 for r in prices)
    dollar = defects.mess_prices(rows).filter(F.col("unit_price").startswith("$")).count()
    assert within(dollar / len(prices), 0.20, len(prices))
    text = defects.mess_text(rows)
    same = text.select(V.upper_trimmed("region").alias("r"), V.lower_trimmed("category").alias("c"), "order_id").join(
        rows.select("order_id", F.upper("region").alias("r0"), F.lower("category").alias("c0")), "order_id")
    assert same.filter((F.col("r") != F.col("r0")) | (F.col("c") != F.col("c0"))).count() == 0
    padded = text.filter(F.col("region").startswith("  ")).count()
    assert within(padded / len(prices), 0.30, len(prices))


def test_inject_defects_law(spark):
    rows = clean_rows(spark)
    hurt = defects.inject_defects(rows)
    n = hurt.count()
    assert within(hurt.filter(F.col("defect").isNotNull()).count() / n, 0.18, n)
    typed = typed_orders(hurt.withColumn("file_path", F.col("source_shard"))
                         .withColumn("line_no", F.lit(0).cast("long")), keep=("defect",))
    breaks = typed.select(~F.col("is_valid"), F.col("defect").isin("quantity", "price", "missing_id"))
    assert breaks.filter(F.col("(NOT is_valid)") != F.coalesce(F.col("(defect IN (quantity, price, missing_id))"),
                                                               F.lit(False))).count() == 0


def test_inject_duplicates_reuses_recent_ids_of_same_shard(spark):
    rows = clean_rows(spark)
    dup = defects.inject_duplicates(rows, lookback=50)
    out = dup.collect()
    assert len(out) == len(rows.collect())
    order = {}
    for r in sorted(rows.collect(), key=lambda r: (r.source_shard, r.order_id)):
        order.setdefault(r.source_shard, []).append(r.order_id)
    pos = {(s, oid): i for s, ids in order.items() for i, oid in enumerate(ids)}
    reused = [r for r in out if r.order_id != r.orig_order_id]
    assert within(len(reused) / len(out), 0.04, len(out))
    for r in reused:
        back = pos[(r.source_shard, r.orig_order_id)] - pos[(r.source_shard, r.order_id)]
        assert 1 <= back <= 50
