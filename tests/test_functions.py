import datetime as dt

from pyspark.sql import functions as F

from tidyshard.functions import csv
from tidyshard.functions import values as V


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_split_fields(spark):
    lines = [",a", "a,", "a", "", 'a,"b,c",d', "a,,b", 'x,"He said ""hi"", ok",z',
             'a,"12,', 'ab"c,d"e,f', "  padded , x "]
    got = one_col(spark, lines, csv.split_fields)
    assert got == [["", "a"], ["a", ""], ["a"], [], ["a", '"b,c"', "d"], ["a", "", "b"],
                   ["x", '"He said ""hi"", ok"', "z"], ["a", '"12,"'], ['ab"c,d"e', "f"],
                   ["  padded ", " x "]]


def test_unquote_and_field_value(spark):
    got = one_col(spark, ['"b,c"', '"He said ""hi"""', '""', '"', "plain", " sp "], csv.unquote)
    assert got == ["b,c", 'He said "hi"', "", '"', "plain", " sp "]
    df = spark.createDataFrame([(["a", "", '"x"'],)], "f array<string>")
    row = df.select(*[csv.field_value(F.col("f"), F.lit(i)).alias(f"c{i}") for i in range(5)]).first()
    assert list(row) == [None, "a", None, "x", None]


def test_line_end_and_byte_order_mark(spark):
    assert one_col(spark, ["a\r", "a\r\r", "a", "\r", None], csv.strip_line_end) == ["a", "a\r", "a", "", None]
    assert one_col(spark, ["﻿order_id", "order_id﻿", "x"], csv.strip_byte_order_mark) == ["order_id", "order_id﻿", "x"]


def test_parse_dates(spark):
    texts = ["2026-05-01", "05/01/2026", "01-05-2026", "2026-5-1", " 2026-03-04 ", "03/04/2026",
             "03-04-2026", "03/04/26", "2026-02-30", "2026-03-04 10:00:00", "", None, "2026-001-01",
             "20261-01-01", "2024-02-29"]
    got = one_col(spark, texts, V.parse_order_date)
    d = dt.date
    assert got == [d(2026, 5, 1), d(2026, 5, 1), d(2026, 5, 1), d(2026, 5, 1), d(2026, 3, 4),
                   d(2026, 3, 4), d(2026, 4, 3), None, None, None, None, None, None, None, d(2024, 2, 29)]


def test_parse_quantity(spark):
    texts = ["3 pcs", " 4 ", "1,000", "2.5", "-3", "N/A", "99999999999", "3-4", "--3", "", None, "0"]
    assert one_col(spark, texts, V.parse_quantity) == [3, 4, 1000, 25, -3, None, None, None, None, None, None, 0]


def test_parse_price(spark):
    texts = ["$12.50", "USD 12.50", "12,50", "-4.00", "1,234", "5.", ".5", "free", "", ".",
             "1.234.56", "1,234.56", None]
    assert one_col(spark, texts, V.parse_price) == [12.5, 12.5, 12.5, 4.0, 1.234, 5.0, 0.5, None, None,
                                                   None, None, None, None]


def test_text_normalisation(spark):
    assert one_col(spark, ["  North ", "   ", None], V.upper_trimmed) == ["NORTH", "", None]
    assert one_col(spark, [" eur ", "usd", "", "  ", None], V.currency_code) == ["EUR", "USD", None, None, None]
    assert one_col(spark, ["ACCT-1", "Çx"], V.ascii_lower) == ["acct-1", "Çx"]


def test_percent_kept_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (821, 1000), (1, 3), (2, 3), (0, 0), (5, 5), (1645, 2000)], "k long, n long")
    got = [r[0] for r in df.select(V.percent_kept("k", "n")).collect()]
    # 12.5, 82.1, 33.3, 66.7, null, 100.0 and the exact half 82.25 -> 82.3
    assert got == [12.5, 82.1, 33.3, 66.7, None, 100.0, 82.3]


def test_round_money_halves_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1.005,), (10.0,)], "x double")
    assert [r[0] for r in df.select(V.round_money("x")).collect()] == [0.13, 2.68, 1.01, 10.0]


def test_dates_of_every_layout_are_whole_and_real(spark):
    texts = {"0001-1-1": "0001-01-01", "02/29/2024": "2024-02-29", "1-12-2024": "2024-12-01", "12-1-2024": "2024-01-12", "29-2-2023": None,
             "13/1/2024": None, "2024-1-32": None, "2024-01-02\n": None, "2024-01-02 10": None, "1/2/24": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.d for r in rows.select("t", V.parse_order_date("t").cast("string").alias("d")).collect()} == texts
