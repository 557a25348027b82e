"""Column expressions that read one line of CSV text.

Every function here returns a Spark ``Column`` built from built-in SQL
functions, so line parsing runs inside whole-stage code generation on the
executors and never goes through Python.

The dialect is the one order exports use: values are separated by commas, a
value holding a comma or a double quote is wrapped in double quotes, and a
quote inside a quoted value is doubled.  A comma counts as a separator only
when an even number of quotes comes before it on the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"

# One field: runs of plain characters and quoted spans, up to the next comma
# outside quotes.  The lookbehind anchors every match at the start of the line
# or right after a separator; possessive quantifiers keep matching linear, so
# values of many kilobytes do not cause backtracking.
_FIELD_PATTERN = r'(?<=^|,)((?:[^,"]++|"[^"]*+")*+)'


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_end(line: str | Column) -> Column:
    """Drop one carriage return that ends the line (files written with CRLF)."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def strip_byte_order_mark(line: str | Column) -> Column:
    """Drop a UTF-8 byte-order mark at the very start of the text."""
    c = _col(line)
    return F.when(c.startswith(BYTE_ORDER_MARK), c.substr(F.lit(2), F.length(c))).otherwise(c)


def quote_count(line: str | Column) -> Column:
    c = _col(line)
    return F.length(c) - F.length(F.replace(c, F.lit('"'), F.lit("")))


def split_fields(line: str | Column) -> Column:
    """Split a line into its raw fields, quotes still in place.

    Lines without a quote are split at every comma.  A line cut short inside
    a quoted value (a truncated copy) is closed at its end, so the open value
    runs to the end of the line.  The empty line gives an empty array.
    """
    c = _col(line)
    balanced = F.when(quote_count(c) % 2 == 1, F.concat(c, F.lit('"'))).otherwise(c)
    quoted = F.regexp_extract_all(balanced, F.lit(_FIELD_PATTERN), 1)
    plain = F.split(c, ",", -1)
    return (F.when(c == "", F.array().cast("array<string>"))
            .when(~c.contains('"'), plain)
            .otherwise(quoted))


def unquote(field: str | Column) -> Column:
    """Value of one raw field: a quoted field loses its outer quotes and
    ``""`` inside it stands for one quote.  Unquoted text is kept as it is,
    spaces included."""
    c = _col(field)
    inner = c.substr(F.lit(2), F.length(c) - 2)
    return F.when(c.startswith('"') & (F.length(c) >= 2) & c.endswith('"'),
                  F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)


def field_value(fields: str | Column, index: Column) -> Column:
    """The value at a 1-based field index, unquoted, with the empty string as
    null.  Index 0 (a column the header lacks) gives null."""
    raw = F.when(index > 0, F.get(_col(fields), index - 1))
    return F.nullif(unquote(raw), F.lit(""))
