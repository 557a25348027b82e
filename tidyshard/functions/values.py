"""Column expressions that normalise and parse the text values of an order.

They follow the project's lenient rules on purpose, lossy cases included:
``3 pcs`` is quantity 3, ``2.5`` is quantity 25, ``-4.00`` is price 4.0 and
``1,234`` is price 1.234.  Keeping the rules identical keeps every load
comparable with earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts in the order they are tried.  The separator decides the field
# order: ``03/04/2026`` is month/day/year, ``03-04-2026`` is day-month-year.
DATE_LAYOUTS = (
    ("ymd", r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    ("mdy", r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    ("dmy", r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
)

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces; null stays null."""
    return F.trim(_col(c))


def upper_trimmed(c: str | Column) -> Column:
    return F.upper(F.trim(_col(c)))


def lower_trimmed(c: str | Column) -> Column:
    return F.lower(F.trim(_col(c)))


def currency_code(c: str | Column) -> Column:
    """Trimmed, upper-cased currency; a blank value becomes null."""
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only; every other character is kept."""
    return F.translate(_col(c), ASCII_UPPER, ASCII_LOWER)


def date_layout(text: str | Column) -> Column:
    """Name of the first layout that reads the text as a real date (``ymd``,
    ``mdy`` or ``dmy``), else null."""
    t = F.trim(_col(text))
    out = None
    for name, shape, pattern in DATE_LAYOUTS:
        fits = t.rlike(shape) & F.try_to_date(t, pattern).isNotNull()
        out = F.when(fits, F.lit(name)) if out is None else out.when(fits, F.lit(name))
    return out


def parse_order_date(text: str | Column, trimmed: bool = False) -> Column:
    """Order date from ``yyyy-M-d``, else ``M/d/yyyy``, else ``d-M-yyyy``.

    The whole trimmed text must fit: a four-digit year, a one- or two-digit
    month and day, and a date that exists.  Anything else is null.  Pass
    ``trimmed=True`` for text already trimmed of spaces.
    """
    t = _col(text) if trimmed else F.trim(_col(text))
    # No text fits two layouts.  Put in year-month-day order, it is read by a cast,
    # which takes a fraction of the time of a date pattern.
    iso = None
    for _, shape, pattern in DATE_LAYOUTS:
        mark = "/" if "/" in pattern else "-"
        parts = dict(zip(pattern.split(mark), (F.substring_index(t, mark, 1), F.substring_index(F.substring_index(t, mark, 2), mark, -1),
                                               F.substring_index(t, mark, -1))))
        ordered = t if pattern == "yyyy-M-d" else F.concat_ws("-", parts["yyyy"], parts["M"], parts["d"])
        fits = t.rlike(shape.replace("$", r"\z"))
        iso = F.when(fits, ordered) if iso is None else iso.when(fits, ordered)
    return iso.try_cast("date")


def parse_quantity(text: str | Column) -> Column:
    """Keep ASCII digits and minus signs, then read a 32-bit integer.

    Null when nothing is left, when the rest is not an integer (``3-4``) or
    when it is out of range.
    """
    return F.regexp_replace(_col(text), "[^0-9-]", "").try_cast("int")


def parse_price(text: str | Column) -> Column:
    """Commas become dots, everything but digits and dots is dropped, and the
    rest is read as a double; null when it is not a number."""
    digits = F.regexp_replace(F.translate(_col(text), ",", "."), "[^0-9.]", "")
    return digits.try_cast("double")


def round_money(c: str | Column) -> Column:
    """Round an amount to cents, halves away from zero."""
    return F.round(_col(c), 2)


def percent_kept(kept: str | Column, total: str | Column) -> Column:
    """Exact ``100 * kept / total`` rounded to one decimal, halves away from
    zero, using integer arithmetic; null when ``total`` is 0 or null."""
    k = _col(kept).cast("long")
    n = _col(total).cast("long")
    a = k * 2000 + n
    b = n * 2
    # (a - a mod b) is an exact multiple of b, so the quotient is a whole
    # number of tenths and rounding only removes floating-point noise.
    tenths = F.round((a - F.pmod(a, b)) / b)
    return F.when(n > 0, tenths / 10.0)
