"""Keep one row per key: the first in a fixed order.

Instead of a window ``row_number() OVER (PARTITION BY key ORDER BY ...)``,
which sorts every row of a key inside one task, the kept row is the minimum
of a struct whose leading fields are the ordering.  ``min`` is an aggregate,
so Spark reduces each key inside every map task before the shuffle: a key
holding a third of all rows sends one row per task, not all of its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order among copies of one order id: earliest date, then these columns,
# each ascending with nulls last and strings in binary order.
TIE_BREAK = ("region", "category", "customer", "quantity", "unit_price", "currency")


def order_key(columns: Sequence[str], payload: Sequence[str] = ()) -> Column:
    """A struct whose natural order is ``columns`` ascending, nulls last,
    followed by ``payload`` fields that only ride along."""
    fields = []
    for c in columns:
        fields.append(F.col(c).isNull().alias(f"{c}__null"))
        fields.append(F.col(c).alias(c))
    fields += [F.col(p).alias(p) for p in payload if p not in columns]
    return F.struct(*fields)


def dedup_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                payload: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the row first in ``order_by`` (ascending, nulls
    last).  Rows equal in ``keys`` and ``order_by`` are interchangeable.
    Output columns are ``keys``, ``order_by``, ``payload`` and ``copies``."""
    kept = (df.groupBy(*keys)
            .agg(F.min(order_key(order_by, payload)).alias("_kept"),
                 F.count(F.lit(1)).alias("copies")))
    cols = [c for c in list(order_by) + list(payload) if c not in keys]
    return kept.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in dict.fromkeys(cols)], "copies")


def dedup_first_per_shard(valid: DataFrame) -> DataFrame:
    """Among a file's valid rows with equal order id keep the earliest-dated
    one, ties broken by ``TIE_BREAK``; the same id in other files is kept
    too."""
    return dedup_first(valid, ["file_path", "order_id"], ["order_date", *TIE_BREAK],
                       payload=["line_no"]).drop("copies")
