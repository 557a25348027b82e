"""Turn clean orders back into shard text and inject the defects real
exports have, to test a load at any scale.

Every random choice is a draw in [0, 1) computed from a hash of the row's
key (``source_shard``, ``order_id``), a seed and the operator's name, so the
result does not depend on partitioning, row order or retries, and each
operator's draws are independent of the others'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyshard.operators.ordering import with_position
from tidyshard.sources.shards import ORDER_COLUMNS

DEFAULT_SEED = 42

# Weights of the rendered forms, in the order they are drawn.
DATE_FORMS = (("yyyy-MM-dd", 0.46), ("MM/dd/yyyy", 0.25), ("dd-MM-yyyy", 0.22), ("", 0.07))
PRICE_FORMS = (("plain", 0.50), ("dollar", 0.20), ("code", 0.15), ("comma", 0.15))
UPPER_WEIGHT, TITLE_WEIGHT, PAD_WEIGHT = 0.25, 0.20, 0.30
DEFECT_RATE = 0.18
DEFECTS = ("case", "quantity", "price", "currency", "missing_id")
BAD_QUANTITIES = ("-3", "0", "", "N/A")
BAD_PRICES = ("", "free", "0.00")
DUPLICATE_RATE = 0.04
LOOKBACK = 50

_SCALE = float(1 << 53)
KEY = ("source_shard", "order_id")


def draw(seed: int, name: str, key: tuple[str, ...] = KEY) -> Column:
    """A uniform draw in [0, 1) fixed by the row key, the seed and ``name``."""
    h = F.xxhash64(*[F.col(c) for c in key], F.lit(int(seed)), F.lit(name))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / _SCALE


def _pick(u: Column, options: tuple[str, ...]) -> Column:
    """One of ``options``, equally likely, by the draw ``u``."""
    idx = F.least(F.floor(u * len(options)).cast("int"), F.lit(len(options) - 1))
    return F.element_at(F.array(*[F.lit(o) for o in options]), idx + 1)


def render_clean_rows(orders: DataFrame) -> DataFrame:
    """Clean typed orders as the eight text columns of a shard, in canonical
    form: ISO dates, decimal quantities and prices with two decimals."""
    price = F.format_string("%.2f", F.round("unit_price", 2))
    return orders.select(
        "source_shard", "order_id",
        F.date_format("order_date", "yyyy-MM-dd").alias("order_date"),
        "region", "category", "customer",
        F.col("quantity").cast("string").alias("quantity"),
        F.when(F.col("unit_price").isNotNull(), price).alias("unit_price"),
        "currency")


def _date_forms(date_text: Column, u: Column) -> Column:
    d = F.to_date(date_text, "yyyy-MM-dd")
    out, edge = None, 0.0
    for pattern, weight in DATE_FORMS:
        edge += weight
        value = F.date_format(d, pattern) if pattern else F.lit("")
        out = F.when(u < edge, value) if out is None else out.when(u < edge, value)
    return F.when(date_text.isNotNull(), out.otherwise(F.lit("")))


def mess_dates(rows: DataFrame, seed: int = DEFAULT_SEED, key: tuple[str, ...] = KEY) -> DataFrame:
    """Render each date as ISO, US, day-first or blank (weights 46/25/22/7)."""
    return rows.withColumn("order_date", _date_forms(F.col("order_date"), draw(seed, "mess_dates", key)))


def _price_forms(p: Column, u: Column) -> Column:
    return (F.when(u < 0.50, p)
            .when(u < 0.70, F.concat(F.lit("$"), p))
            .when(u < 0.85, F.concat(F.lit("USD "), p))
            .otherwise(F.translate(p, ".", ",")))


def mess_prices(rows: DataFrame, seed: int = DEFAULT_SEED, key: tuple[str, ...] = KEY) -> DataFrame:
    """Render each price as plain, ``$``-prefixed, ``USD``-prefixed or with a
    decimal comma (weights 50/20/15/15)."""
    return rows.withColumn("unit_price", _price_forms(F.col("unit_price"), draw(seed, "mess_prices", key)))


def _mangled(value: Column, seed: int, name: str, key: tuple[str, ...] = KEY) -> Column:
    case = draw(seed, name + ":case", key)
    pad = draw(seed, name + ":pad", key)
    cased = (F.when(case < UPPER_WEIGHT, F.upper(value))
             .when(case < UPPER_WEIGHT + TITLE_WEIGHT, F.initcap(value))
             .otherwise(value))
    return F.when(pad < PAD_WEIGHT, F.concat(F.lit("  "), cased, F.lit(" "))).otherwise(cased)


def mess_text(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Upper-case (25%) or title-case (20%) region and category, each with
    its own draws, and independently pad 30% of them with spaces."""
    return (rows.withColumn("region", _mangled(F.col("region"), seed, "mess_text:region"))
            .withColumn("category", _mangled(F.col("category"), seed, "mess_text:category")))


def inject_defects(rows: DataFrame, rate: float = DEFECT_RATE, seed: int = DEFAULT_SEED,
                   key: tuple[str, str] = KEY) -> DataFrame:
    """Give a share ``rate`` of rows one of five equally likely defects and
    record which one in ``defect``; ``orig_order_id`` keeps the id in ``key``."""
    hit = draw(seed, "inject_defects", key)
    kind = _pick(draw(seed, "inject_defects:kind", key), DEFECTS)
    which = draw(seed, "inject_defects:value", key)
    defect = F.when(hit < rate, kind)
    return rows.select(
        "source_shard",
        F.when(defect == "missing_id", F.lit("")).otherwise(F.col("order_id")).alias("order_id"),
        "order_date",
        F.when(defect == "case", _mangled(F.col("region"), seed, "inject_defects:region", key))
        .otherwise(F.col("region")).alias("region"),
        F.when(defect == "case", _mangled(F.col("category"), seed, "inject_defects:category", key))
        .otherwise(F.col("category")).alias("category"),
        "customer",
        F.when(defect == "quantity", _pick(which, BAD_QUANTITIES)).otherwise(F.col("quantity")).alias("quantity"),
        F.when(defect == "price", _pick(which, BAD_PRICES)).otherwise(F.col("unit_price")).alias("unit_price"),
        F.when(defect == "currency", F.lit("")).otherwise(F.col("currency")).alias("currency"),
        F.col(key[1]).alias("orig_order_id"),
        defect.alias("defect"))


def inject_duplicates(rows: DataFrame, rate: float = DUPLICATE_RATE, lookback: int = LOOKBACK,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Make a share ``rate`` of rows reuse the id of one of the up to
    ``lookback`` rows before them in their shard (ordered by original id),
    keeping their own other values.

    Positions within a shard come from a range-partitioned sort, and the
    reused id is found by an equi-join on (shard, position), so a shard
    holding a large share of the rows is spread over many tasks."""
    placed = with_position(rows.withColumn("orig_order_id", F.col("order_id")),
                           ["orig_order_id"], "pos", group=["source_shard"])
    chosen = (F.col("pos") >= 1) & (draw(seed, "inject_duplicates") < rate)
    back = 1 + F.floor(draw(seed, "inject_duplicates:back")
                       * F.least(F.col("pos"), F.lit(lookback))).cast("long")
    marked = placed.withColumn("target", F.when(chosen, F.col("pos") - back))
    sources = placed.select("source_shard", F.col("pos").alias("target"),
                            F.col("orig_order_id").alias("reused_id"))
    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    # Only chosen rows take part in the join: the others have no target, and
    # null keys would all hash to one task.
    reused = (marked.filter(F.col("target").isNotNull())
              .join(sources, ["source_shard", "target"])
              .select("source_shard", F.col("reused_id").alias("order_id"), *others, "orig_order_id"))
    kept = (marked.filter(F.col("target").isNull())
            .select("source_shard", F.col("orig_order_id").alias("order_id"), *others, "orig_order_id"))
    return kept.unionByName(reused)


def csv_field(value: Column) -> Column:
    """A value as a CSV field: null as empty, quoted when it holds a comma,
    a quote or a line break, with quotes doubled."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return (F.when(value.isNull(), F.lit(""))
            .when(value.rlike('[,"\r\n]'), quoted)
            .otherwise(value))


def csv_line(columns: tuple[str, ...] = ORDER_COLUMNS) -> Column:
    return F.concat_ws(",", *[csv_field(F.col(c)) for c in columns])
