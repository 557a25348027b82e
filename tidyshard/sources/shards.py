"""Read order shards from their line-by-line text.

A shard is one CSV file of orders; its name is the base name of its path.
Files arrive with differing headers (reordered, upper-case or extra columns,
a byte-order mark, no header at all), blank and malformed lines, and line
records stored twice.  This module turns the text into rows bound to the
eight order columns by name.

Plan shape.  A light pass over the first lines builds one layout row per file.
Lines meet their file's layout where they are read, in a plain join: Spark
broadcasts the layouts while their size allows, and otherwise splits the lines of
a file that holds a large share of them.  Only the eight order columns are then
shuffled, hashed on (file, line number), to remove repeated line records.  A load
hashes them on (file, part of its order ids) instead, so that one shuffle also
brings the copies of an order id and the rows of a shard together.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyshard.functions import csv
from tidyshard.functions.values import trim_spaces
from tidyshard.session import keep_small

ORDER_COLUMNS = ("order_id", "order_date", "region", "category",
                 "customer", "quantity", "unit_price", "currency")
STANDARD_HEADER = ",".join(ORDER_COLUMNS)
SHARD_GLOB = "orders_shard_*.csv"
LINES_A_PART = 100_000  # lines of a file that a load keeps together


def base_name(path: str | Column) -> Column:
    """Text after the last ``/`` of a path: the shard name."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def glob_pattern(glob: str) -> str:
    """Java regular expression for a case-sensitive glob on a whole name;
    ``*`` matches any text, ``?`` one character, everything else itself."""
    parts = []
    for piece in re.split(r"([*?])", glob):
        if piece == "*":
            parts.append(".*")
        elif piece == "?":
            parts.append(".")
        elif piece:
            parts.append(r"\Q" + piece.replace(r"\E", r"\E\\E\Q") + r"\E")
    return "^" + "".join(parts) + "$"


def _equals(value: str):
    return lambda x: x == F.lit(value)


def _header_names(fields: Column) -> Column:
    """The names in a header line's raw fields; none if there is no line."""
    names = F.transform(fields, lambda x: F.lower(F.trim(csv.unquote(x))))
    return F.coalesce(names, F.array().cast("array<string>"))


def _header_layout(names: Column) -> list[Column]:
    """Columns describing one header line by its names: the 1-based position of
    each order column, and whether it can load."""
    cols = []
    counts = []
    for c in ORDER_COLUMNS:
        cols.append(F.array_position(names, c).cast("int").alias(f"pos_{c}"))
        counts.append(F.size(F.filter(names, _equals(c))))
    all_once = counts[0] == 1
    for n in counts[1:]:
        all_once = all_once & (n == 1)
    missing = F.filter(F.array(*[F.lit(c) for c in ORDER_COLUMNS]),
                       lambda c: ~F.array_contains(names, c))
    cols.append(F.coalesce(all_once, F.lit(False)).alias("header_ok"))
    cols.append(
        F.when(F.size(missing) > 0, F.concat(F.lit("missing: "), F.array_join(missing, ", ")))
        .when(~all_once, F.lit("duplicate column"))
        .alias("error"))
    return cols


def without_repeats(lines: DataFrame) -> DataFrame:
    """Count line records stored twice once.  Hashing on (file, line number)
    spreads every file over many tasks, and the distinct reuses that partitioning."""
    return lines.repartition("file_path", "line_no").distinct()


def _part(order_id: Column) -> Column:
    """Which part of its file a row with this raw order id belongs to.  A file has a
    part for every ``LINES_A_PART`` lines, and equal ids share one.  Rows without an
    id are dealt by line number."""
    parts = F.ceil(F.col("line_records") / LINES_A_PART)
    key = F.coalesce(F.nullif(trim_spaces(csv.unquote(order_id)), F.lit("")), F.col("line_no").cast("string"))
    return F.when(parts > 1, F.pmod(F.xxhash64(key), parts)).otherwise(F.lit(0)).cast("int")


class ShardText:
    """The lines of every file with each file's header layout.

    ``layouts`` has one row per file that has lines: its header (line 1
    without carriage return and byte-order mark), the header's names and
    field count, the position of each order column, and whether it loads.
    ``line_records`` counts the file's line records, repeated ones included.
    """

    def __init__(self, shard_lines: DataFrame):
        self._lines = shard_lines
        # Copies of a line record are equal in every column, so the greatest
        # line 1 of a file is its line 1.
        first = (shard_lines.filter(F.col("line_no") == 1)
                 .groupBy("file_path").agg(F.max("line").alias("line_1")))
        header = csv.strip_byte_order_mark(csv.strip_line_end(F.col("line_1")))
        # Each step reads the one before, so a header is split once.
        known = ["file_path", "source_shard", "header", "line_records"]
        self._layouts_plan = (shard_lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("line_records"))
                              .join(first, "file_path", "left")
                              .select("file_path", base_name("file_path").alias("source_shard"),
                                      header.alias("header"), "line_records")
                              .select(*known, csv.split_fields("header").alias("fields"))
                              .select(*known, _header_names(F.col("fields")).alias("names"), F.size("fields").alias("n_fields"))
                              .select(*known, "names", "n_fields", *_header_layout(F.col("names"))))
        self._layouts: DataFrame | None = None

    @property
    def layouts(self) -> DataFrame:
        """One row per file with lines, worked out once and kept as a table."""
        if self._layouts is None:
            self._layouts = keep_small(self._layouts_plan, "layouts")
        return self._layouts

    def layout_lines(self, files: DataFrame | None = None) -> DataFrame:
        """Every line record, repeated ones included, with its file's layout,
        split into raw fields.

        ``files``, when given, is a table keyed by ``file_path``; only its
        files are kept and its other columns ride along on every line.
        """
        layouts = self.layouts.drop("header", "names", "error")
        if files is not None:
            # As a table of its own its size is known before the lines are read.
            layouts = keep_small(layouts.join(files, "file_path"), "chosen")
        text = csv.strip_line_end(F.col("line"))
        fields = csv.split_fields(F.col("text"))
        return (self._lines.select("file_path", "line_no", "line")
                .join(layouts, "file_path")
                .select("*", text.alias("text"))
                .select("*", fields.alias("fields"), (F.size(fields) - F.col("n_fields")).alias("field_gap")))

    def rows(self, files: DataFrame | None = None, keep: tuple[str, ...] = (),
             with_text: bool = False, with_malformed: bool = False, by_order: bool = False,
             with_repeats: bool = False) -> DataFrame:
        """Data rows of files whose header names all eight order columns once.

        Blank lines and lines whose field count differs from the header's
        yield nothing.  Values are the raw text, spaces kept; an empty field
        is null.  ``keep`` names extra columns of ``files`` to carry along.
        ``with_malformed`` keeps lines with a differing field count, marked as
        ``malformed``; ``with_text`` does so too and adds the line text as ``text``.
        ``by_order`` adds ``part`` and brings the rows of each (file, part) into one
        task; all rows of a file with equal order ids have one part.  Repeated line
        records are kept then; they lie in one part, so a grouping can count them once.
        ``with_repeats`` keeps them too, for results that they cannot change.
        """
        malformed = F.col("field_gap") != 0
        data = (self.layout_lines(files)
                .filter(F.col("header_ok") & (F.col("line_no") > 1) & (F.col("text") != "")))
        extra = list(keep)
        if with_text or with_malformed:
            data = data.withColumn("malformed", malformed)
            extra += ["text", "malformed"] if with_text else ["malformed"]
        # Raw fields are picked before the shuffle and unquoted after it.
        raw = [F.when(F.col(f"pos_{c}") > 0, F.get(F.col("fields"), F.col(f"pos_{c}") - 1)).alias(c)
               for c in ORDER_COLUMNS]
        values = [F.nullif(csv.unquote(F.col(c)), F.lit("")).alias(c) for c in ORDER_COLUMNS]
        picked = ["file_path", "line_no", *raw, *extra]
        if with_text or with_malformed:
            data = data.select(*picked)
        else:
            # A filter on the field count would split every line a second time.
            data = data.select(F.inline(F.when(~malformed, F.array(F.struct(*picked, *([_part(raw[0]).alias("part")] if by_order else []))))))
        if by_order:
            extra.append("part")
            data = data.repartition("file_path", "part")
        elif not with_repeats:
            data = without_repeats(data)
        return (data
                .select("file_path", base_name("file_path").alias("source_shard"), "line_no", *values, *extra))

    def census(self) -> DataFrame:
        """Per file: distinct lines, whether the header loads, rows read,
        blank and malformed lines (null when the header fails)."""
        data = F.col("line_no") > 1
        blank = data & (F.col("text") == "")
        malformed = data & (F.col("text") != "") & (F.col("field_gap") != 0)
        kinds = {"lines": F.lit(True), "rows_ok": data & ~blank & ~malformed, "blank": blank, "malformed": malformed}
        # A repeated line record sets the same bit again, so no task holds its lines one by one.
        bit = F.bitmap_bit_position("line_no")
        marks = (self.layout_lines()
                 .select("file_path", F.bitmap_bucket_number("line_no").alias("block"), "header_ok",
                         *[F.when(kind, bit).alias(name) for name, kind in kinds.items()])
                 .repartition("file_path", "block"))
        blocks = (marks.groupBy("file_path", "block")
                  .agg(F.bool_and("header_ok").alias("header_ok"),
                       *[F.bitmap_count(F.bitmap_construct_agg(name)).alias(name) for name in kinds]))
        counts = (blocks.groupBy("file_path")
                  .agg(F.bool_and("header_ok").alias("header_ok"), *[F.sum(name).alias(name) for name in kinds]))
        ok = F.col("header_ok")
        return counts.select(
            "file_path", "lines", ok,
            F.when(ok, F.col("rows_ok")).otherwise(F.lit(0)).cast("long").alias("rows_read"),
            F.when(ok, F.col("blank")).cast("long").alias("blank"),
            F.when(ok, F.col("malformed")).cast("long").alias("malformed"))


def header_check(shard_files: DataFrame, text: ShardText) -> DataFrame:
    """One row per listed file: its header, whether it can load, and why not.

    The error is ``empty file`` for a file without lines, ``missing: ...``
    naming the absent order columns in standard order, or ``duplicate
    column``.  A file without a header fails with missing names, because its
    first line is data.
    """
    layouts = text.layouts.select("file_path", "header", "header_ok", "error")
    return (shard_files.select("file_path")
            .join(layouts, "file_path", "left")
            .select("file_path",
                    base_name("file_path").alias("source_shard"),
                    "header",
                    F.coalesce("header_ok", F.lit(False)).alias("ok"),
                    F.when(F.col("header_ok").isNull(), F.lit("empty file"))
                    .otherwise(F.col("error")).alias("error")))


def discover_shards(shard_files: DataFrame, glob: str = SHARD_GLOB, workers: int = 3) -> DataFrame:
    """Files a load picks up, numbered in path order, with round-robin loader
    labels ``w1`` .. ``w<workers>`` and a flag for base names listed twice."""
    from tidyshard.operators.ordering import with_sequence_number

    if workers < 1:
        raise ValueError("workers must be positive")
    listed = (shard_files
              .select("file_path", "arrived_at", base_name("file_path").alias("source_shard"))
              .filter(F.col("source_shard").rlike(glob_pattern(glob))))
    numbered = with_sequence_number(listed, ["file_path"], "n")
    name_counts = listed.groupBy("source_shard").agg(F.count(F.lit(1)).alias("copies"))
    return (numbered.join(name_counts, "source_shard")
            .select("file_path", "source_shard", "arrived_at",
                    F.concat(F.lit("w"), (F.pmod(F.col("n"), F.lit(workers)) + 1).cast("string")).alias("loaded_by"),
                    (F.col("copies") > 1).alias("dup_name")))


def header_layout_census(shard_files: DataFrame, text: ShardText) -> DataFrame:
    """Files per distinct header layout (names trimmed, lower-cased and joined
    by commas), whether the layout can load, and when such files arrived."""
    return (text.layouts
            .filter(F.col("header").isNotNull())
            .join(shard_files, "file_path", "left")
            .groupBy(F.array_join("names", ",").alias("layout"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.bool_and("header_ok").alias("ok"),
                 F.min("arrived_at").alias("first_seen"),
                 F.max("arrived_at").alias("last_seen")))
