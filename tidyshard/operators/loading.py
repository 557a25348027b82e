"""The per-file transform and its audit counts, computed in one pass.

For every file the rows read are split into loaded, rejected and duplicate
rows.  The valid rows are reduced to one per (file, order id) by the same
aggregation that counts them; the invalid rows of each part of a file fall into
one group.  The rows arrive with equal order ids of a file in one task, so the
aggregation moves nothing.  Clean rows and audit counts are both read off it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyshard.operators.cleaning import CLEAN_COLUMNS, typed_orders
from tidyshard.operators.dedup import TIE_BREAK, order_key
from tidyshard.sources.shards import ShardText, base_name

AUDIT_COUNTS = ("rows_in", "rows_loaded", "rows_rejected", "rows_dupe")


@dataclass(frozen=True)
class FileLoad:
    """Clean rows and audit counts for a set of files.

    ``groups`` has one row per (file, valid order id) plus one row per part
    of a file for its invalid rows; ``orders`` and ``audit`` are derived from
    it, so persisting ``groups`` lets both be written without reading the text
    twice.  A file lies in as many tasks as it has parts.
    """

    groups: DataFrame
    files: DataFrame
    keep: tuple[str, ...]

    @property
    def orders(self) -> DataFrame:
        """Typed clean rows: one per (file, order id), the earliest-dated
        valid copy, with ``file_path``, ``source_shard`` and kept columns."""
        k = F.col("kept")
        # Filtering on the aggregate result rather than the grouping key keeps
        # the optimizer from pushing the test below the aggregate, where it
        # would re-evaluate the whole parse inside the filter.
        return (self.groups.filter(k.isNotNull())
                .select("order_id",
                        *[k[c].alias(c) for c in CLEAN_COLUMNS if c != "order_id"],
                        "file_path", base_name("file_path").alias("source_shard"), *self.keep))

    @property
    def audit(self) -> DataFrame:
        """One row per file that can load, even one without data rows."""
        valid = F.col("order_id").isNotNull()
        counts = (self.groups.groupBy("file_path")
                  .agg(F.sum("copies").alias("rows_in"),
                       F.sum(F.when(valid, F.col("copies"))).alias("rows_valid"),
                       F.count("order_id").alias("rows_loaded")))
        rows_in = F.coalesce("rows_in", F.lit(0)).cast("long")
        valid_n = F.coalesce("rows_valid", F.lit(0)).cast("long")
        loaded = F.coalesce("rows_loaded", F.lit(0)).cast("long")
        return (self.files.join(counts, "file_path", "left")
                .select("file_path", "source_shard", *self.keep,
                        rows_in.alias("rows_in"),
                        loaded.alias("rows_loaded"),
                        (rows_in - valid_n).alias("rows_rejected"),
                        (valid_n - loaded).alias("rows_dupe")))


def load_files(text: ShardText, files: DataFrame | None = None,
               keep: tuple[str, ...] = ()) -> FileLoad:
    """Transform the files of ``files`` (all files when None) that pass the
    header check.  ``keep`` names columns of ``files`` that are constant per
    file, such as a loader label, and are carried to both outputs."""
    loadable = text.layouts.filter("header_ok").select("file_path", "source_shard")
    if files is not None:
        loadable = loadable.join(files.select("file_path", *keep), "file_path")
    rows = text.rows(files.select("file_path", *keep) if files is not None else None, keep=keep, by_order=True)
    typed = typed_orders(rows, keep=(*keep, "part"))
    valid = F.col("is_valid")
    kept = order_key(["order_date", *TIE_BREAK], payload=["line_no", "revenue"])
    valid_id = F.when(valid, F.col("order_id"))
    # Numbers sort far faster than paths that begin alike, so a hash leads the key.
    # Repeated line records share a line number; counting these leaves nothing to remove first.
    groups = (typed
              .groupBy(F.xxhash64("file_path", valid_id).alias("place"), "file_path", "part", *keep, valid_id.alias("order_id"))
              .agg(F.count_distinct("line_no").alias("copies"),
                   F.min(F.when(valid, kept)).alias("kept"))
              .drop("place"))
    return FileLoad(groups, loadable, tuple(keep))
