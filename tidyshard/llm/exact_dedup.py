"""Exact deduplication by a tree merge of sorted digest runs.

Every partition of the corpus becomes a run: its distinct text digests in
sorted order, each with the identifier to keep and a count of copies.  Runs then
meet in binomial rounds.  In a round, groups of 2^k partitions exchange slices
of their runs: each member takes the digests whose next k address bits are its
own, merges the sorted slices, and collapses equal entries to one.  After the
last round a digest lives in one partition, whose entry covers the corpus.

Copies collapse at every level, so a text that fills a third of the corpus
travels as one entry per run and never as a group of rows.  Two entries become
one only if their whole SHA-256 digests and byte lengths are equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshard.llm.tables import look_up, read_table, saved, shuffle_width, whole_text

RUN = "slot int, digest binary, n_bytes long, keep long, copies long"
RUN_FIELDS = pa.schema([("slot", pa.int32()), ("digest", pa.binary()), ("n_bytes", pa.int64()), ("keep", pa.int64()), ("copies", pa.int64())])


def _merge(keep: str):
    """Collapse equal neighbours of a sorted stream of run entries."""
    pick = {"smallest": "min", "largest": "max"}[keep]

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # its digest may go on in the next batch
        for batch in batches:
            run = pa.Table.from_arrays(batch.columns, schema=RUN_FIELDS)
            run = run if last is None else pa.concat_tables([last, run])
            if not run.num_rows:
                continue
            run = run.group_by(["slot", "digest", "n_bytes"], use_threads=False).aggregate(
                [("keep", pick), ("copies", "sum")])
            run = run.select(["slot", "digest", "n_bytes", f"keep_{pick}", "copies_sum"]).rename_columns(RUN_FIELDS.names)
            last = run.slice(run.num_rows - 1)
            yield from run.slice(0, run.num_rows - 1).to_batches()
        if last is not None:
            yield from last.to_batches()

    return merged


def merge_runs(runs: DataFrame, slots_log2: int, keep: str, fan_in_log2: int = 3) -> DataFrame:
    """Merge the runs of 2^slots_log2 partitions until each digest has one entry."""
    order, merged = ["slot", "digest", "n_bytes"], _merge(keep)
    runs = runs.sortWithinPartitions(*order).mapInArrow(merged, RUN)
    address = F.pmod(F.xxhash64("digest"), F.lit(1 << slots_log2)).cast("int")
    for low in range(0, slots_log2, fan_in_log2):
        bits = (1 << min(slots_log2, low + fan_in_log2)) - (1 << low)
        partner = F.col("slot").bitwiseAND(F.lit(~bits)).bitwiseOR(address.bitwiseAND(F.lit(bits)))
        runs = (runs.withColumn("slot", partner)
                .repartitionById(1 << slots_log2, F.col("slot"))
                .sortWithinPartitions(*order).mapInArrow(merged, RUN))
    return runs


def exact_copies(docs: DataFrame, keep: str = "smallest", id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: the identifier that stays for its text, the number
    of copies, whether this row stays, and the text's SHA-256.

    Texts are compared as they are; null counts as empty.  ``keep`` names the
    identifier that stays, ``smallest`` or ``largest``; null identifiers lose to
    any other.  Rows that repeat both identifier and text count as copies and
    are marked alike.  Other columns are ignored; no rows give no rows."""
    spark = docs.sparkSession
    slots_log2 = max(1, math.ceil(math.log2(shuffle_width(spark))))
    text = whole_text(text_column)
    signed = saved(docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.pmod(F.spark_partition_id(), F.lit(1 << slots_log2)).alias("slot")), "digests")
    runs = signed.select("slot", "digest", "n_bytes", F.col("doc_id").alias("keep"), F.lit(1).cast("long").alias("copies"))
    groups = merge_runs(runs, slots_log2, keep).select(
        "digest", F.col("keep").alias("keep_id"), F.col("copies").alias("group_size"))
    return look_up(signed.select("doc_id", "digest"), groups, "digest", spread="doc_id").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row left of each distinct text, all columns kept.

    Of rows that repeat both ``doc_id`` and text, any one stays."""
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    staying = exact_copies(docs, keep).where("kept").select(name.alias("_id"), F.col("text_sha256").alias("_text"))
    rows = docs.select(name.alias("_id"), F.sha2(whole_text(), 256).alias("_text"), F.struct(*docs.columns).alias("_row"))
    return (rows.join(staying.distinct(), ["_id", "_text"], "left_semi")
            .dropDuplicates(["_id", "_text"]).select("_row.*"))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies in ``documents``; the newest (largest) identifier stays."""
    return exact_copies(read_table(spark, folder, "documents"), keep="largest")
