"""Reading, saving and joining the tables that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshard.session import new_work_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text as a string, null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so that
    later steps neither repeat its work nor depend on the executors that did it."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def look_up(rows: DataFrame, table: DataFrame, key: str, spread: str) -> DataFrame:
    """Left join ``rows`` with ``table`` (one row per ``key``) where one key may
    hold a large share of the rows.

    The rows of a key are dealt over many slots by the column ``spread``.  Only
    the distinct pairs of key and slot meet the table, and each slot then takes
    its answer from there, so no task gets all rows of a hot key."""
    slots = shuffle_width(rows.sparkSession)
    dealt = rows.withColumn("_slot", F.pmod(F.xxhash64(spread), F.lit(slots)))
    answers = dealt.select(key, "_slot").distinct().join(table, key)
    return dealt.join(answers, [key, "_slot"], "left").drop("_slot")


def hashed_share(*columns: str) -> Column:
    """A number from 0 up to but not including 1 that depends on the columns alone,
    spread evenly over rows.  Rows below p are a random sample of the share p, which
    no task has to sort or gather."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0 ** -53)


def picked(docs: DataFrame, ids: DataFrame, most: int) -> DataFrame:
    """The rows of ``docs`` for at most ``most`` rows of ``ids`` (doc_id and any
    labels, which are added), chosen by a hash.  The choice is made before texts are
    read, and its size is bounded, so it is broadcast and no text is shuffled."""
    some = ids.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), *ids.columns).limit(most)
    return docs.join(F.broadcast(some), "doc_id", "left_semi" if ids.columns == ["doc_id"] else "inner")


def keep_rows(docs: DataFrame, text_column: str,
              decide: Callable[[Iterator[pa.Array]], Iterator[pa.Array]]) -> DataFrame:
    """The rows of ``docs`` for which ``decide`` answers true, all columns kept.

    ``decide`` gets the texts batch by batch and yields one boolean array for
    each batch.  Columns travel by position, so any column names will do."""
    names = docs.columns
    at = names.index(text_column)
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def texts() -> Iterator[pa.Array]:
            for batch in batches:
                waiting.append(batch)
                yield batch.column(at)

        for mask in decide(texts()):
            yield waiting.pop(0).filter(mask)

    return plain.mapInArrow(kept, plain.schema).toDF(*names)
