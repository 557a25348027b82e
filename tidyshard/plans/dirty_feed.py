"""Build a dirty feed from the converged store, to test loads at scale.

The clean orders a replay leaves are rendered back to shard text, given the
defects real exports have, and written as CSV shards that the loader reads
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyshard.operators import defects
from tidyshard.plans.operations import load_paths
from tidyshard.plans.replay import LoadContext, converged_orders, new_store
from tidyshard.session import new_work_path
from tidyshard.sources.export import write_shards
from tidyshard.sources.shards import SHARD_GLOB


def clean_text_rows(spark: SparkSession, source: str) -> DataFrame:
    """The converged orders rendered as canonical shard text."""
    return defects.render_clean_rows(converged_orders(LoadContext.read(spark, source)))


def render_clean_rows_job(spark: SparkSession, source: str) -> DataFrame:
    return clean_text_rows(spark, source)


def mess_dates_job(spark: SparkSession, source: str, seed: int = defects.DEFAULT_SEED) -> DataFrame:
    return defects.mess_dates(clean_text_rows(spark, source), seed)


def mess_prices_job(spark: SparkSession, source: str, seed: int = defects.DEFAULT_SEED) -> DataFrame:
    return defects.mess_prices(clean_text_rows(spark, source), seed)


def mess_text_job(spark: SparkSession, source: str, seed: int = defects.DEFAULT_SEED) -> DataFrame:
    return defects.mess_text(clean_text_rows(spark, source), seed)


def inject_defects_job(spark: SparkSession, source: str, rate: float = defects.DEFECT_RATE,
                       seed: int = defects.DEFAULT_SEED) -> DataFrame:
    return defects.inject_defects(clean_text_rows(spark, source), rate, seed)


def inject_duplicates_job(spark: SparkSession, source: str, rate: float = defects.DUPLICATE_RATE,
                          lookback: int = defects.LOOKBACK, seed: int = defects.DEFAULT_SEED) -> DataFrame:
    return defects.inject_duplicates(clean_text_rows(spark, source), rate, lookback, seed)


def write_shards_job(spark: SparkSession, source: str) -> DataFrame:
    """Write the converged orders, with defects injected, as CSV shards in a
    new folder; return the rows written per shard."""
    rows = defects.inject_defects(clean_text_rows(spark, source))
    return write_shards(rows, new_work_path(spark, "shards"))


def regenerate(rows: DataFrame, folder: str, seed: int = defects.DEFAULT_SEED) -> DataFrame:
    """Export clean text rows as dirty CSV shards in a new ``folder``: reused order
    ids, mixed date and price forms, and defects.  Returns the rows per shard."""
    key = ("source_shard", "orig_order_id")  # reused ids would repeat the draws
    dirty = defects.mess_dates(defects.inject_duplicates(rows, seed=seed), seed, key)
    dirty = defects.inject_defects(defects.mess_prices(dirty, seed, key), seed=seed, key=key)
    return write_shards(dirty, folder)


def regenerate_and_load(spark: SparkSession, source: str, workers: int = 3) -> DataFrame:
    """Regenerate the converged orders as dirty shards, load every shard file of that
    folder into an empty store, and return its audit."""
    folder, store = new_work_path(spark, "shards"), new_store(spark)
    regenerate(clean_text_rows(spark, source), folder)
    load_paths(store, [f"{folder}/{SHARD_GLOB}"], [f"w{i + 1}" for i in range(workers)])
    return store.audit()
