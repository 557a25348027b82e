"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  Stages are written
as Parquet to the shared checkpoint folder and read back, so a lost executor
costs only work of the stage that is running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidyshard.llm.decontaminate import drop_contaminated
from tidyshard.llm.exact_dedup import drop_exact_copies
from tidyshard.llm.language import drop_unidentified, learn_languages
from tidyshard.llm.packing import pack_documents
from tidyshard.llm.simhash import drop_near_duplicates
from tidyshard.llm.tables import read_table, saved


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told."""
    return drop_unidentified(docs, learn_languages(docs))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def keep_unlike(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark in ``folder``."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents cut and packed into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_identified),
    ("exact copies", keep_distinct),
    ("near-duplicates", keep_unlike),
    ("benchmark passages", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
