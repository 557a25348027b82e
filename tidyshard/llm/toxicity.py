"""Toxicity scores from a sparse linear model over hashed word n-grams.

Features are a text's words, pairs of neighbouring words, and pairs with one word
between, hashed into a fixed number of cells.  Logistic regression learns them by
FTRL-proximal updates: each weight has a learning rate of its own, and an L1 term
leaves all but the telling ones at zero, so the model that travels to the tasks
is small.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshard.llm.decontaminate import words_of
from tidyshard.llm.language import held_out
from tidyshard.llm.tables import picked, read_table, whole_text

CELLS_LOG2 = 20
MOST_LABELLED = 12_000  # labelled documents that the model learns from
THRESHOLD = 0.7

# Odd multipliers that mix the hashes of one or two words: word, pair, pair with a gap.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def features(text: str | None) -> np.ndarray:
    """The cells of a text's n-grams and skip-grams, each once, in order."""
    words = words_of(text)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    grams = [hashes * _MIX[0], hashes[:-1] * _MIX[1] + hashes[1:] * _MIX[2], hashes[:-2] * _MIX[3] + hashes[2:] * _MIX[4]]
    return np.unique(np.concatenate(grams) >> np.uint64(64 - CELLS_LOG2)).astype(np.int64)


@dataclass
class SparseWeights:
    """The weights that are not zero; ``bias`` counts for every text."""
    cells: np.ndarray
    values: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << CELLS_LOG2, np.float32)
        out[self.cells] = self.values
        return out


class FTRL:
    """Follow-the-regularised-leader with an L1 and an L2 term."""

    def __init__(self, rate: float = 1.0, l1: float = 6.0, l2: float = 0.0):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.sums, self.squares = np.zeros((1 << CELLS_LOG2) + 1), np.zeros((1 << CELLS_LOG2) + 1)
        self.free = 1 << CELLS_LOG2  # the bias, which has no L1 term

    def weights(self, cells: np.ndarray) -> np.ndarray:
        sums = self.sums[cells]
        l1 = np.where(cells == self.free, 0.0, self.l1)
        pull = np.sign(sums) * np.maximum(np.abs(sums) - l1, 0)
        return -pull / ((1 + np.sqrt(self.squares[cells])) / self.rate + self.l2)

    def learn(self, cells: np.ndarray, label: int) -> None:
        cells = np.append(cells, self.free)
        weights = self.weights(cells)
        slope = logistic(weights.sum()) - label
        squares = self.squares[cells]
        self.sums[cells] += slope - (np.sqrt(squares + slope * slope) - np.sqrt(squares)) / self.rate * weights
        self.squares[cells] = squares + slope * slope


def logistic(x):
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED, rounds: int = 10) -> SparseWeights:
    """Learn from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic), of which at
    most ``most`` are used.  Null ids and labels are left out."""
    known = picked(docs.select("doc_id", "text"), labels.where("toxic is not null").select("doc_id", "toxic"), most)
    rows = known.select(F.xxhash64("doc_id", "text").alias("order"), whole_text().alias("text"), F.col("toxic").cast("int"))

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [(order, features(text.as_py()), label) for batch in batches
                for order, text, label in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist())]
        seen.sort(key=lambda row: (row[0], len(row[1]), row[2]))
        model = FTRL()
        for _ in range(rounds):
            for _, cells, label in seen:
                model.learn(cells, label)
        cells = np.arange(model.free + 1)
        weights = model.weights(cells)
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(cells[kept]), pa.array(weights[kept])], ["cell", "weight"])

    found = rows.repartition(1).mapInArrow(trained, "cell long, weight double").toArrow()
    cells, values = found.column("cell").to_numpy(), found.column("weight").to_numpy()
    free = cells == 1 << CELLS_LOG2
    return SparseWeights(cells[~free], values[~free].astype(np.float32), float(values[free].sum()))


def score_toxicity(docs: DataFrame, model: SparseWeights) -> DataFrame:
    """doc_id and score (0 to 1) of every document.

    Texts without words, null included, get the score of the bias alone.
    Repeated rows get the same score; other columns are ignored."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = sent.value.dense(), sent.value.bias
        for batch in batches:
            sums = np.array([weights[features(t.as_py())].sum(dtype=np.float64) for t in batch.column(1)], np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(logistic(sums + bias))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(scored, "doc_id long, score double")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(3, 1)).select("doc_id", "toxic")
    scores = score_toxicity(docs, learn_toxicity(docs, labels))
    return scores.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
