"""Text quality learned from good examples and unlabelled text.

Trusted good texts are the only labels.  Web text of unknown quality stands for
the mixture, whose share of good texts is estimated first.  The classifier
minimises the non-negative unbiased risk: what the mixture costs when taken as
bad, less what the good texts in it would cost, which is never allowed to fall
below zero.
"""

from __future__ import annotations

import itertools
import math
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshard.llm.language import held_out
from tidyshard.llm.tables import hashed_share, picked, read_table, saved, whole_text
from tidyshard.llm.toxicity import logistic

MOST_SAMPLED = 20_000  # good texts, and unlabelled ones, about, that weights are fitted to
BINS = 24
THRESHOLD = 0.3

TRAITS = ["words", "word_length", "upper_case", "digits", "line_ends", "stops", "other_signs", "non_ascii",
          "distinct_words", "repeated_words", "distinct_lines"]

# Kinds of bytes: 0 lower case, 1 upper case, 2 digit, 3 line end, 4 other space, 5 sentence sign, 6 other sign, 7 beyond ASCII.
_KINDS = np.array([7 if b > 127 else 3 if b == 10 else 4 if b <= 32 else 2 if chr(b).isdigit() else 1 if chr(b).isupper()
                   else 0 if chr(b).islower() else 5 if chr(b) in ".,;:'" else 6 for b in range(256)], np.uint8)


def traits(text: str | None) -> list[float]:
    """The traits of a whole text, in the order of ``TRAITS``; shares are of its bytes, words or lines."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.lower().split(), data.split(b"\n")
    n, n_words = max(1, len(data)), max(1, len(words))
    kinds = np.zeros(8, np.int64)
    for at in range(0, len(data), 1 << 20):
        kinds += np.bincount(_KINDS[np.frombuffer(data, np.uint8, min(1 << 20, len(data) - at), at)], minlength=8)
    shares = (kinds / n).tolist()
    repeated = sum(map(operator.eq, words, itertools.islice(words, 1, None)))
    return [math.log1p(len(words)), len(data) / n_words, shares[1], shares[2], shares[3], shares[5], shares[6], shares[7],
            len(set(words)) / n_words ** 0.9, repeated / n_words, len(set(lines)) / len(lines)]


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and traits of every document."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([traits(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))], ["doc_id", "traits"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(found, "doc_id long, traits array<double>")


@dataclass
class QualityModel:
    """A weight for each bin of each trait."""
    edges: np.ndarray  # (traits, BINS - 1)
    weights: np.ndarray  # (traits * BINS)
    bias: float
    prior: float  # estimated share of good texts in unlabelled text

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, side="right") + i * BINS for i, (e, x) in enumerate(zip(self.edges, rows.T))], axis=1)

    def margin(self, bins: np.ndarray) -> np.ndarray:
        return self.weights[bins].sum(axis=1) + self.bias


def _descend(model: QualityModel, groups: list[np.ndarray], slopes, steps: int, rate: float = 0.2, l2: float = 1e-4) -> None:
    """Adam on the whole sample; ``slopes`` turns the groups' margins into their gradients."""
    means, squares = np.zeros(len(model.weights) + 1), np.zeros(len(model.weights) + 1)
    for step in range(1, steps + 1):
        total = np.append(l2 * model.weights, 0.0)
        for bins, slope in zip(groups, slopes(*(model.margin(bins) for bins in groups))):
            total[:-1] += np.bincount(bins.ravel(), np.repeat(slope, bins.shape[1]), len(model.weights))
            total[-1] += slope.sum()
        means, squares = 0.9 * means + 0.1 * total, 0.999 * squares + 0.001 * total * total
        change = rate * (means / (1 - 0.9 ** step)) / (np.sqrt(squares / (1 - 0.999 ** step)) + 1e-8)
        model.weights -= change[:-1]
        model.bias -= change[-1]


def estimate_prior(good: np.ndarray, reached: Callable[[np.ndarray], np.ndarray], mixed: int) -> float:
    """The share of good texts among ``mixed`` unlabelled ones, from scores of texts
    that were not learned from; ``reached`` tells how many unlabelled texts score at
    least as high as each of some ascending scores.

    Above any score, the mixture's share divided by that of good texts is at least
    the prior, and equal to it where no bad text scores so high.  The score taken
    gives the least ratio after an allowance for chance."""
    cuts = np.unique(np.quantile(good, np.linspace(0, 0.95, 96)))
    of_good = 1 - np.searchsorted(np.sort(good), cuts, side="left") / len(good)
    of_mixed = reached(cuts) / mixed
    chance = math.sqrt(math.log(40) / 2) * (len(good) ** -0.5 + mixed ** -0.5)
    best = np.argmin((of_mixed + chance) / of_good)
    return float(np.clip(of_mixed[best] / of_good[best], 0.01, 0.99))


def _margins(model: QualityModel, column: pa.Array) -> np.ndarray:
    """Margins of texts whose traits a column lists."""
    return model.margin(model.bins(column.flatten().to_numpy().reshape(-1, len(TRAITS))))


def count_reached(rows: DataFrame, model: QualityModel, cuts: np.ndarray) -> np.ndarray:
    """How many texts of ``rows`` (traits) have a margin of at least each of ``cuts``,
    from one histogram for each task."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(cuts) + 1, np.int64)
        for batch in batches:
            if batch.num_rows:
                found += np.bincount(np.searchsorted(cuts, _margins(model, batch.column(0)), side="right"), minlength=len(found))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(found)), pa.int32()), pa.array(found)], ["passed", "n"])

    sums = np.zeros(len(cuts) + 1, np.int64)
    for row in rows.select("traits").mapInArrow(counted, "passed int, n long").groupBy("passed").agg(F.sum("n").alias("n")).collect():
        sums[row.passed] = row.n
    return sums[::-1].cumsum()[::-1][1:]


def _fit_risk(model: QualityModel, g: np.ndarray, u: np.ndarray, steps: int) -> None:
    """Minimise the non-negative risk over bins of good and unlabelled texts."""
    prior = model.prior

    def risk(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        as_bad = np.logaddexp(0, b).mean() - prior * np.logaddexp(0, a).mean()
        good_as_bad, mixed_as_bad = -prior * logistic(a) / len(a), logistic(b) / len(b)
        if as_bad < 0:  # the sample is overfitted: climb back
            return -good_as_bad, -mixed_as_bad
        return good_as_bad - prior * logistic(-a) / len(a), mixed_as_bad

    _descend(model, [g, u], risk, steps)


def _sample(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Traits and half of a bounded number of rows, in an order that does not depend on tasks."""
    found = sorted((r.traits, r.half) for r in rows.select("traits", "half").collect())
    order = np.random.default_rng(7).permutation(len(found))
    return np.array([t for t, _ in found]).reshape(-1, len(TRAITS))[order], np.array([h for _, h in found], np.int64)[order]


def learn_quality(mixed: DataFrame, trusted: DataFrame, most: int = MOST_SAMPLED, steps: int = 600) -> QualityModel:
    """Learn from the measured traits (doc_id, traits) of unlabelled texts and of
    trusted good ones, of which there may be only a bounded number.

    The bins' edges are quantiles of all unlabelled texts.  The prior comes from the
    scores of all of them: texts fall into two halves, and a first classifier fitted
    to each half scores the other.  Weights are fitted to all trusted texts and to a
    random sample of about ``most`` unlabelled ones."""
    halved = lambda rows: rows.withColumn("half", F.pmod(F.xxhash64("traits", "doc_id"), F.lit(2)).cast("int"))
    mixed, levels = halved(mixed), [i / BINS for i in range(1, BINS)]
    first, *edges = mixed.agg(F.count("*"), *[F.percentile_approx(F.col("traits")[i], levels, 10_000) for i in range(len(TRAITS))]).first()
    blank = lambda prior: QualityModel(np.array(edges) if first else np.zeros((len(TRAITS), BINS - 1)), np.zeros(len(TRAITS) * BINS), 0.0, prior)
    good, good_half = _sample(halved(trusted))
    if not first or not len(good):
        return blank(0.5)
    some, some_half = _sample(mixed.where(hashed_share("doc_id", "traits") < most / first))
    model = blank(0.5)
    g, u = model.bins(good), model.bins(some)
    priors = []
    for half in (0, 1):
        learned, unlabelled, judged = g[good_half == half], u[some_half == half], g[good_half != half]
        others = mixed.where(F.col("half") != half)
        n = others.count()
        if len(learned) and len(unlabelled) and len(judged) and n:
            teller = blank(0.5)
            _descend(teller, [learned, unlabelled], lambda a, b: (-logistic(-a) / len(a), logistic(b) / len(b)), steps // 2)
            priors.append(estimate_prior(teller.margin(judged), lambda cuts: count_reached(others, teller, cuts), n))
    if priors:
        model.prior = float(np.mean(priors))
    if len(u):
        _fit_risk(model, g, u, steps)
    return model


def learn_from_tables(docs: DataFrame, trusted: DataFrame, most: int = MOST_SAMPLED) -> QualityModel:
    """Learn from ``trusted`` good texts, of which at most ``most`` are looked at, and
    from all of ``docs`` as unlabelled text.  Null texts count as empty; trusted rows
    without an identifier are left out.  Without texts of both kinds, every text
    scores one half."""
    good = picked(trusted.select("doc_id", "text"), trusted.select("doc_id"), most)
    return learn_quality(saved(measured(docs), "traits"), measured(good), most)


def score_traits(rows: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score of documents whose traits were measured."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(logistic(_margins(model, batch.column(1))))], ["doc_id", "score"])

    return rows.select("doc_id", "traits").mapInArrow(scored, "doc_id long, score double")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every document.

    Null texts count as empty and are scored by their traits like any other.
    Repeated rows get the same score; other columns are ignored."""
    return score_traits(measured(docs), model)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from good labels of four fifths of them.
    Texts are read once; learning and scoring use their traits."""
    rows = saved(measured(read_table(spark, folder, "documents")), "traits")
    good = read_table(spark, folder, "labels").where(~held_out(5, 0) & (F.col("quality") == 1)).select("doc_id")
    model = learn_quality(rows.where(~held_out(5, 0)), picked(rows, good, MOST_SAMPLED))
    return score_traits(rows, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
