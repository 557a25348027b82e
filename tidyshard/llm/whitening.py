"""Whitening of vectors: their leading principal components, each of variance one.

The covariance matrix is never formed.  A block of directions is multiplied by it in
passes over the vectors, which Spark spreads.  Chebyshev-filtered subspace iteration
finds the leading directions: a polynomial that stays small over the unwanted part of
the spectrum is applied by its three-term recurrence, one pass for each degree; then the
block is made orthogonal (QR) and turned to the best directions in it (Rayleigh-Ritz),
until the residuals certify them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshard.llm.tables import read_table, saved
from tidyshard.llm.vectors import as_vector, scaled, summed, usual_length

SCALE, SHIFT = 64, 1_000_000
LIMIT = 1 << 26  # of the integers
BLOCK_VALUES = 1 << 18  # components in a block
MOST_DEGREE = 16
MOST_FILTERS = 60
SPREAD = 1e8  # how much more one wanted direction may grow in a filter than another
CERTIFIED = 1e-13  # residuals, as a share of the largest eigenvalue
WITHOUT_VARIANCE = 1e-12  # the same for eigenvalues


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, length)


def matrix_blocks(vectors: DataFrame, length: int) -> DataFrame:
    """Integer vectors (a column of arrays) as blocks of 32-bit numbers, written to the
    shared folder: every pass then reads plain memory, not lists."""
    most = max(1, BLOCK_VALUES // max(1, length))

    def blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [_matrix(batch.column(0).slice(at, most), length).astype(np.int32).tobytes() for at in range(0, batch.num_rows, most)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], ["block"])

    return saved(vectors.mapInArrow(blocked, "block binary"), "distinct-vectors")


def _blocks(batch: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    for block in batch.column(0):
        yield np.frombuffer(block.as_buffer(), np.int32).reshape(-1, length).astype(np.int64)


@dataclass
class Centre:
    """The number of vectors and the sums of their integer components.  Differences from
    the mean are taken from its whole part first, which is exact, then from the rest."""
    n: int
    sums: np.ndarray

    def shifted(self, matrix: np.ndarray) -> np.ndarray:
        return matrix - self.sums // self.n

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        return self.shifted(matrix) - self.sums % self.n / self.n

    def deviations(self, matrix: np.ndarray) -> pa.Array:
        """The exact sums of (n * x - sum)^2; null beyond 64 bits."""
        exact = ((self.n * self.shifted(matrix) - self.sums % self.n) ** 2).sum(axis=1)  # right if the result fits, as 64-bit numbers wrap
        return pa.array(exact, mask=((self.n * self.centred(matrix)) ** 2).sum(axis=1) > 0.999 * 2.0 ** 63)


def centre_of(blocks: DataFrame, length: int) -> Centre:
    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for rows in _blocks(batch, length):
            total[0] += len(rows)
            total[1:] += rows.sum(axis=0)

    total = summed(blocks, np.zeros(length + 1, np.int64), add)
    return Centre(int(total[0]), total[1:])


def times_covariance(blocks: DataFrame, centre: Centre, directions: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance matrix times a block of directions, and its trace, in one pass."""
    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for rows in map(centre.centred, _blocks(batch, len(directions))):
            total[:, :-1] += rows.T @ (rows @ directions)
            total[:, -1] += np.einsum("ij,ij->j", rows, rows)

    total = summed(blocks, np.zeros((len(directions), directions.shape[1] + 1)), add) / centre.n
    return total[:, :-1], float(total[:, -1].sum())


@dataclass
class Components:
    """Unit directions as columns, their variances, and the variance in all."""
    directions: np.ndarray
    variances: np.ndarray
    total: float


def leading_components(blocks: DataFrame, centre: Centre, most: int, seed: int = 7) -> Components:
    """The ``most`` directions of greatest variance.  Directions without variance are left out.

    The block has three times as many columns as are wanted, so the eigenvalues behind
    them may lie close together."""
    length = len(centre.sums)
    wanted, width = min(most, length), min(3 * most, length)
    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(length, width)))[0]
    best = math.inf
    for _ in range(MOST_FILTERS):
        image, total = times_covariance(blocks, centre, block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = float(values[0])
        if top <= 0:
            return Components(np.zeros((length, 0)), np.zeros(0), total)
        worst = float(np.linalg.norm(image - block * values, axis=0)[:wanted].max()) / top
        if worst <= CERTIFIED or worst >= best / 2 and worst < 100 * CERTIFIED:  # the rest is rounding
            kept = np.flatnonzero(values[:wanted] > WITHOUT_VARIANCE * top)
            return Components(block[:, kept], values[kept], total)
        best = min(best, worst)
        block = _filtered(blocks, centre, block, image, values, wanted)
    raise ArithmeticError(f"components are not certified after {MOST_FILTERS} filters; the largest residual is {worst}")


def _filtered(blocks: DataFrame, centre: Centre, block: np.ndarray, image: np.ndarray, values: np.ndarray, wanted: int) -> np.ndarray:
    """The block, made orthogonal, after a Chebyshev polynomial of the covariance that
    stays within one from 0 to the block's smallest value.  ``image`` is the covariance
    times the block."""
    half = max(float(values[-1]), WITHOUT_VARIANCE * float(values[0])) / 2
    growth = np.arccosh(np.maximum(1, values[[0, wanted - 1]] / half - 1))  # of the first and last wanted direction, a degree
    degree = int(np.clip(math.log(SPREAD) / max(growth[0] - growth[1], 1e-9), 1, MOST_DEGREE))
    before, now = block, image / half - block
    for _ in range(degree - 1):
        before, now = now, 2 * (times_covariance(blocks, centre, now)[0] / half - now) - before
    return np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]


def whiten(table: DataFrame, most: int = 16) -> DataFrame:
    """Every vector of ``table`` (vec_id, embedding) on the leading components.

    One row per vector and component, numbered from 1 by falling variance: ``n`` distinct
    vectors behind the fit, the vector's ``deviation`` from their mean, its ``whitened``
    coordinate, the component's ``explained`` share of the variance, and ``identity_error``,
    how far the covariance of the whitened vectors is from the identity.

    Vectors become integers first, floor(64 * x) + 1000000.  Rows are left out if their
    vector is null, has a null or non-finite component or another length than most.
    Components beyond 2^20 in size count as that.  Repeated vectors count once in the fit
    and get equal results; deviations beyond 64 bits are null; if all vectors are equal, no
    component has variance and there are no rows; other columns are ignored."""
    length = usual_length(table, "embedding")

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, matrix = scaled(batch.column(1), length, SCALE, LIMIT)
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * length
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.ListArray.from_arrays(offsets, (matrix + SHIFT).ravel())], ["vec_id", "x"])

    numbers = table.select(F.col("vec_id").cast("long"), as_vector("embedding")).mapInArrow(numbered, "vec_id long, x array<long>")
    fit = matrix_blocks(numbers.select("x").distinct(), length)
    centre = centre_of(fit, length)
    none = Components(np.zeros((length, 0)), np.zeros(0), 1.0)
    found = leading_components(fit, centre, most) if centre.n else none
    scales = found.directions / np.sqrt(found.variances)
    k = len(found.variances)

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for rows in map(centre.centred, _blocks(batch, length)):
            white = rows @ scales
            total += white.T @ white

    error = float(np.abs(summed(fit, np.zeros((k, k)), add) / centre.n - np.eye(k)).max()) if k else 0.0

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and k:
                matrix, n = _matrix(batch.column(1), length), batch.num_rows
                each = pa.array(np.repeat(np.arange(n), k))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)), pa.array(np.full(n * k, centre.n)),
                     centre.deviations(matrix).take(each), pa.array((centre.centred(matrix) @ scales).ravel()),
                     pa.array(np.tile(found.variances / found.total, n)), pa.array(np.full(n * k, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return numbers.mapInArrow(projected, "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")


def whitened_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """All ``embeddings`` on their 16 leading components."""
    return whiten(read_table(spark, folder, "embeddings"))
