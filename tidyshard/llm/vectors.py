"""Vectors in Arrow columns as matrices, and sums that all tasks add to."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_vector(column: str) -> Column:
    return F.col(column).cast("array<double>")


def usual_length(table: DataFrame, column: str) -> int:
    """The number of components that most vectors have; 0 if there are no vectors."""
    lengths = table.select(F.size(column).alias("n")).where("n > 0").groupBy("n").count()
    most = lengths.orderBy(F.desc("count"), "n").first()
    return most.n if most else 0


def scaled(vectors: pa.Array, length: int, scale: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that hold whole vectors, and these as ``floor(scale * x)``.

    Null vectors, vectors of another length and vectors with null or non-finite
    components are left out.  Results are kept within ``limit`` of zero, so that sums
    of many rows fit 64 bits."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero((lengths == length) & (lengths > 0))
    flat = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)  # null is nan there
    matrix = flat.astype(np.float64).reshape(len(rows), length)
    whole = np.isfinite(matrix).all(axis=1)
    return rows[whole], np.clip(np.floor(matrix[whole] * scale), -limit, limit).astype(np.int64)


def summed(rows: DataFrame, zero: np.ndarray, add: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """The sum of what ``add`` adds to an array like ``zero`` for every batch.

    Each task makes one array.  The arrays of many tasks are added up in groups
    first, so the driver gets about as many as the square root of their number."""
    def added(batches: Iterator[pa.RecordBatch], put: Callable[[np.ndarray, pa.RecordBatch], None]) -> Iterator[pa.RecordBatch]:
        total = zero.copy()
        for batch in batches:
            put(total, batch)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    def join(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for part in batch.column(0).to_pylist():
            total += np.frombuffer(part, zero.dtype).reshape(zero.shape)

    parts = rows.mapInArrow(lambda batches: added(batches, add), "total binary")
    tasks = rows.rdd.getNumPartitions()
    if tasks > 32:
        parts = parts.repartition(math.isqrt(tasks)).mapInArrow(lambda batches: added(batches, join), "total binary")
    total = zero.copy()
    for row in parts.collect():
        total += np.frombuffer(row.total, zero.dtype).reshape(zero.shape)
    return total
