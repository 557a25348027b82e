"""Compression of vectors to short codes by dictionaries of their values.

Components become integers, and vectors are cut into parts.  Each part position
has a codebook of a few entries, and a part is stored as the index of the nearest
one.  Vectors are kept in blocks with a dictionary for every dimension: its
distinct integers, and for each vector an index among them.  The squared
differences of every distinct integer to all entries are tabulated once a block,
so the distances of a part are gathers from these tables, added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshard.llm.tables import look_up, read_table, saved
from tidyshard.llm.vectors import as_vector, scaled, summed, usual_length

SCALE = 4096
LIMIT = 1 << 24  # of the integers
BLOCK_VALUES = 1 << 19  # components in a block
BLOCK = "ids array<long>, labels array<string>, sizes binary, values binary, codes binary"


@dataclass
class Block:
    """Vectors as indexes (dimension, vector) into the sorted distinct ``values`` of each dimension."""
    values: list[np.ndarray]
    codes: np.ndarray

    @staticmethod
    def of(matrix: np.ndarray) -> Block:
        found = [np.unique(column, return_inverse=True) for column in matrix.T]
        return Block([values for values, _ in found], np.stack([codes for _, codes in found]).astype(np.uint32))

    def packed(self) -> tuple[bytes, bytes, bytes]:
        kind = np.uint16 if max(map(len, self.values)) <= 1 << 16 else np.uint32
        return (np.array([len(v) for v in self.values], np.int64).tobytes(), np.concatenate(self.values).astype(np.int32).tobytes(),
                self.codes.astype(kind).tobytes())

    @staticmethod
    def unpacked(n: int, sizes: bytes, values: bytes, codes: bytes) -> Block:
        stops = np.cumsum(np.frombuffer(sizes, np.int64))
        kind = np.uint16 if len(codes) == 2 * n * len(stops) else np.uint32
        return Block(np.split(np.frombuffer(values, np.int32).astype(np.int64), stops[:-1]), np.frombuffer(codes, kind).reshape(len(stops), n))

    def vector(self, row: int) -> list[int]:
        return [int(values[code]) for values, code in zip(self.values, self.codes[:, row])]

    def nearest(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, as (part, vector), and the squared distances.
        ``codebooks`` is (part, entry, place in the part); of equal distances the lower index wins."""
        parts, entries, width = codebooks.shape
        best, far = np.empty((2, parts, self.codes.shape[1]), np.int64)
        for part in range(parts):
            distances = np.zeros((self.codes.shape[1], entries), np.int64)
            for place in range(width):
                values, codes = self.values[part * width + place], self.codes[part * width + place]
                table = (values[:, None] - codebooks[part, :, place]) ** 2
                distances += table[codes]
            best[part] = distances.argmin(axis=1)
            far[part] = distances.min(axis=1)
        return best, far


def _blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    """The blocks of rows whose last three columns are packed ones, after the identifiers."""
    for ids, *packed in zip(batch.column(0), *(c.to_pylist() for c in batch.columns[-3:])):
        yield Block.unpacked(len(ids), *packed)


def dictionary_blocks(table: DataFrame, length: int, column: str = "embedding") -> DataFrame:
    """The whole vectors of ``table`` (vec_id, label and ``column``) in blocks, written to the shared folder."""
    most = max(1, BLOCK_VALUES // max(1, length))
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.string())), ("sizes", pa.binary()),
                        ("values", pa.binary()), ("codes", pa.binary())])

    def blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                some = batch.slice(at, most)
                rows, matrix = scaled(some.column(2), length, SCALE, LIMIT)
                if len(rows):
                    ids, labels = (some.column(i).take(pa.array(rows)).to_pylist() for i in (0, 1))
                    packed = Block.of(matrix).packed()
                    yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((ids, labels, *packed), schema)], schema=schema)

    rows = table.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), as_vector(column))
    return saved(rows.mapInArrow(blocked, BLOCK), "vector-blocks")


def first_vectors(blocks: DataFrame, most: int) -> list[list[int]]:
    """The vectors of the ``most`` smallest identifiers, in their order.  Null counts
    as the largest; of several vectors with one identifier the smallest is taken."""
    schema = pa.schema([("id", pa.int64()), ("vector", pa.list_(pa.int64()))])

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in zip(batch.column(0).to_pylist(), _blocks(batch)):
                numbers = np.array([np.iinfo(np.int64).max if i is None else i for i in ids])
                least = np.unique(numbers)[:most]
                rows = [(i, min(map(block.vector, np.flatnonzero(numbers == i).tolist()))) for i in least.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    found = blocks.select("ids", "sizes", "values", "codes").mapInArrow(firsts, "id long, vector array<long>")
    return [r.vector for r in found.groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").limit(most).collect()]


def learn_codebooks(blocks: DataFrame, length: int, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks (part, entry, place in the part) fitted to all vectors.

    They start as the parts of the first vectors.  In each round every entry becomes
    the mean, rounded down, of the parts that are nearest to it; entries without any stay."""
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    firsts = first_vectors(blocks, entries)
    codebooks = np.array(firsts, np.int64).reshape(len(firsts), parts, length // parts).transpose(1, 0, 2)
    for _ in range(rounds if len(firsts) else 0):
        def add(total: np.ndarray, batch: pa.RecordBatch, codebooks: np.ndarray = codebooks) -> None:
            for block in _blocks(batch):
                for part, best in enumerate(block.nearest(codebooks)[0]):
                    total[part, :, -1] += np.bincount(best, minlength=len(firsts))
                    for place in range(codebooks.shape[2]):
                        dimension = part * codebooks.shape[2] + place
                        values = block.values[dimension][block.codes[dimension]]
                        total[part, :, place] += np.bincount(best, values, len(firsts)).astype(np.int64)

        sums = summed(blocks.select("ids", "sizes", "values", "codes"), np.zeros((parts, len(firsts), length // parts + 1), np.int64), add)
        counts = sums[:, :, -1:]
        codebooks = np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), codebooks)
    return codebooks


def encode_vectors(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hex digits for each part) and error (the squared
    distance to what the code stands for) of every vector."""
    schema = pa.schema([("vec_id", pa.int64()), ("label", pa.string()), ("code", pa.string()), ("error", pa.int64())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, block in zip(batch.column(0), batch.column(1), _blocks(batch)):
                best, far = block.nearest(codebooks)
                text = np.ascontiguousarray(best.T.astype(np.uint8)).tobytes().hex()
                width = 2 * len(codebooks)
                codes = [text[at:at + width] for at in range(0, len(text), width)]
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, pa.array(codes), pa.array(far.sum(axis=0))], schema=schema)

    return blocks.mapInArrow(encoded, "vec_id long, label string, code string, error long")


def compress_vectors(table: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors of ``table`` (vec_id, label, embedding), and the codebooks.

    Rows are left out if their vector is null, has a null or non-finite component or
    another length than most.  Components beyond 4096 in size count as that.  Repeated
    rows get the same code; an empty table has no codes and empty codebooks; other
    columns are ignored."""
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    length = usual_length(table, "embedding")
    blocks = dictionary_blocks(table, length)
    codebooks = learn_codebooks(blocks, length, parts, entries, rounds)
    return encode_vectors(blocks, codebooks), codebooks


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all ``embeddings``, with their errors and those of all vectors of a label."""
    codes, codebooks = compress_vectors(read_table(spark, folder, "embeddings"))
    codes = saved(codes.withColumn("label", F.struct("label")), "vector-codes")  # a struct, so that null labels are equal
    errors = codes.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return look_up(codes, errors, "label", spread="vec_id").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
