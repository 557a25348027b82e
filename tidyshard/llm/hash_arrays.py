"""Tables of sums stored as sorted arrays of 64-bit keys, for many readers.

A table is cut into buckets by the top bits of its keys.  Each bucket is one file
in the shared folder that holds its keys in order, then one array per column.
Readers map the files into memory and search them, so all workers of a machine
share one copy, and only what they touch is read.  Where files cannot be mapped,
a worker reads them whole and keeps a bounded number of bytes.
"""

from __future__ import annotations

import functools
import uuid
from collections import OrderedDict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyshard.llm.warc import open_folder

BLOCKS = "bucket int, n long, keys binary, sums binary"


def add_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their rows of ``values``."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(values[order], first) if len(keys) else values


def _packed(rows: np.ndarray) -> bytes:
    """Rows of 64-bit numbers, compressed with the like bytes of all rows together."""
    return pa.compress(np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), -1).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int, columns: int) -> np.ndarray:
    planes = pa.decompress(data, n * columns * 8, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(columns * 8, n).T).view(np.int64)


def deal(keys: np.ndarray, values: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
    """Blocks of sorted keys and their values, one for each bucket that has any;
    ``cuts`` are the first keys of all buckets but the first."""
    at = [0, *np.searchsorted(keys, cuts).tolist(), len(keys)]
    full = [b for b in range(len(at) - 1) if at[b + 1] > at[b]]
    return pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()), pa.array([at[b + 1] - at[b] for b in full], pa.int64()),
         pa.array([_packed(np.diff(keys[at[b]:at[b + 1]], prepend=np.uint64(0))) for b in full], pa.binary()),
         pa.array([_packed(values[at[b]:at[b + 1]].astype(np.int64)) for b in full], pa.binary())], ["bucket", "n", "keys", "sums"])


def top_bits(bits: int) -> np.ndarray:
    """The cuts of buckets that share their keys' top bits."""
    return np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)


def gathered(blocks: DataFrame, buckets: int) -> DataFrame:
    """All blocks of a bucket in one task."""
    return blocks.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket")


def bucket_rows(batches: Iterator[pa.RecordBatch], columns: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(bucket, keys, values) from gathered blocks, block after block.  A block
    without rows makes sure that its bucket comes."""
    now, keys, values = None, [], []
    for batch in batches:
        for bucket, n, some_keys, some_values in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket != now:
                if keys:
                    yield now, np.concatenate(keys), np.concatenate(values)
                now, keys, values = bucket, [np.zeros(0, np.uint64)], [np.zeros((0, columns), np.int64)]
            if n:
                keys.append(np.cumsum(_unpacked(some_keys, n, 1)[:, 0].view(np.uint64), dtype=np.uint64))
                values.append(_unpacked(some_values, n, columns))
    if keys:
        yield now, np.concatenate(keys), np.concatenate(values)


def bucket_sums(batches: Iterator[pa.RecordBatch], columns: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(bucket, distinct keys in order, sums) from gathered blocks."""
    for bucket, keys, values in bucket_rows(batches, columns):
        yield bucket, *add_up(keys, values)


def write_arrays(folder: str, arrays: list[np.ndarray]) -> str:
    """Write arrays one after the other into a new file.  Each attempt of a task
    has a file of its own; tables list those of attempts that counted."""
    path = f"{folder}/{uuid.uuid4().hex}.arrays"
    files, inner = open_folder(folder)
    files.create_dir(inner, recursive=True)
    with files.open_output_stream(f"{inner}/{path.rpartition('/')[2]}", compression=None) as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array).tobytes())
    return path


@functools.lru_cache(maxsize=4096)
def _mapped(path: str) -> pa.Buffer | None:
    """The file mapped into memory, or None if its store does not allow that."""
    folder, name = path.rsplit("/", 1)
    files, inner = open_folder(folder)
    return pa.memory_map(f"{inner}/{name}").read_buffer() if isinstance(files, pafs.LocalFileSystem) else None


class ReadFiles:
    """Files that cannot be mapped, read whole.  Those used last are kept, as long as
    they take no more than ``most`` bytes together; one file is always held."""

    def __init__(self, most: int):
        self.most, self.held = most, OrderedDict()

    def read(self, path: str) -> pa.Buffer:
        if path in self.held:
            self.held.move_to_end(path)
            return self.held[path]
        folder, name = path.rsplit("/", 1)
        files, inner = open_folder(folder)
        with files.open_input_file(f"{inner}/{name}") as file:
            size = file.size()
            while self.held and sum(b.size for b in self.held.values()) + size > self.most:
                self.held.popitem(last=False)
            self.held[path] = file.read_buffer()
        return self.held[path]


_read_files = ReadFiles(1 << 28)


@dataclass
class HashArrays:
    """Where the buckets of a table are.  ``files`` has (path, rows) or None for each bucket."""
    files: list[tuple[str, int] | None]
    types: list[str]

    @property
    def starts(self) -> np.ndarray:
        """The number of rows before each bucket, and in all."""
        return np.cumsum([0] + [f[1] if f else 0 for f in self.files])

    def arrays(self, bucket: int) -> list[np.ndarray]:
        if not self.files[bucket]:
            return [np.zeros(0, kind) for kind in self.types]
        path, rows = self.files[bucket]
        data = _mapped(path) or _read_files.read(path)
        out, at = [], 0
        for kind in self.types:
            out.append(np.frombuffer(data, kind, rows, at))
            at += out[-1].nbytes
        return out

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Row numbers (-1 if absent) and column values (0 if absent) of ascending ``keys``."""
        rows, values = np.full(len(keys), -1, np.int64), [np.zeros(len(keys), t) for t in self.types[1:]]
        bits, starts = len(self.files).bit_length() - 1, self.starts
        cuts = [0, *np.searchsorted(keys, top_bits(bits)).tolist(), len(keys)]
        for bucket, file in enumerate(self.files):
            a, b = cuts[bucket], cuts[bucket + 1]
            if a < b and file:
                held, *columns = self.arrays(bucket)
                at = np.minimum(np.searchsorted(held, keys[a:b]), len(held) - 1)
                there = np.flatnonzero(held[at] == keys[a:b])
                rows[a + there] = starts[bucket] + at[there]
                for value, column in zip(values, columns):
                    value[a + there] = column[at[there]]
        return rows, values

    def at_rows(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Values of all columns at ascending row numbers, zero where these are -1.
        For tables without keys, whose rows are those of a table with ``starts``."""
        out, there = np.zeros((len(self.types), len(rows))), np.flatnonzero(rows >= 0)
        cuts = np.searchsorted(rows[there], starts)
        for bucket in np.flatnonzero(np.diff(cuts)).tolist():
            some = there[cuts[bucket]:cuts[bucket + 1]]
            for value, column in zip(out, self.arrays(bucket)):
                value[some] = column[rows[some] - starts[bucket]]
        return out


def listed(rows: list, buckets: int, types: list[str]) -> HashArrays:
    """A table from rows with bucket, path and n."""
    files: list[tuple[str, int] | None] = [None] * buckets
    for row in rows:
        files[row.bucket] = (row.path, row.n) if row.n else None
    return HashArrays(files, types)
