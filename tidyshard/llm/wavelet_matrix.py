"""A sequence of token ids as a wavelet matrix in one compressed file.

Ids are numbered by falling frequency.  The first bit plane holds the top bits of these
numbers in the order of the text; for each next plane, the numbers are parted, those with
a zero bit before those with a one bit.  Counting the ones before a place leads from a
plane to the next, so a place or an id is followed through all planes without decoding
anything else.  Frequent ids have small numbers, which leaves the top planes almost
empty, so they compress well.

File layout: ``MAGIC``; the directory's lengths, compressed and plain, as 8 little-endian
bytes each; the directory, JSON compressed with zstd; then the sections that it lists.
Planes are cut into blocks that are compressed by themselves, so a lookup reads only
the blocks that it passes.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tidyshard.llm.fm_index import Bits
from tidyshard.llm.warc import open_folder

MAGIC = b"TOKWM001"
BLOCK_BITS = 1 << 16  # bits of a plane that are compressed together
CACHED_BLOCKS = 256


def _packed(data: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(data).tobytes(), codec="zstd", asbytes=True)


def file_bytes(ids: np.ndarray, columns: dict[str, np.ndarray]) -> bytes:
    """A file of ``ids`` and further arrays of numbers, by name."""
    counts = np.bincount(ids) if len(ids) else np.zeros(1, np.int64)
    symbols = np.argsort(-counts, kind="stable")[:max(1, int((counts > 0).sum()))]
    number = np.zeros(len(counts), np.uint32)
    number[symbols] = np.arange(len(symbols))
    codes = number.astype(np.uint16 if len(symbols) <= 1 << 16 else np.uint32)[ids]
    sections: list[bytes] = []
    directory: dict = {"tokens": len(ids), "planes": [], "columns": {}}
    for shift in reversed(range(max(1, (len(symbols) - 1).bit_length()))):
        ones = (codes & codes.dtype.type(1 << shift)) != 0
        codes = np.concatenate([codes[np.flatnonzero(~ones)], codes[np.flatnonzero(ones)]])  # faster than masks
        plane = np.packbits(ones, bitorder="little")
        sizes, before = [], [0]
        for at in range(0, len(plane), BLOCK_BITS // 8):
            block = plane[at:at + BLOCK_BITS // 8]
            sections.append(_packed(block))
            sizes.append(len(sections[-1]))
            before.append(before[-1] + int(np.bitwise_count(block).sum()))
        directory["planes"].append({"bytes": sizes, "ones": before})
    for name, column in {"symbols": symbols.astype(np.uint32), **columns}.items():
        sections.append(_packed(column))
        directory["columns"][name] = {"bytes": len(sections[-1]), "raw": column.nbytes, "type": column.dtype.str}
    plain = json.dumps(directory).encode()
    head = pa.compress(plain, codec="zstd", asbytes=True)
    return b"".join([MAGIC, len(head).to_bytes(8, "little"), len(plain).to_bytes(8, "little"), head, *sections])


class _Plane:
    """One plane of a file; reads blocks as they are needed."""

    def __init__(self, file: pa.NativeFile, at: int, n: int, sizes: list[int], ones: list[int]):
        self.file, self.n, self.zeros = file, n, n - ones[-1]
        self.places, self.ones = at + np.cumsum([0, *sizes]), np.array(ones)
        self.block = lru_cache(CACHED_BLOCKS)(self._block)

    def _bits(self, block: int) -> np.ndarray:
        bits = min(BLOCK_BITS, self.n - block * BLOCK_BITS)
        data = self.file.read_at(int(self.places[block + 1] - self.places[block]), int(self.places[block]))
        return np.unpackbits(np.frombuffer(pa.decompress(data, -(-bits // 8), codec="zstd", asbytes=True), np.uint8), count=bits, bitorder="little").astype(bool)

    def _block(self, block: int) -> Bits:
        return Bits(self._bits(block))

    def whole(self) -> np.ndarray:
        return np.concatenate([np.zeros(0, bool), *(self._bits(b) for b in range(len(self.places) - 1))])

    def read(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bits at some places (false behind the end) and the number of ones before each."""
        bits, ones = np.zeros(len(at), bool), np.full(len(at), self.ones[-1])
        blocks = at // BLOCK_BITS
        for b in np.unique(blocks[at < self.n]).tolist():
            here = np.flatnonzero((blocks == b) & (at < self.n))
            block, inner = self.block(b), at[here] - b * BLOCK_BITS
            bits[here], ones[here] = block.at(inner), self.ones[b] + block.count(inner)
        return bits, ones

    def select(self, bit: int, nth: np.ndarray) -> np.ndarray:
        """The places of the ``nth`` (from 0, ascending) bits that equal ``bit``."""
        before = self.ones if bit else np.minimum(np.arange(len(self.ones)) * BLOCK_BITS, self.n) - self.ones
        out, blocks = np.empty(len(nth), np.int64), np.searchsorted(before, nth, side="right") - 1
        for b in np.unique(blocks).tolist():
            here = blocks == b
            out[here] = np.flatnonzero(self._bits(b) == bool(bit))[nth[here] - before[b]] + b * BLOCK_BITS
        return out


class TokenFile:
    """Reads a file written from ``file_bytes``."""

    def __init__(self, path: str):
        folder, name = path.rsplit("/", 1)
        files, inner = open_folder(folder)
        self.file = files.open_input_file(f"{inner}/{name}")
        start = self.file.read_at(24, 0)
        if start[:8] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        length, raw = (int.from_bytes(start[i:i + 8], "little") for i in (8, 16))
        directory = json.loads(pa.decompress(self.file.read_at(length, 24), raw, codec="zstd", asbytes=True))
        self.n, at, self.planes = directory["tokens"], 24 + length, []
        for plane in directory["planes"]:
            self.planes.append(_Plane(self.file, at, self.n, plane["bytes"], plane["ones"]))
            at += sum(plane["bytes"])
        self.columns: dict[str, np.ndarray] = {}
        for name, column in directory["columns"].items():
            data = pa.decompress(self.file.read_at(column["bytes"], at), column["raw"], codec="zstd", asbytes=True)
            self.columns[name] = np.frombuffer(data, column["type"])
            at += column["bytes"]
        self.symbols = self.columns["symbols"]

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_: object) -> None:
        self.file.close()

    def all_ids(self) -> np.ndarray:
        """The whole sequence, put together from the last plane to the first."""
        codes = np.zeros(self.n, np.uint16 if len(self.symbols) <= 1 << 16 else np.uint32)
        for shift, plane in enumerate(reversed(self.planes)):
            ones, parted = plane.whole(), codes
            codes = np.empty_like(parted)
            codes[np.flatnonzero(~ones)] = parted[:plane.zeros]
            codes[np.flatnonzero(ones)] = parted[plane.zeros:] | 1 << shift
        return self.symbols[codes]

    def ids(self, places: np.ndarray) -> np.ndarray:
        """The ids at some places."""
        codes, at = np.zeros(len(places), np.int64), np.asarray(places, np.int64)
        for plane in self.planes:
            bits, ones = plane.read(at)
            codes = codes << 1 | bits
            at = np.where(bits, plane.zeros + ones, at - ones)
        return self.symbols[codes]

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int, int]:
        """The number of an id and where its occurrences among places ``start`` to ``stop`` end up."""
        found = np.flatnonzero(self.symbols == token)
        if not len(found) or start >= stop:
            return 0, 0, 0
        code, at = int(found[0]), np.array([start, stop])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            ones = plane.read(at)[1]
            at = plane.zeros + ones if code >> shift & 1 else at - ones
        return code, int(at[0]), int(at[1])

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs from ``start`` and before ``stop``."""
        _, low, high = self._range(token, start, self.n if stop is None else stop)
        return high - low

    def places(self, token: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Where an id occurs from ``start`` and before ``stop``, ascending."""
        code, low, high = self._range(token, start, self.n if stop is None else stop)
        at = np.arange(low, high)
        for shift, plane in enumerate(reversed(self.planes) if len(at) else ()):
            bit = code >> shift & 1
            at = plane.select(bit, at - plane.zeros if bit else at)
        return at
