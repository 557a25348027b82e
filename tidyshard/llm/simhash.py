"""Near-duplicate documents by SimHash, compared exactly in tiles.

A fingerprint has 64 bits; a bit is set if it is set in over half the hashes of
the text's word shingles.  Distinct fingerprints are sorted into cells by the
number of set bits in each of their four 16-bit quarters, and cells into tiles.
Two fingerprints that differ in r bits have counts that differ by r in sum at
most, so a tile meets only tiles of cells within that distance, and every such
pair of tiles is compared exactly with exclusive-or and bit counts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshard.llm.components import components
from tidyshard.llm.tables import look_up, read_table, saved, whole_text

QUARTERS = 4
SIDE = 17  # a quarter has 0 to 16 set bits
TILE_ROWS = 4096
STRIPE = 512  # rows of a tile compared at a time
HASH_SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of the lower-cased words of a text, 0 if it has none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    k = min(shingle, len(words))
    hashed, total = xxhash.xxh64_intdigest, len(words) - k + 1
    counts = np.zeros(64, np.int64)
    for at in range(0, total, 1 << 16):  # bounds the memory that a long text takes
        some = slice(at, min(total, at + (1 << 16)))
        spans = zip(starts[some].tolist(), ends[k - 1:][some].tolist())
        hashes = np.array([hashed(line[a:b], HASH_SEED) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(hashed, "doc_id long, print long")


def _steps(radius: int) -> np.ndarray:
    """Differences of quarter counts within the radius, one of each pair of opposites."""
    around = range(-radius, radius + 1)
    return np.array([d for d in itertools.product(around, repeat=QUARTERS)
                     if sum(map(abs, d)) <= radius and d > (0,) * QUARTERS]).reshape(-1, QUARTERS)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices of a stream sorted by its first column, one value each."""
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for a, b in itertools.pairwise(cuts):
            if b > a:
                yield int(keys[a]), batch.slice(a, b - a)


def _place(cell, own, guests):
    """The key under which tile ``own`` of a cell meets tiles number ``guests`` of
    its own cell and of those around it."""
    return cell << 44 | own << 22 | guests


def _deal_tiles(radius: int, tiles: Broadcast):
    """Send each tile to all places where it has to be compared.  ``tiles`` holds
    the number of tiles of every cell."""
    steps, base = _steps(radius), SIDE ** np.arange(QUARTERS)

    def around(cell: int, steps: np.ndarray) -> np.ndarray:
        there = cell // base % SIDE + steps
        return there[((there >= 0) & (there < SIDE)).all(axis=1)] @ base

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = tiles.value
        for key, rows in _groups(batches):
            cell, number = key >> 22, key & (1 << 22) - 1
            most = max(int(counts[cell]), int(counts[around(cell, -steps)].max(initial=0)))
            homes = [_place(cell, number, np.arange(most)), _place(cell, np.arange(number), number)]
            homes += [_place(int(home), np.arange(counts[home]), number) for home in around(cell, steps)]
            places = np.concatenate(homes).astype(np.int64)
            tile = rows.column(1).to_numpy().tobytes()
            for at in range(0, len(places), 64):
                some = places[at:at + 64]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some), pa.array(np.arange(at, at + len(some)) >= most), pa.array([tile] * len(some), pa.binary())],
                    ["home", "visits", "tile"])

    return dealt


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked rows; a group's label is its first row."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            break
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        low = np.minimum(x, y)
        np.minimum.at(labels, x, low)
        np.minimum.at(labels, y, low)
        while not np.array_equal(labels, up := labels[labels]):
            labels = up
    return labels


def _compare(radius: int):
    """Links between the fingerprints of a tile and those that visit it: for
    each comparison a spanning forest, not all pairs."""
    def close(labels: np.ndarray, rows: np.ndarray, rows_at: int, others: np.ndarray, others_at: int) -> np.ndarray:
        for i in range(0, len(rows), STRIPE):
            for j in range(0, len(others), TILE_ROWS):
                near = np.bitwise_count(rows[i:i + STRIPE, None] ^ others[None, j:j + TILE_ROWS]) <= radius
                a, b = np.nonzero(near)
                labels = _join(labels, a + (rows_at + i), b + (others_at + j))
        return labels

    def links(prints: np.ndarray, labels: np.ndarray, before: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = np.flatnonzero(labels != before)
        if len(new):
            yield pa.RecordBatch.from_arrays([pa.array(prints[new].view(np.int64)), pa.array(prints[labels[new]].view(np.int64))], ["node", "other"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, own, labels, waiting = None, [], None, []

        def meet() -> Iterator[pa.RecordBatch]:
            nonlocal own, labels
            if not own:
                return
            if labels is None:  # the tile is complete: compare it with itself first, in one of its places
                own = [np.concatenate(own)]
                alone = np.arange(len(own[0]))
                labels = alone.copy()
                for at in range(0, len(alone) if home >> 22 & (1 << 22) - 1 == home & (1 << 22) - 1 else 0, STRIPE):
                    labels = close(labels, own[0][at:at + STRIPE], at, own[0][at:], at)
                yield from links(own[0], labels, alone)
            if waiting:
                guests = np.concatenate(waiting)
                n = len(own[0])
                before = np.concatenate([labels, n + np.arange(len(guests))])
                after = close(before.copy(), own[0], 0, guests, n)
                yield from links(np.concatenate([own[0], guests]), after, before)

        for cell, rows in _groups(batches):
            if cell != home:
                yield from meet()
                home, own, labels, waiting = cell, [], None, []
            for visits, tile in zip(rows.column(1).to_pylist(), rows.column(2)):
                prints = np.frombuffer(tile.as_buffer(), np.uint64)
                if not visits:
                    own.append(prints)
                elif own:
                    waiting.append(prints)
                    if sum(map(len, waiting)) >= 4 * TILE_ROWS:
                        yield from meet()
                        waiting = []
        yield from meet()

    return compared


def fingerprint_links(prints: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links that connect all distinct fingerprints (long column ``print``) at
    ``radius`` or fewer differing bits, as (node, other).

    A cell of many fingerprints is cut into tiles of about ``tile_rows``.  Each place of
    comparison gets one tile and at most one of its own cell and of each cell around it,
    so no task's work grows with the fullest cell."""
    cell = sum((F.bit_count(F.shiftrightunsigned("print", 16 * i).bitwiseAND(F.lit(0xFFFF))) * F.lit(SIDE ** i)
                for i in range(QUARTERS)), F.lit(0)).cast("int")
    placed = prints.select(cell.alias("cell"), "print")
    counts = placed.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))  # SIDE ** QUARTERS rows at most
    found = counts.toArrow()
    tiles = np.zeros(SIDE ** QUARTERS, np.int64)
    tiles[found.column("cell").to_numpy()] = found.column("tiles").to_numpy()
    sent = prints.sparkSession.sparkContext.broadcast(tiles)
    tile = F.shiftleft(F.col("cell").cast("long"), 22) + F.pmod(F.xxhash64("print"), F.col("tiles"))
    return (placed.join(F.broadcast(counts), "cell").select(tile.alias("tile"), "print")
            .repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(_deal_tiles(radius, sent), "home long, visits boolean, tile binary")
            .repartition("home").sortWithinPartitions("home", "visits")
            .mapInArrow(_compare(radius), "node long, other long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: its fingerprint (16 hexadecimal digits) and the
    smallest ``doc_id`` that links of ``radius`` or fewer differing bits reach.

    Upper-case ASCII letters count as lower case; words are what white space
    separates; a text of fewer words than a shingle is one shingle.  Texts
    without words, null included, share the fingerprint zero and link like any
    other.  Repeated rows get the same answer; a null ``doc_id`` names a
    component only if all its ids are null.  Other columns are ignored."""
    marked = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = saved(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprints")
    groups = components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "print")
    named = distinct.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    answers = look_up(named.select("print", "component"), least, "component", spread="print").select("print", "component_id")
    return look_up(marked, answers, "print", spread="doc_id").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group, the one
    with the smallest ``doc_id``; all columns kept."""
    dropped = near_duplicates(docs, shingle, radius).where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped"))
    rows = docs.select(F.col("doc_id").cast("long").alias("_dropped"), F.struct(*docs.columns).alias("_row"))
    return rows.join(dropped.distinct(), "_dropped", "left_anti").select("_row.*")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups in ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents"))
