"""Benchmark passages in training documents, found with FM-indexes.

Benchmark items are cut into windows of consecutive words, which are written to the
shared folder in blocks of bounded size.  Documents are taken in shards of bounded
size; each shard gets an FM-index, in which all windows of a block are searched at
once.  The places found in all blocks are merged into spans to remove.
"""

from __future__ import annotations

import functools
import itertools
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshard.llm.fm_index import FMIndex
from tidyshard.llm.tables import keep_rows, read_table, whole_text
from tidyshard.llm.warc import open_folder
from tidyshard.session import new_work_path

SHARD_WORDS = 1 << 19
BLOCK_BYTES = 4 << 20  # of benchmark text whose windows are held at a time
FOUND = ("doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start: long, stop: long>>")

# ASCII characters other than letters and digits part words.
_PARTS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_PARTS).split()


@dataclass
class Windows:
    """Distinct windows, and for each the items that it comes from."""
    words: list[tuple[bytes, ...]]
    items: list[list[str]]
    longest: int


def benchmark_blocks(benchmark: DataFrame, size: int) -> list[str]:
    """Write the windows of all items in blocks, and return the files (at least one)."""
    folder, paths = new_work_path(benchmark.sparkSession, "benchmark"), []
    files, inner = open_folder(folder)
    files.create_dir(inner, recursive=True)
    found: dict[tuple[bytes, ...], dict[str, None]] = {}

    def write() -> None:
        with files.open_output_stream(f"{inner}/{len(paths)}.windows", compression=None) as out:
            out.write(pickle.dumps(Windows(list(found), [list(x) for x in found.values()], max(map(len, found), default=0))))
        paths.append(f"{folder}/{len(paths)}.windows")
        found.clear()

    held = 0
    for item, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        words = words_of(text)
        for at in range(max(1, len(words) - size + 1) if words else 0):
            found.setdefault(tuple(words[at:at + size]), {})[item] = None
            held += len(words[at])
            if held >= BLOCK_BYTES:
                write()
                held = 0
    if found or not paths:
        write()
    return paths


@functools.lru_cache(maxsize=1)
def read_block(path: str) -> Windows:
    folder, name = path.rsplit("/", 1)
    files, inner = open_folder(folder)
    with files.open_input_file(f"{inner}/{name}") as file:
        return pickle.loads(file.read())


def _search(texts: list[list[bytes]], windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """(place, window) of every occurrence in the texts, taken as one stream in
    which each text is followed by a word of its own."""
    flat = list(itertools.chain.from_iterable(texts))
    number = dict(zip(dict.fromkeys(flat), itertools.count(len(texts))))
    known = [(i, [number[w] for w in words]) for i, words in enumerate(windows.words) if all(w in number for w in words)]
    if not known:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.cumsum([len(t) + 1 for t in texts])
    stream = np.empty(int(ends[-1]), np.int64)
    inner = np.ones(len(stream), bool)
    inner[ends - 1] = False
    stream[ends - 1] = np.arange(len(texts))
    stream[inner] = np.fromiter(map(number.__getitem__, flat), np.int64, len(flat))
    searched = np.unique(np.concatenate([ids for _, ids in known]))
    index = FMIndex(stream, searched)
    lengths = np.array([len(ids) for _, ids in known])
    phrases = np.zeros((len(known), int(lengths.max())), np.int64)
    for row, (_, ids) in zip(phrases, known):
        row[:len(ids)] = np.searchsorted(searched, ids) + 1
    low, high = index.search(phrases, lengths)
    sizes = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(known)), sizes)
    rows = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[which]
    return index.locate(rows), np.array([i for i, _ in known])[which]


def _shards(texts: Iterator[str | None], overlap: int) -> Iterator[list[tuple[int, int, list[bytes], bool]]]:
    """Groups of (text number, first word, words, last part) of bounded size.  A
    text longer than a shard is cut, with parts that overlap by ``overlap`` words."""
    shard, held = [], 0
    for number, text in enumerate(texts):
        words = words_of(text)
        for at in range(0, max(1, len(words)), SHARD_WORDS):
            part = words[at:at + SHARD_WORDS + overlap]
            shard.append((number, at, part, at + SHARD_WORDS >= len(words)))
            held += len(part)
            if held >= SHARD_WORDS:
                yield shard
                shard, held = [], 0
    if shard:
        yield shard


def find_passages(texts: Iterator[str | None], windows: Windows) -> Iterator[tuple[int, int, list[str], list[dict]]]:
    """For each text: its number of words, the words inside windows, the items
    they belong to, and the merged spans of such words."""
    cover: dict[int, int] = {}  # span starts and stops of the text that is being read
    items: set[str] = set()
    lengths = np.array([len(w) for w in windows.words], np.int64)
    for shard in _shards(texts, max(0, windows.longest - 1)):
        places, which = _search([part for _, _, part, _ in shard], windows)
        order = np.argsort(places, kind="stable")
        places, which = places[order], which[order]
        starts = np.cumsum([0] + [len(part) + 1 for _, _, part, _ in shard])
        cuts = np.searchsorted(places, starts)
        for k, (_, at, part, last) in enumerate(shard):
            some = slice(cuts[k], cuts[k + 1])
            for place, window in zip((places[some] - starts[k] + at).tolist(), which[some].tolist()):
                cover[place] = max(cover.get(place, 0), place + int(lengths[window]))
                items.update(windows.items[window])
            if last:
                spans = merged(sorted(cover.items()))
                yield at + len(part), covered(spans), sorted(items), spans
                cover, items = {}, set()


def merged(ranges: list[tuple[int, int]]) -> list[dict]:
    """Ascending ranges as spans that neither overlap nor touch."""
    spans: list[dict] = []
    for start, stop in ranges:
        if spans and start <= spans[-1]["stop"]:
            spans[-1]["stop"] = max(spans[-1]["stop"], stop)
        else:
            spans.append({"start": start, "stop": stop})
    return spans


def covered(spans: list[dict]) -> int:
    return sum(s["stop"] - s["start"] for s in spans)


def find_in_blocks(texts: pa.Array, blocks: list[str]) -> list[tuple[int, int, list[str], list[dict]]]:
    """What ``find_passages`` gives for the windows of all blocks together; one block is held at a time."""
    found: list = []
    for path in blocks:
        more = list(find_passages((t.as_py() for t in texts), read_block(path)))
        for i, (n_words, _, items, spans) in enumerate(more if found else []):
            if items:
                spans = merged(sorted((s["start"], s["stop"]) for s in [*spans, *found[i][3]]))
                found[i] = n_words, covered(spans), sorted({*items, *found[i][2]}), spans
        found = found or more
    return found


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: words, words inside benchmark windows, the items
    these come from, and the spans of words to remove.

    ``benchmark`` has item_id and text.  An item shorter than a window is one
    window; items without words are ignored.  Null texts have no words; a null
    item_id counts as an empty one; repeated rows get the same answer; other
    columns are ignored."""
    blocks = benchmark_blocks(benchmark, window)
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = zip(*find_in_blocks(batch.column(1), blocks))
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(found, FOUND)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    blocks = benchmark_blocks(benchmark, window)

    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([hit == 0 for _, hit, _, _ in find_in_blocks(texts, blocks)], pa.bool_())

    return keep_rows(docs, "text", clean)


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which ``documents`` hold passages of ``benchmark``, and how much of them."""
    found = benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")
