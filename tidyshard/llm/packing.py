"""Packing of documents into training sequences, in their order.

Documents form one stream of tokens per partition.  A dynamic programme cuts the
stream into windows of at most the sequence length.  Cuts fall at the ends of
documents or sentences; the total of padding tokens and of fines for cut
documents is the least possible.  The best previous cut for each place is the
minimum over a sliding window, which a monotone queue keeps at hand, so the work
is linear in the number of places.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshard.llm.tables import read_table, whole_text
from tidyshard.llm.tokens import word_tokens

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
SENTENCE_FINE = 2  # padding tokens that an unbroken document is worth
WORD_FINE = 24  # the same for an unbroken sentence
STRIDE = 64  # distance of cuts allowed inside sentences longer than this
BLOCK_TOKENS = 1 << 19
GROUP_CHARACTERS = 1 << 18  # of the texts encoded together
END_ID = 1


def best_cuts(places: np.ndarray, fines: np.ndarray, size: int) -> list[int]:
    """Indexes of the cuts that split a stream at the least cost.

    ``places`` ascend from 0 to the stream's end, no two more than ``size``
    apart.  A window is padded to ``size`` unless its length is a power of two;
    each cut adds its fine."""
    last = len(places) - 1
    found = np.full(int(places[-1]) + 1, -1, np.int64)
    found[places] = np.arange(last + 1)
    exact: dict[int, list[int]] = {}
    for length in (1 << k for k in range(size.bit_length()) if 1 << k < size):
        later = np.flatnonzero(places >= length)
        earlier = found[places[later] - length]
        for b, a in zip(later[earlier >= 0].tolist(), earlier[earlier >= 0].tolist()):
            exact.setdefault(b, []).append(a)
    at, fine = places.tolist(), fines.tolist()
    cost, came = [0.0] * (last + 1), [0] * (last + 1)
    queue = deque([(0.0, 0)])  # (cost + place, index): both ascend
    for j in range(1, last + 1):
        here = at[j]
        while at[queue[0][1]] < here - size:
            queue.popleft()
        least, i = queue[0]
        least += size - here
        for a in exact.get(j, ()):
            if cost[a] < least:
                least, i = cost[a], a
        cost[j], came[j] = least + fine[j], i
        entry = least + fine[j] + here
        while queue and queue[-1][0] >= entry:
            queue.pop()
        queue.append((entry, j))
    cuts = [last]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return cuts[::-1]


@dataclass
class _Rest:
    """What is left to pack of a document: its ids from ``start`` on."""
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


def _places(rests: list[_Rest], ends_sentence: np.ndarray, size: int, final: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, and the fine for each place."""
    doc_ends = np.cumsum([len(r.ids) for r in rests])
    stops = np.flatnonzero(ends_sentence[np.concatenate([r.ids for r in rests])]) + 1
    natural = np.unique(np.concatenate([[0], doc_ends, stops]))
    gaps = np.diff(natural)
    wide = np.flatnonzero(gaps > STRIDE)
    forced = [np.arange(natural[i] + STRIDE, natural[i + 1], STRIDE) for i in wide]
    if final:  # the last sequence of a partition may end anywhere
        forced.append(np.arange(max(0, doc_ends[-1] - size), doc_ends[-1]))
    places = np.unique(np.concatenate([natural, *forced]))
    fines = np.full(len(places), float(WORD_FINE))
    fines[np.searchsorted(places, natural)] = SENTENCE_FINE
    fines[np.searchsorted(places, doc_ends)] = 0
    return places, fines


def _pack(rests: list[_Rest], ends_sentence: np.ndarray, size: int, final: bool, first: int) -> tuple[list[tuple], list[_Rest], int]:
    """Pack the stream.  Unless it is final, its last windows stay open, as what
    follows may change them.  Returns pieces, what is left, and the next sequence."""
    places, fines = _places(rests, ends_sentence, size, final)
    cuts = places[best_cuts(places, fines, size)]
    if not final:
        cuts = cuts[cuts <= places[-1] - 8 * size]
    pieces, left, sequence, offset, at = [], [], 0, 0, 0
    for rest in rests:
        done = 0
        while done < len(rest.ids) and sequence + 1 < len(cuts):
            length = int(min(len(rest.ids) - done, cuts[sequence + 1] - at))
            ids = rest.ids[done:done + length]
            pieces.append((rest.doc_id, rest.start + done, length, zlib.crc32(ids.astype("<u4").tobytes()), rest.doc_tokens, first + sequence, offset))
            done, at, offset = done + length, at + length, offset + length
            if at == cuts[sequence + 1]:
                sequence, offset = sequence + 1, 0
        if done < len(rest.ids):
            left.append(_Rest(rest.doc_id, rest.start + done, rest.ids[done:], rest.doc_tokens))
    return pieces, left, first + sequence


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """Identifiers and texts of a few documents at a time."""
    doc_ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            doc_ids.append(doc_id)
            texts.append(text.as_py())
            held += len(texts[-1])
            if held >= GROUP_CHARACTERS:
                yield doc_ids, texts
                doc_ids, texts, held = [], [], 0
    if texts:
        yield doc_ids, texts


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in
    which sequence, with the CRC-32 of its ids.

    Every document ends with the id 1.  Null and empty texts are that id alone;
    repeated rows are packed again; other columns are ignored.  Each partition
    is packed in its stored order and ends its last sequence by itself, so no
    rows are shuffled, and a lost task packs the same sequences again."""
    schema = pa.schema([(name, pa.int64()) for name in PIECES.replace(" long", "").split(", ")])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_path)
        ends_sentence = np.zeros(len(tokens.ends_part), bool)
        for word, i in tokens.vocabulary.items():
            ends_sentence[i] = word.removesuffix("</w>").rstrip("\"')")[-1:] in (".", "!", "?") and word.endswith("</w>")
        rests, held, sequence = [], 0, TaskContext.get().partitionId() << 40
        for doc_ids, texts in text_groups(batches):
            for doc_id, ids in zip(doc_ids, tokens.encode(texts)):
                ids = np.append(ids, np.uint32(END_ID))
                rests.append(_Rest(doc_id, 0, ids, len(ids)))
                held += len(ids)
            if held >= BLOCK_TOKENS:
                pieces, rests, sequence = _pack(rests, ends_sentence, size, False, sequence)
                held = sum(len(r.ids) for r in rests)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*pieces)], schema=schema)
        if rests:
            pieces, _, _ = _pack(rests, ends_sentence, size, True, sequence)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*pieces)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(packed, PIECES)


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
