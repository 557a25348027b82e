"""Corpora as token ids in compressed files that can be searched without unpacking.

Documents are put in order of their identifiers and encoded.  Each task writes its part
as files of bounded size, every one a wavelet matrix (see ``wavelet_matrix``) with the
identifiers and ends of its documents.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyshard.llm.packing import text_groups
from tidyshard.llm.tables import read_table, saved, shuffle_width, whole_text
from tidyshard.llm.tokens import word_tokens
from tidyshard.llm.warc import open_folder
from tidyshard.llm.wavelet_matrix import TokenFile, file_bytes
from tidyshard.session import new_work_path

FILE_TOKENS = 1 << 22
BATCH_TOKENS = 1 << 20
END_ID = 2


def _write(folder: str, doc_ids: list[int | None], parts: list[np.ndarray]) -> str:
    files, inner = open_folder(folder)
    files.create_dir(inner, recursive=True)
    name = f"{uuid.uuid4().hex}.tokens"
    columns = {"doc_ids": np.array([i or 0 for i in doc_ids], np.int64), "unnamed": np.array([i is None for i in doc_ids]),
               "ends": np.cumsum([len(p) for p in parts])}
    with files.open_output_stream(f"{inner}/{name}", compression=None) as out:
        out.write(file_bytes(np.concatenate(parts), columns))
    return f"{folder}/{name}"


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all documents into ``folder``; returns a row for each file: path,
    number of tokens, and ``start``, the number of tokens in files before it.

    Documents go in ascending order of doc_id, null first; those with the same doc_id in an
    order fixed by their texts.  Each ends with ``end_id``, which is all that null and empty
    texts have.  Repeated rows are written again; other columns are ignored.  A repeated task
    attempt writes files of its own; the table returned names only those that counted."""
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, first = word_tokens(tokenizer_path), TaskContext.get().partitionId() << 32
        doc_ids, parts, held, rows = [], [], 0, []
        for ids, texts in text_groups(batches):
            for doc_id, found in zip(ids, tokens.encode(texts)):
                doc_ids.append(doc_id)
                parts.append(np.append(found, np.uint32(end_id)))
                held += len(parts[-1])
                if held >= FILE_TOKENS:
                    rows.append((first + len(rows), _write(folder, doc_ids, parts), held))
                    doc_ids, parts, held = [], [], 0
        if parts:
            rows.append((first + len(rows), _write(folder, doc_ids, parts), held))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["number", "path", "n_tokens"])

    keys = ["doc_id", "order"]
    ordered = (docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"), F.xxhash64(whole_text()).alias("order"))
               .repartitionByRange(*keys).sortWithinPartitions(*keys))
    files = saved(ordered.select("doc_id", "text").mapInArrow(written, "number long, path string, n_tokens long"), "token-files")
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # one row for millions of tokens
    return saved(files.select("path", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")), "token-starts")


def _spread(files: DataFrame) -> DataFrame:
    """The rows of a table of files, dealt evenly over tasks."""
    return files.select("path", "start").repartition(max(1, min(files.count(), shuffle_width(files.sparkSession))))


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of ``files``: doc_id, ``start`` (tokens of all documents before it),
    n_tokens, and the ids as 32-bit little-endian numbers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                with TokenFile(path) as file:
                    ids, ends = file.all_ids().astype("<u4"), file.columns["ends"]
                    doc_ids = pa.array(file.columns["doc_ids"], mask=file.columns["unnamed"])
                starts = np.append(0, ends[:-1])
                cuts = np.flatnonzero(np.diff(starts // BATCH_TOKENS, prepend=-1)).tolist() + [len(ends)]
                for a, b in zip(cuts, cuts[1:]):
                    held = [ids[i:j].tobytes() for i, j in zip(starts[a:b].tolist(), ends[a:b].tolist())]
                    yield pa.RecordBatch.from_arrays([doc_ids[a:b], pa.array(starts[a:b] + start), pa.array((ends - starts)[a:b]), pa.array(held, pa.binary())],
                                                     ["doc_id", "start", "n_tokens", "ids"])

    return _spread(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def find_token(files: DataFrame, token: int) -> DataFrame:
    """Where an id occurs: doc_id and place in the document (from 0), looked up in the
    files without decoding them."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with TokenFile(path) as file:
                    places, ends = file.places(token), file.columns["ends"]
                    which = np.searchsorted(ends, places, side="right")
                    doc_ids = pa.array(file.columns["doc_ids"][which], mask=file.columns["unnamed"][which])
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(places - np.append(0, ends)[which])], ["doc_id", "place"])

    return _spread(files).mapInArrow(found, "doc_id long, place long")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all ``documents``, and report each document as read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(read_table(spark, folder, "documents"), tokenizer, new_work_path(spark, "tokens"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
