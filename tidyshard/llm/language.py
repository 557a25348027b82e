"""Language identification by a recurrent network over bytes.

The network gives every byte of a text a probability for each language, reading
the bytes around it in both directions; a document's probabilities are the means
over all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshard.llm.gru import WINDOW, ByteTagger
from tidyshard.llm.tables import hashed_share, keep_rows, read_table, whole_text

UNDETERMINED = "und"
HAS_LETTER = r"\p{L}"
SAMPLE_PER_LANGUAGE = 300  # labelled documents, about, that the network learns from
ROWS = 2048  # windows read at a time


@dataclass
class LanguageModel:
    languages: list[str]
    tagger: ByteTagger | None


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts as rows of a window's length, and the number of rows of each."""
    sizes = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], np.int64)
    joined = b"".join(t.ljust(int(n) * WINDOW, b"\0") for t, n in zip(texts, sizes))
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), sizes


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on the whole texts of a sample of ``labelled`` (doc_id, text, lang).

    Each language gives about ``per_language`` documents, or all if it has no more,
    chosen by a hash of their identifiers.  Rows without a language are left out, and
    so are texts without a letter, null included.  Rows with equal identifier and
    language count once, by their smallest text.  Without any text to learn from, the
    model knows no language; other columns are ignored."""
    named = labelled.where("lang is not null").select("doc_id", F.col("lang").cast("string").alias("lang"), "text")
    counts = {r.lang: r["count"] for r in named.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], None)
    share = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, per_language / n)])
    some = (named.where((hashed_share("doc_id") < share[F.col("lang")]) & F.col("text").rlike(HAS_LETTER))
            .groupBy("lang", "doc_id").agg(F.min("text").alias("text")))
    rows = sorted((r.lang, r.text.encode("utf-8", "surrogatepass")) for r in some.select("lang", "text").collect())
    languages = sorted({lang for lang, _ in rows})
    if not languages:
        return LanguageModel([], None)
    windows, sizes = _windows([text for _, text in rows])
    tagger = ByteTagger(len(languages))
    tagger.train(windows, sizes, np.array([languages.index(lang) for lang, _ in rows]))
    return LanguageModel(languages, tagger)


def pooled(tagger: ByteTagger, texts: list[bytes]) -> np.ndarray:
    """Mean class probabilities over all bytes of each text."""
    windows, sizes = _windows(texts)
    sums = np.concatenate([(tagger.tag(some := windows[at:at + ROWS]) * (some.T > 0)[:, None, :]).sum(axis=0).T
                           for at in range(0, len(windows), ROWS)])
    totals = np.add.reduceat(sums, np.cumsum(sizes) - sizes)
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def _groups(texts: pa.Array, most_bytes: int = 1 << 22) -> Iterator[list[bytes]]:
    group, held = [], 0
    for text in texts:
        group.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
        held += len(group[-1])
        if held >= most_bytes:
            yield group
            group, held = [], 0
    if group:
        yield group


def _chances(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    return np.concatenate([pooled(model.tagger, group) for group in _groups(texts)])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every document.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything if no language was learned.  Repeated rows get the same answer;
    other columns are ignored."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = sent.value.languages
            if not batch.num_rows:
                continue
            if languages:
                chances = _chances(sent.value, batch.column(1))
                best, score = chances.argmax(axis=1), chances.max(axis=1).astype(np.float64)
            lettered = batch.column(2).to_pylist()
            names = [languages[best[i]] if languages and ok else UNDETERMINED for i, ok in enumerate(lettered)]
            scores = [min(1.0, float(score[i])) if languages and ok else 0.0 for i, ok in enumerate(lettered)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"), whole_text().rlike(HAS_LETTER).alias("lettered")).mapInArrow(
        predicted, "doc_id long, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, model: LanguageModel, least_score: float = 0.4) -> DataFrame:
    """``docs`` without texts that have no letter or whose best language gets
    less than ``least_score`` of the probability."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def known(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(_chances(sent.value, texts).max(axis=1) >= least_score) if len(texts) and sent.value.languages else pa.array([True] * len(texts), pa.bool_())

    return keep_rows(docs.where(whole_text().rlike(HAS_LETTER)), "text", known)


def held_out(folds: int, fold: int) -> Column:
    """True for documents set aside for testing, by the CRC-32 of their id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out(4, 2)))
    return identify_languages(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
