"""A word trigram model with interpolated modified Kneser-Ney smoothing.

Counting runs in Spark.  Tasks turn texts into arrays of hashed tokens, add up
what they see, and send sorted blocks to the buckets of a table, where blocks are
merged.  The tables are sorted arrays (see ``hash_arrays``): words; pairs of words
seen once, each with the word that followed; other pairs; and the triples that
begin with those.  Workers map these files into memory to score texts.

The probability of word w after u and v is

    (c(uvw) - D) / c(uv)  +  left(uv) / c(uv) * P(w after v)

where D depends on whether the triple was seen once, twice or more, and left(uv)
is all that was taken off the triples that begin with uv.  P(w after v) is the
like with the number of distinct words before vw in place of its count, and falls
back on P(w), from the number of distinct words before w, with the rest shared by
all words and one unknown word.  No context reaches over the start of a text: its
first word has only the end before it, and pairs that begin there keep their counts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshard.llm.hash_arrays import (BLOCKS, HashArrays, add_up, bucket_rows, bucket_sums, deal, gathered, listed,
                                       top_bits, write_arrays)
from tidyshard.llm.language import held_out
from tidyshard.llm.tables import read_table, saved, shuffle_width, whole_text
from tidyshard.session import new_work_path

BLOCK_TOKENS = 1 << 20
PAIRS_IN_BUCKET = 1 << 22  # tokens of the corpus for each bucket of pairs and triples
TEXT_PIECE = 1 << 20
END = xxhash.xxh3_64_intdigest(b"\n")  # no word has a line feed
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying by it can be undone
GATHER = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
HALF, LOW = np.uint64(32), np.uint64(0xFFFFFFFF)
NONE = 0xFFFFFFFF  # in place of the word after an end
ADDED = 0.1  # to each count of the plain unigram score


def _hashes(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of a text's lower-cased words in pieces, and of its end."""
    data, at = (text or "").encode("utf-8", "surrogatepass").lower(), 0
    while at < len(data):
        space = re.compile(rb"[ \t-\r]").search(data, at + TEXT_PIECE)
        end = space.start() if space else len(data)
        words = data[at:end].split()
        yield np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        at = end
    yield np.array([END], np.uint64)


def token_blocks(texts: Iterator[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' tokens as one stream in blocks of bounded size: hashes, and the
    number of the text that each belongs to."""
    parts, owners, held = [], [], 0
    for number, text in enumerate(texts):
        for part in _hashes(text):
            parts.append(part)
            owners.append((number, len(part)))
            held += len(part)
            if held >= BLOCK_TOKENS:
                yield np.concatenate(parts), np.repeat(*np.array(owners).T)
                parts, owners, held = [], [], 0
    if parts:
        yield np.concatenate(parts), np.repeat(*np.array(owners).T)


def discounts(seen: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2, and 3 or more, from how many things were
    counted once to four times.  Where too few were, half the count's step is used."""
    once, twice, thrice, four = (float(x) for x in seen)
    if not (once and twice and thrice):
        return np.array([0.0, 0.5, 0.75, 1.0])
    y = once / (once + 2 * twice)
    found = [1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * four / thrice]
    return np.array([0.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))])


@dataclass
class TrigramModel:
    """Tables and totals.

    ``sides`` has, for each row of ``words``: the sum over the pairs it begins, what
    is taken off them, and the number of distinct words before it.  ``once`` has pairs
    seen once and the word after each.  ``pairs`` has the others and their counts, and
    ``pair_sides`` what is taken off the triples that each begins, and the number of
    distinct words before it.  ``triples`` has the buckets of ``pairs``; its keys are a
    pair's row in the bucket and the third word."""
    words: HashArrays
    sides: HashArrays
    once: HashArrays
    pairs: HashArrays
    pair_sides: HashArrays
    triples: HashArrays
    tokens: int
    distinct_words: int
    distinct_pairs: int
    word_discounts: np.ndarray
    pair_discounts: np.ndarray
    triple_discounts: np.ndarray
    shared: float  # probability left to all words and the unknown one


def _row_bits(words: int) -> int:
    """Bits for a row of the word table.  Pairs use no more than they need, so that
    what is sent of them stays small."""
    return max(16, words.bit_length())


def _pairs(first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    """Spread keys of pairs of words, by their rows in the word table."""
    return (first.astype(np.uint64) << np.uint64(bits) | second.astype(np.uint64)) * SPREAD << np.uint64(64 - 2 * bits)


def _both(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of the first and the second words of pairs."""
    plain = (keys >> np.uint64(64 - 2 * bits)) * GATHER & np.uint64((1 << 2 * bits) - 1)
    return plain >> np.uint64(bits), plain & np.uint64((1 << bits) - 1)


def _steps(counts: np.ndarray) -> np.ndarray:
    """How many counts are one to four."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[str | None]:
    for batch in batches:
        for text in batch.column(column):
            yield text.as_py()


def _look_up_words(words: HashArrays, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows and counts of hashed words, and where each token is among them."""
    distinct, place = np.unique(hashes, return_inverse=True)
    rows, (counts,) = words.find(distinct)
    return rows, counts, place


def learn_trigrams(docs: DataFrame) -> TrigramModel:
    """Count all of ``docs`` (text) and store the model in the shared folder.

    Null texts are empty and count as an end alone; repeated rows count again."""
    spark = docs.sparkSession
    folder, texts = new_work_path(spark, "trigrams"), docs.select(whole_text().alias("text"))
    word_bits = math.ceil(math.log2(max(2, shuffle_width(spark))))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, _ in token_blocks(_texts(batches, 0)):
            keys, counts = np.unique(hashes, return_counts=True)
            yield deal(keys, counts, top_bits(word_bits))

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, keys, sums in bucket_sums(batches, 1):
            yield pa.RecordBatch.from_pylist([{"bucket": bucket, "path": write_arrays(folder, [keys, sums]), "n": len(keys), "total": int(sums.sum())}],
                                             pa.schema([("bucket", pa.int32()), ("path", pa.string()), ("n", pa.int64()), ("total", pa.int64())]))

    stored = saved(gathered(texts.mapInArrow(count_words, BLOCKS), 1 << word_bits)
                   .mapInArrow(store_words, "bucket int, path string, n long, total long"), "words").collect()
    words = listed(stored, 1 << word_bits, ["u8", "i8"])
    tokens, starts = sum(r.total for r in stored), words.starts
    if starts[-1] >= 1 << 32:
        raise ValueError("the corpus has over 2^32 distinct words")
    row_bits = _row_bits(int(starts[-1]))
    pair_bits = max(1, math.ceil(math.log2(max(1, tokens) / PAIRS_IN_BUCKET)))

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = int(words.find(np.array([END], np.uint64))[0][0])
        before = np.array([end, end])
        for hashes, _ in token_blocks(_texts(batches, 0)):
            rows, _, place = _look_up_words(words, hashes)
            stream = np.concatenate([before, rows[place]])
            before = stream[-2:]
            # Each pair counts with the word after it, and those that close a text with none.
            inner, last = np.flatnonzero(stream[1:-1] != end), np.flatnonzero(stream[2:] == end)
            keys = _pairs(np.concatenate([stream[inner], stream[last + 1]]), np.concatenate([stream[inner + 1], stream[last + 2]]), row_bits)
            thirds = np.concatenate([stream[inner + 2], np.full(len(last), NONE)])
            keys, place = np.unique(keys, return_inverse=True)
            triples, counts = np.unique(place.astype(np.uint64) << HALF | thirds.astype(np.uint64), return_counts=True)
            yield deal(keys[(triples >> HALF).astype(np.int64)], np.column_stack([(triples & LOW).astype(np.int64), counts]), top_bits(pair_bits))

    stored_schema = pa.schema([("kind", pa.string()), ("bucket", pa.int32()), ("path", pa.string()), ("n", pa.int64()), ("seen", pa.list_(pa.int64())),
                               ("keys", pa.binary()), ("sums", pa.binary())])
    stored_columns = "kind string, bucket int, path string, n long, seen array<long>, keys binary, sums binary"

    def stored_rows(bucket: int, **files: tuple[list[np.ndarray], np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"kind": kind, "bucket": bucket, "path": write_arrays(folder, arrays), "n": len(arrays[0]), "seen": seen.tolist()}
                                           for kind, (arrays, seen) in files.items()], stored_schema)

    def store_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(4, np.int64)
        for bucket, keys, values in bucket_rows(batches, 2):
            keys, place = np.unique(keys, return_inverse=True)
            triples, counts = add_up(place.astype(np.uint64) << HALF | values[:, 0].astype(np.uint64), values[:, 1])
            pair, third = (triples >> HALF).astype(np.int64), triples & LOW
            first = np.searchsorted(pair, np.arange(len(keys)))
            totals = np.add.reduceat(counts, first)
            once, inner = totals == 1, third != NONE
            kept = np.flatnonzero(inner & ~once[pair])
            rows = (np.cumsum(~once) - 1)[pair[kept]].astype(np.uint64)
            yield stored_rows(bucket, once=([keys[once], third[first[once]].astype(np.uint32)], nothing), pairs=([keys[~once], totals[~once]], nothing),
                              triples=([rows << HALF | third[kept], counts[kept].astype(np.float32)], _steps(counts[inner])))
            # A pair has as many distinct words before it as its count less the repetitions of triples that end with it.
            again = np.flatnonzero(inner & (counts > 1))
            blocks = deal(*add_up(_pairs(_both(keys[pair[again]], row_bits)[1], third[again], row_bits), counts[again] - 1), top_bits(pair_bits))
            yield pa.RecordBatch.from_pylist(blocks.to_pylist(), stored_schema)

    merged = saved(gathered(texts.mapInArrow(count_triples, BLOCKS), 1 << pair_bits).mapInArrow(store_triples, stored_columns), "triples")
    stored = merged.where("path is not null").select("kind", "bucket", "path", "n", "seen").collect()
    once, pairs, triples = (listed([r for r in stored if r.kind == kind], 1 << pair_bits, types)
                            for kind, types in (("once", ["u8", "u4"]), ("pairs", ["u8", "i8"]), ("triples", ["u8", "f4"])))
    triple_discounts = discounts(np.sum([np.zeros(4), *(r.seen for r in stored)], axis=0))

    def store_pair_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, repeated, less in bucket_sums(batches, 1):
            (single, _), (keys, before), (of_pair, counts) = once.arrays(bucket), pairs.arrays(bucket), triples.arrays(bucket)
            left = np.bincount((of_pair >> HALF).astype(np.int64), triple_discounts[np.minimum(counts, 3).astype(np.int64)], len(keys))
            before = before.copy()
            before[np.searchsorted(keys, repeated)] -= less[:, 0]
            before = np.concatenate([np.ones(len(single), np.int64), before])
            yield stored_rows(bucket, sides=([left.astype(np.float32), before[len(single):].astype(np.float32)], _steps(before)))
            # For each first word: sum, pairs with one, two, more words before them; for each second word: distinct first words.
            first, second = _both(np.concatenate([single, keys]), row_bits)
            sides = np.zeros((len(first), 5), np.int64)
            sides[:, 0] = before
            sides[np.arange(len(first)), np.minimum(before, 3)] = 1
            firsts, of_first = add_up(first, sides)
            seconds, distinct = np.unique(second, return_counts=True)
            of_second = np.zeros((len(seconds), 5), np.int64)
            of_second[:, 4] = distinct
            blocks = deal(*add_up(np.concatenate([firsts, seconds]), np.concatenate([of_first, of_second])), starts[1:-1].astype(np.uint64))
            yield pa.RecordBatch.from_pylist(blocks.to_pylist(), stored_schema)

    every = spark.range(1 << pair_bits).select(F.col("id").cast("int").alias("bucket"), F.lit(0).cast("long").alias("n"),
                                               F.lit("").cast("binary").alias("keys"), F.lit("").cast("binary").alias("sums"))
    blocks = merged.where("keys is not null").select("bucket", "n", "keys", "sums").unionByName(every)
    merged = saved(gathered(blocks, 1 << pair_bits).mapInArrow(store_pair_sides, stored_columns), "pairs")
    stored = merged.where("path is not null").select("bucket", "path", "n", "seen").collect()
    pair_sides, pair_discounts = listed(stored, 1 << pair_bits, ["f4", "f4"]), discounts(np.sum([r.seen for r in stored], axis=0))

    def store_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, _, sums in bucket_sums(batches, 5):
            # Every word is some pair's second word, so the rows of a bucket are all there, in order.
            taken = sums[:, 1:4] @ pair_discounts[1:]
            yield stored_rows(bucket, sides=([x.astype(np.float32) for x in (sums[:, 0], taken, sums[:, 4])], np.bincount(np.minimum(sums[:, 4], 5), minlength=6)[1:]))

    blocks = merged.where("keys is not null").select("bucket", "n", "keys", "sums")
    stored = saved(gathered(blocks, 1 << word_bits).mapInArrow(store_sides, stored_columns), "sides").select("bucket", "path", "n", "seen").collect()
    seen = np.sum([np.zeros(5), *(r.seen for r in stored)], axis=0)
    word_discounts, distinct_pairs = discounts(seen[:4]), int(once.starts[-1] + pairs.starts[-1])
    taken = word_discounts[1] * seen[0] + word_discounts[2] * seen[1] + word_discounts[3] * seen[2:].sum()
    return TrigramModel(words, listed(stored, 1 << word_bits, ["f4", "f4", "f4"]), once, pairs, pair_sides, triples, tokens, int(starts[-1]), distinct_pairs,
                        word_discounts, pair_discounts, triple_discounts, float(taken / distinct_pairs) if distinct_pairs else 1.0)


def _look_up_pairs(model: TrigramModel, keys: np.ndarray) -> np.ndarray:
    """For ascending keys of pairs: distinct words before, count, what is taken off
    the triples begun, row (-1 if seen once or never), and the word after if seen once."""
    rows, (counts,) = model.pairs.find(keys)
    left, before = model.pair_sides.at_rows(rows, model.pairs.starts)
    out = np.array([before, counts, left, rows, np.full(len(keys), NONE)], np.float64)
    rare = np.flatnonzero(rows < 0)
    rows, (after,) = model.once.find(keys[rare])
    rare, after = rare[rows >= 0], after[rows >= 0]
    out[:2, rare], out[2, rare], out[4, rare] = 1, np.where(after == NONE, 0, model.triple_discounts[1]), after
    return out


def _look_up_triples(model: TrigramModel, pairs: np.ndarray, thirds: np.ndarray) -> np.ndarray:
    """Counts of triples, by the row of their pair and their third word."""
    order, starts, out = np.argsort(pairs), model.pairs.starts, np.zeros(len(pairs))
    cuts = np.searchsorted(pairs[order], starts)
    for bucket in np.flatnonzero(np.diff(cuts)).tolist():
        held, counts = model.triples.arrays(bucket)
        if len(held):
            some = order[cuts[bucket]:cuts[bucket + 1]]
            keys = (pairs[some] - starts[bucket]).astype(np.uint64) << HALF | thirds[some].astype(np.uint64)
            at = np.minimum(np.searchsorted(held, keys), len(held) - 1)
            out[some] = np.where(held[at] == keys, counts[at], 0)
    return out


def _interpolated(seen: np.ndarray, discounts: np.ndarray, total: np.ndarray, left: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after contexts with these totals; where a context has nothing
    after it, those of the shorter context."""
    kept = seen - discounts[np.minimum(seen, 3).astype(np.int64)]
    return np.where(left > 0, (kept + left * shorter) / np.maximum(total, 1), shorter)


def text_start(model: TrigramModel) -> tuple[np.ndarray, np.ndarray]:
    """What ``log10_probabilities`` takes for the first token of a text."""
    row, _ = model.words.find(np.array([END], np.uint64))
    return np.append(row, model.sides.at_rows(row, model.words.starts)[:2, 0]), np.array([0.0, 0.0, -1.0, NONE])


def log10_probabilities(model: TrigramModel, before: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """For each token of a stream its training count and its log10 probability.
    ``before`` describes the word before the first token (row, total, what is taken
    off) and the pair before it (count, what is taken off, row, word after)."""
    rows, counts, place = _look_up_words(model.words, hashes)
    totals, left, preceding = model.sides.at_rows(rows, model.words.starts)
    taken = model.word_discounts[np.minimum(preceding, 3).astype(np.int64)]
    alone = (preceding - taken) / max(1, model.distinct_pairs) + model.shared / (model.distinct_words + 1)
    words = np.column_stack([before[0], np.array([rows, totals, left])[:, place]])
    first, second = words[0, :-1], words[0, 1:]
    known = np.flatnonzero((first >= 0) & (second >= 0))
    keys, back = np.unique(_pairs(first[known], second[known], _row_bits(model.distinct_words)), return_inverse=True)
    found = _look_up_pairs(model, keys)[:, back]
    seen = np.zeros(len(hashes))
    seen[known] = found[0]
    chance = _interpolated(seen, model.pair_discounts, words[1, :-1], words[2, :-1], alone[place])
    pairs = np.tile(np.array([[0.0], [0.0], [-1.0], [NONE]]), len(hashes) + 1)
    pairs[:, 0], pairs[:, known + 1] = before[1], found[1:]
    count, off, row, after = pairs[:, :-1]
    seen = (after == second).astype(np.float64)
    often = np.flatnonzero((row >= 0) & (second >= 0))
    seen[often] = _look_up_triples(model, row[often].astype(np.int64), second[often])
    chance = _interpolated(seen, model.triple_discounts, count, off, chance)
    return counts[place], np.log10(chance), (words[:, -1], pairs[:, -1])


def score_texts(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """One row per document: its tokens (words and an end), those known from
    training, the plain unigram score and the model's, both as sums of log10
    probabilities.  Perplexity is 10 ^ (-score / n_tokens).

    Null texts are empty.  Repeated rows get the same scores; other columns are
    ignored."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        start = text_start(model)
        for batch in batches:
            before, n = start, batch.num_rows
            sums = np.zeros((4, n))
            for hashes, owners in token_blocks(_texts([batch], 1)):
                counts, logs, before = log10_probabilities(model, before, hashes)
                plain = np.log10((counts + ADDED) / (model.tokens + ADDED * (model.distinct_words + 1)))
                for into, values in zip(sums, (None, counts > 0, plain, logs)):
                    into += np.bincount(owners, values, n)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x.astype(np.int64)) for x in sums[:2]), *(pa.array(x) for x in sums[2:])],
                                             ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        scored, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document under a model of nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    model = learn_trigrams(docs.where(~held_out(10, 0)))
    return score_texts(docs, model).select("doc_id", held_out(10, 0).alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
