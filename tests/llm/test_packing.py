import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidyshard.llm.packing import best_cuts, pack_documents
from tidyshard.llm.tokens import WordTokens

SCHEMA = "doc_id long, text string, start int, ids int"


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_cost(places, fines, size):
    """The least cost by trying every previous cut."""
    cost = [0.0]
    for j in range(1, len(places)):
        options = []
        for i in range(j):
            length = places[j] - places[i]
            if length <= size:
                options.append(cost[i] + (0 if length & (length - 1) == 0 else size - length))
        cost.append(min(options) + fines[j])
    return cost[-1]


def test_cuts_cost_the_least():
    rng = random.Random(3)
    for size in (16, 64):
        for _ in range(60):
            places = np.cumsum([0] + [rng.randint(1, size // 2) for _ in range(40)])
            fines = np.array([rng.choice([0.0, 2.0, 24.0]) for _ in places])
            cuts = best_cuts(places, fines, size)
            lengths = np.diff(places[cuts])
            assert lengths.max() <= size
            paid = sum(0 if n & (n - 1) == 0 else size - n for n in lengths.tolist()) + fines[cuts[1:]].sum()
            assert paid == plain_cost(places.tolist(), fines.tolist(), size)


def test_words_encode_as_whole_texts(tokenizer_path, spark, sf0001):
    plain, words = Tokenizer.from_file(tokenizer_path), WordTokens(tokenizer_path, most_words=50)
    texts = [r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    texts += ["", " \n", "I'll DON'T x y\x0bz\x1cq", "é ́x ΑΣ ΣΑΣ", "a<|endoftext|>b <|endoftext|>", "x" * 3000]
    texts += ["one.two three., four).. İstanbul Å ½. x². 12.", "a‘b’. “c”, d— e…", "' 's. it's! 're,"]
    for group in (texts, texts[-9:], [text for text in texts[:30] for _ in "ab"]):
        for text, ids in zip(group, words.encode(group)):
            assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids


def test_pieces_cover_every_document_once(tokenizer_path, spark):
    rng = random.Random(2)
    vocabulary = ["the", "cat.", "House!", "über", "x1,", "and"]
    rows = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([0, 3, 200, 900]))), 0, 0) for i in range(300)]
    rows += [(300, None, 1, 1), (301, "word " * 30_000, 1, 1), (302, "twice", 1, 1), (None, "no id", 1, 1)]
    plain = Tokenizer.from_file(tokenizer_path)
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(2), tokenizer_path).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc_id, text, *_ in rows:
        ids, at = [*plain.encode(text or "", add_special_tokens=False).ids, 1], 0
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    padding = total = 0
    for ps in by_sequence.values():
        at = 0
        for p in sorted(ps, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048
        total += at
        padding += 0 if at & (at - 1) == 0 else 2048 - at
    assert padding < 0.01 * total


def test_text_without_sentence_ends_fills_sequences(tokenizer_path, spark):
    rows = [(0, "word " * 99, 0, 0), (1, "word " * (1920 + 9 * 2048 - 1), 0, 0)]  # 28 tokens less than ten sequences
    lengths = {}
    for p in pack_documents(spark.createDataFrame(rows, SCHEMA).coalesce(1), tokenizer_path).collect():
        lengths[p.sequence_id] = lengths.get(p.sequence_id, 0) + p.length
    assert sum(0 if n & (n - 1) == 0 else 2048 - n for n in lengths.values()) == 28


def test_no_rows(tokenizer_path, spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_path).count() == 0
