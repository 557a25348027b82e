import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tidyshard.llm import decontaminate
from tidyshard.llm.decontaminate import benchmark_passages, drop_contaminated
from tidyshard.llm.fm_index import suffix_order

SCHEMA = "doc_id long, text string, items string, spans int"
WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(text, benchmark, size):
    doc = words(text)
    hit, items = set(), set()
    for item_id, item in benchmark:
        item = words(item)
        for at in range(max(1, len(item) - size + 1) if item else 0):
            window = item[at:at + size]
            for i in range(len(doc) - len(window) + 1):
                if doc[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    items.add("" if item_id is None else str(item_id))
    return len(doc), len(hit), sorted(items)


def test_suffixes_sort_as_lists():
    rng = random.Random(4)
    for _ in range(30):
        text = []
        for end in range(5):
            text += [rng.randint(5, 7) for _ in range(rng.randint(0, 40))] + [end]
        text = np.array(text)
        assert suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("shard_words, block_bytes", [(1 << 20, 1 << 20), (50, 6)])
def test_hits_equal_brute_force(spark, monkeypatch, shard_words, block_bytes):
    rng = random.Random(6)
    vocabulary = ["a", "b", "c", "dé", "É", "x9"]
    benchmark = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([3, 5, 6, 8])))) for i in range(12)]
    benchmark += [(12, None), (13, "?!"), (None, "a a a a a a"), (2, "b b b b b"), (100, benchmark[0][1])]
    docs = []
    for i in range(80):
        parts = [rng.choice(vocabulary) for _ in range(rng.choice([0, 4, 30, 200]))]
        if i % 3 == 0:
            parts.insert(len(parts) // 2, benchmark[i % 12][1].upper().replace(" ", ", "))
        docs.append((i, "-".join(parts), None, 1))
    docs += [(80, None, "", 0), (81, docs[3][1], "", 0), (81, docs[3][1], "", 0), (None, "a b", "", 0)]
    monkeypatch.setattr(decontaminate, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    blocks = decontaminate.benchmark_blocks(spark.createDataFrame(benchmark, "item_id long, text string"), 5)
    assert len(blocks) == 1 if block_bytes > 6 else len(blocks) > 3
    got = decontaminate.find_in_blocks(pa.array([text for _, text, *_ in docs]), blocks)
    assert [x[:3] for x in got] == [brute_force(text, benchmark, 5) for _, text, *_ in docs]
    assert all(sum(s["stop"] - s["start"] for s in spans) == hit for _, hit, _, spans in got)


def test_documents(spark):
    benchmark = spark.createDataFrame([(1, "one two three four"), (2, "x")], "item_id long, text string")
    rows = [(1, "zero ONE, two three four", "k", 1), (2, "one two three", "k", 2), (3, None, None, None), (None, "X", "k", 4), (2, "one two three", "k", 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r.items) for r in benchmark_passages(docs, benchmark).collect()), key=repr)
    assert got == sorted([(1, 5, 4, ["1"]), (2, 3, 0, []), (2, 3, 0, []), (3, 0, 0, []), (None, 1, 1, ["2"])], key=repr)
    left = drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 2, 3]


def test_empty_tables(spark):
    none, docs = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([(1, "a", "", 1)], SCHEMA)
    assert [r.n_hit for r in benchmark_passages(docs, none).collect()] == [0]
    assert benchmark_passages(docs.limit(0), none).count() == 0


def test_a_benchmark_in_many_blocks_gives_the_same_answer(spark, monkeypatch):
    benchmark = spark.createDataFrame([(i, f"item {i} says something of its own") for i in range(40)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"so item {i} says something of its own and item {i + 1} says something of its own", "", 0) for i in range(0, 60, 3)], SCHEMA)
    answers = []
    for size in (1 << 20, 30):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        answers.append((sorted(benchmark_passages(docs, benchmark, 7).collect()), sorted(drop_contaminated(docs, benchmark, 7).collect())))
    assert answers[0] == answers[1] and 0 < len(answers[0][1]) < 20
