import hashlib

import pytest

from tidyshard.llm.exact_dedup import drop_exact_copies, exact_copies

SCHEMA = "doc_id long, text string, keep string, digest int"  # extra columns share names with the operator's own


def brute_force(rows, pick):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        ids = groups[text or ""]
        best = pick((i for i in ids if i is not None), default=None)
        out.append((doc_id, best, len(ids), doc_id == best, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.fixture
def small_batches(spark):
    """Runs then reach the merge in many batches."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(name, "20")
    yield
    spark.conf.unset(name)


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_groups_equal_brute_force(spark, keep, pick, small_batches):
    rows = [(i, f"text {i % 37}" if i % 3 else "hot", None, i) for i in range(900)]
    rows += [(None, "text 1", "x", 1), (901, None, "x", None), (902, "", "x", None), (903, "Hot", "x", None), (904, "é" * 70000, "", 0), (904, "é" * 70000, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert sorted(map(tuple, exact_copies(docs, keep).collect()), key=repr) == brute_force(rows, pick)


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_copies(docs).count() == 0
    assert drop_exact_copies(docs).count() == 0


def test_one_row_of_each_text_stays_with_all_columns(spark):
    rows = [(1, "a", "k", 1), (2, "a", "k", 2), (3, None, "k", 3), (None, "", "k", 4), (5, "b", None, 5), (5, "b", None, 5), (None, "c", "k", 6)]
    left = drop_exact_copies(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "keep", "digest"]
    assert sorted(map(tuple, left.collect()), key=lambda r: r[3]) == [(1, "a", "k", 1), (3, None, "k", 3), (5, "b", None, 5), (None, "c", "k", 6)]
