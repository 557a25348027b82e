import numpy as np
import pytest

from tidyshard.llm import vector_codes
from tidyshard.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def plain_codes(vectors, parts, entries, rounds):
    """Codes and errors by comparing every part with every entry."""
    rows = np.floor(np.array(vectors, float) * 4096).astype(int).reshape(len(vectors), parts, -1)
    books = rows[:entries].transpose(1, 0, 2).copy()
    for last in range(rounds + 1):
        far = ((rows[:, :, None] - books) ** 2).sum(-1)
        best = far.argmin(-1)
        for part, entry in np.ndindex(*books.shape[:2]) if last < rounds else ():
            some = rows[best[:, part] == entry, part]
            if len(some):
                books[part, entry] = [sum(column) // len(some) for column in some.T.tolist()]
    return ["".join(f"{i:02x}" for i in row) for row in best.tolist()], far.min(-1).sum(1).tolist(), books


@pytest.mark.parametrize("n", [5, 400])
def test_codes_equal_those_of_full_comparison(spark, monkeypatch, n):
    monkeypatch.setattr(vector_codes, "BLOCK_VALUES", 12 * 50)  # several blocks a task
    rng = np.random.default_rng(n)
    vectors = rng.normal(0, 0.01, (n, 12)).astype(np.float32).round(3)  # coarse, so that distances tie
    vectors[n // 2:] = vectors[: n - n // 2]
    rows = [(i, v, i % 3 or None, "x", 0) for i, v in enumerate(vectors.tolist())]
    bad = [None, [], [1.0] * 11, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    table = spark.createDataFrame(rows + [(i - 9, v, 1, "x", 0) for i, v in enumerate(bad)], SCHEMA).repartition(3)
    codes, books = compress_vectors(table, parts=4, entries=16, rounds=3)
    want_codes, want_errors, want_books = plain_codes(vectors, 4, 16, 3)
    found = sorted(codes.collect())
    assert [(r.vec_id, r.label, r.code, r.error) for r in found] == [
        (i, r[2] and str(r[2]), c, e) for i, (r, c, e) in enumerate(zip(rows, want_codes, want_errors))]
    assert (books == want_books).all()


def test_odd_identifiers_and_sizes(spark):
    rows = [(None, [9.0, 9.0], 1, "x", 0), (1, [2.0, 2.0], 1, "x", 0), (1, [1.0, 1.0], 1, "x", 0), (3, [1e30, -1e30], 1, "x", 0)]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=1, entries=2, rounds=0)
    assert books.tolist() == [[[4096, 4096], [4096 * 4096, -4096 * 4096]]]
    assert {r.vec_id: r.code for r in codes.collect()} == {None: "00", 1: "00", 3: "01"}
    with pytest.raises(ValueError, match="cannot be cut"):
        compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=3)


def test_no_vectors(spark):
    for rows in ([], [(1, None, 1, "x", 0)]):
        codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
        assert codes.count() == 0 and books.size == 0
