import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidyshard.llm import token_files
from tidyshard.llm.token_files import find_token, read_token_files, write_token_files
from tidyshard.llm.wavelet_matrix import BLOCK_BITS, TokenFile, file_bytes
from tidyshard.session import new_work_path

SCHEMA = "doc_id long, text string, start int, path int, ids int"


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def opened(folder, ids, **columns):
    path = folder / "some.tokens"
    path.write_bytes(file_bytes(np.array(ids, np.uint32), columns))
    return TokenFile(str(path))


@pytest.mark.parametrize("kinds, n", [(1, 5), (2, 64), (700, 3 * BLOCK_BITS + 11), (70_000, 2 * BLOCK_BITS)])
def test_lookups_equal_those_in_the_plain_sequence(tmp_path, kinds, n):
    rng = np.random.default_rng(kinds)
    ids = np.minimum(rng.geometric(9 / kinds if kinds > 9 else 0.6, n), kinds) * 3
    with opened(tmp_path, ids, ends=np.array([n])) as file:
        assert (file.all_ids() == ids).all() and file.columns["ends"].tolist() == [n]
        places = rng.integers(0, n, 500)
        assert (file.ids(places) == ids[places]).all()
        for token in [*rng.choice(ids, 8).tolist(), 1, 10**6]:
            a, b = sorted(rng.integers(0, n + 1, 2).tolist())
            assert file.count(token) == (ids == token).sum() and file.count(token, a, b) == (ids[a:b] == token).sum()
            assert (file.places(token, a, b) == np.flatnonzero(ids[a:b] == token) + a).all()


def test_other_files_are_refused(tmp_path):
    (tmp_path / "x.tokens").write_bytes(b"something else, long enough")
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile(str(tmp_path / "x.tokens"))


def test_documents_come_back_in_order(spark, tokenizer_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 300)  # several files a task
    rows = [(i, f"Text number {i}, " + "again and again. " * (i % 7), 0, 0, 0) for i in range(400, 0, -1)]
    rows += [(401, None, 1, 1, 1), (402, "", 1, 1, 1), (-5, "word " * 30_000, 1, 1, 1), (None, "no id", 1, 1, 1), (7, "same id", 1, 1, 1), (7, "same id", 1, 1, 1)]
    files = write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), tokenizer_path, new_work_path(spark, "tokens"))
    assert files.count() > 10
    plain, at = Tokenizer.from_file(tokenizer_path), 0
    found = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    texts = {}
    for row in rows:
        texts.setdefault(row[0], []).append([*plain.encode(row[1] or "", add_special_tokens=False).ids, 2])
    where = []
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        texts[row.doc_id].remove(ids)
        assert row.start == at and row.n_tokens == len(ids)
        at += len(ids)
        where += [(row.doc_id, i) for i, token in enumerate(ids) if token == plain.token_to_id("again</w>")]
    assert not any(texts.values())
    key = lambda pair: (pair[0] or 0, pair[1])
    assert sorted(map(tuple, find_token(files, plain.token_to_id("again</w>")).collect()), key=key) == sorted(where, key=key)


def test_no_documents(spark, tokenizer_path):
    files = write_token_files(spark.createDataFrame([], SCHEMA), tokenizer_path, new_work_path(spark, "tokens"))
    assert files.count() == 0 and read_token_files(files).count() == 0
