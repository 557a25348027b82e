import numpy as np
import pyarrow.fs as pafs

from tidyshard.llm import hash_arrays
from tidyshard.llm.hash_arrays import HashArrays, ReadFiles, write_arrays


def test_stores_that_cannot_be_mapped(tmp_path, monkeypatch):
    # A view of a folder stands for an object store: its files can be read, not mapped.
    monkeypatch.setattr(hash_arrays, "open_folder", lambda folder: (pafs.SubTreeFileSystem(str(tmp_path.parent), pafs.LocalFileSystem()), tmp_path.name))
    held = ReadFiles(3 * 1600)
    monkeypatch.setattr(hash_arrays, "_read_files", held)
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers(0, 1 << 64, 900, np.uint64))
    files = []
    for bucket in range(8):
        some = keys[keys >> np.uint64(61) == bucket]
        files.append((write_arrays(str(tmp_path), [some, some.astype(np.int64) // 7]), len(some)))
    table = HashArrays(files, ["uint64", "int64"])
    for _ in range(2):
        rows, (values,) = table.find(keys)
        assert rows.tolist() == list(range(len(keys))) and (values == keys.astype(np.int64) // 7).all()
        assert sum(b.size for b in held.held.values()) <= max(held.most, max(16 * n for _, n in files))
    assert table.find(np.array([5], np.uint64))[0].tolist() == [-1]
