import random

import xxhash

from tidyshard.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates
from tidyshard.llm.components import components

SCHEMA = "doc_id long, text string, component string, print int"


def plain_fingerprint(text, k=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints, radius):
    """Smallest member of each print's component, by comparing all pairs."""
    least = {p: p for p in prints}
    def top(p):
        while least[p] != p:
            p = least[p]
        return p
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= radius:
                x, y = sorted((top(a), top(b)))
                least[y] = x
    return {p: top(p) for p in prints}


def test_fingerprint_equals_its_definition():
    for text in [None, "", " \n", "One", "One TWO", "a b c", "É É b c d\x0be", "a b " * 50000 + "c"]:
        assert fingerprint(text, 3) == plain_fingerprint(text)


def test_components_equal_brute_force(spark):
    rng = random.Random(5)
    prints = {0, 1, 3, 7, (1 << 64) - 1, 1 << 63}
    for _ in range(60):  # chains of near fingerprints
        p = rng.getrandbits(64)
        for _ in range(rng.randint(1, 9)):
            prints.add(p)
            for _ in range(rng.randint(1, 3)):
                p ^= 1 << rng.randrange(64)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    rows = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    got = {r.node: r.component for r in components(fingerprint_links(rows, 2)).collect()}
    expected = reachable(prints, 2)
    groups = {}
    for p in prints:
        groups.setdefault(expected[p], set()).add(signed(p))
    found = {}
    for p in map(signed, prints):
        found.setdefault(got.get(p, p), set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, found.values()))


def test_full_cell_is_shared_among_tasks(spark):
    rng = random.Random(9)
    words = [w for w in range(1 << 16) if w.bit_count() == 8]  # one cell: all quarters have 8 bits set
    prints = set()
    while len(prints) < 400:
        p = sum(rng.choice(words) << 16 * i for i in range(4))
        low = next(b for b in range(16) if p >> b & 1)
        free = next(b for b in range(16) if not p >> b & 1)
        prints |= {p, p ^ 1 << low ^ 1 << free, p ^ 1 << low} if rng.random() < 0.3 else {p}
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    rows = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    links = fingerprint_links(rows, 2, tile_rows=16)
    got = {r.node: r.component for r in components(links).collect()}
    expected = reachable(prints, 2)
    pairs = {(got.get(signed(p), signed(p)), expected[p]) for p in prints}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) < len(prints)


def test_documents(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(60):
        text = [rng.choice(words) for _ in range(300)]
        rows.append((i * 10, " ".join(text), "c", 1))
        text[7] = "other"
        rows.append((i * 10 + 1, " ".join(text), None, None))
    rows += [(900, None, "", 0), (901, "", "", 0), (902, "!", "", 0), (902, "!", "", 0), (None, "!", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    groups = reachable(set(prints.values()), 2)
    least = {}
    for doc_id, p in prints.items():
        if doc_id is not None:
            least[groups[p]] = min(doc_id, least.get(groups[p], doc_id))
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.fingerprint == f"{prints[r.doc_id]:016x}" and r.component_id == least[groups[prints[r.doc_id]]]
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {*least.values(), None}


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(docs).count() == 0 and drop_near_duplicates(docs).count() == 0
