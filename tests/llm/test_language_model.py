import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidyshard.llm import language_model
from tidyshard.llm.language_model import discounts, learn_trigrams, score_texts

SCHEMA = "doc_id long, text string, score string, tokens int"


def tokens(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "").encode().split() + [b"\n"]


class Plain:
    """The same model with dictionaries."""

    def __init__(self, texts):
        self.words, pairs, self.triples, self.before = Counter(), Counter(), Counter(), Counter()
        for text in texts:
            words = tokens(text)
            self.words.update(words)
            pairs.update(zip([b"\n"] + words, words))
            self.triples.update(zip([b"\n"] + words, words, words[1:]))
        # Pairs count by the distinct words before them, but those at the start of a text as often as seen.
        self.pairs = Counter((b, c) for _, b, c in self.triples) + Counter({p: n for p, n in pairs.items() if p[0] == b"\n"})
        assert self.pairs.keys() == pairs.keys()
        self.before.update(b for _, b in self.pairs)
        self.next = defaultdict(list)
        for gram, c in [*self.pairs.items(), *self.triples.items()]:
            self.next[gram[:-1]].append(c)
        seen = lambda counts: np.array([sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)])
        self.d1, self.d2, self.d3 = (discounts(seen(x)) for x in (self.before, self.pairs, self.triples))
        self.left1 = sum(self.d1[min(c, 3)] for c in self.before.values()) / len(self.pairs)

    def after(self, context, c, d, shorter):
        follow = self.next.get(context)
        return (c - d[min(c, 3)] + sum(d[min(x, 3)] for x in follow) * shorter) / sum(follow) if follow else shorter

    def chance(self, a, b, c):
        """Of c after a and b; a is None at the start of a text."""
        n = self.before[c]
        alone = (n - self.d1[min(n, 3)]) / len(self.pairs) + self.left1 / (len(self.words) + 1)
        pair = self.after((b,), self.pairs[b, c], self.d2, alone)
        return self.after((a, b), self.triples[a, b, c], self.d3, pair)

    def score(self, text):
        words = tokens(text)
        return sum(math.log10(self.chance(*x)) for x in zip([None, b"\n"] + words, [b"\n"] + words, words))


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_scores_equal_a_plain_model(spark, monkeypatch, block):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", block)
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "The", "the"]
    text = lambda n: " ".join(vocabulary[min(len(vocabulary) - 1, int(rng.expovariate(0.03)))] for _ in range(n))
    train = [text(rng.choice([1, 20, 200])) for _ in range(150)] + [None, "", "the\n\nthe"] * 2
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(train)], SCHEMA).repartition(3)
    model, plain = learn_trigrams(docs), Plain(train)
    assert (model.tokens, model.distinct_words, model.distinct_pairs) == (sum(plain.words.values()), len(plain.words), len(plain.pairs))
    for a, b in ((b"w1", b"w2"), (b"\n", b"the"), (None, b"\n"), (b"w1", b"never")):  # probabilities of all words and the unknown one add up to 1
        assert abs(sum(plain.chance(a, b, c) for c in [*plain.words, b"unknown"]) - 1) < 1e-9
    test = [text(50) for _ in range(40)] + ["unknown the unknown unknown", None, "", "x " * 70_000] + train[:5]
    rows = [(i, t, None, None) for i, t in enumerate(test)] + [(None, "the", "", 0), (0, test[0], "", 0)]
    got = score_texts(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert len(got) == len(rows)
    for r in got:
        words = tokens("the" if r.doc_id is None else test[r.doc_id])
        base = sum(math.log10((plain.words[w] + 0.1) / (model.tokens + 0.1 * (len(plain.words) + 1))) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in plain.words for w in words))
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert math.isclose(r.score, plain.score("the" if r.doc_id is None else test[r.doc_id]), rel_tol=1e-5)


def test_nothing_to_learn_from_or_to_score(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = learn_trigrams(none)
    assert score_texts(none, model).count() == 0
    row = score_texts(spark.createDataFrame([(1, "a b", "", 0)], SCHEMA), model).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0.0)


def test_two_words_before_count(spark):
    texts = ["a b c", "d b e"] * 20
    model = learn_trigrams(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA))
    likely, unlikely = (score_texts(spark.createDataFrame([(1, t, "", 0)], SCHEMA), model).first().score for t in ("a b c", "a b e"))
    assert likely > unlikely + 0.5  # the pairs of both are equally frequent


@pytest.mark.parametrize("bits", [16, 23, 32])
def test_pair_keys_give_both_words_back(bits):
    first, second = np.random.default_rng(1).integers(0, 1 << bits, (2, 1000))
    assert np.array_equal(language_model._both(language_model._pairs(first, second, bits), bits), [first, second])
