import random

import numpy as np

from tidyshard.llm.toxicity import FTRL, features, learn_toxicity, logistic, score_toxicity

SCHEMA = "doc_id long, text string, toxic int, score int"


def made_up(rng, toxic):
    """Invented words; a few stand for insults, and one phrase is only bad in that order."""
    words = [f"word{rng.randint(0, 300)}" for _ in range(rng.choice([20, 100]))]
    for _ in range(2 * toxic):
        words.insert(rng.randint(0, len(words)), rng.choice(["Grumf!", "zork", "bad lamp"]))
    return " ".join(words)


def test_features_are_words_pairs_and_gaps():
    assert len(features("One two, THREE")) == 3 + 2 + 1
    assert np.array_equal(features("one TWO three"), features("One, two: three!"))
    assert len(features(None)) == len(features("..")) == 0
    assert len(features("a a a a")) == 3


def test_weights_without_l1_follow_the_gradient():
    model, cells = FTRL(rate=0.5, l1=0.0, l2=0.0), np.array([3, 5])
    for label in (1, 0, 1, 1):
        before = model.weights(np.append(cells, model.free))
        squares = model.squares[np.append(cells, model.free)]
        model.learn(cells, label)
        slope = logistic(before.sum()) - label
        # FTRL-proximal without regularisation is gradient descent with rate / (1 + sqrt(sum of squares)),
        # whose change of rate also moves the weight towards the start.
        scale = (1 + np.sqrt(squares + slope ** 2)) / 0.5
        expected = (before * (1 + np.sqrt(squares)) / 0.5 - slope + (np.sqrt(squares + slope ** 2) - np.sqrt(squares)) / 0.5 * before) / scale
        assert np.allclose(model.weights(np.append(cells, model.free)), expected)


def test_held_out_texts_and_odd_ones(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, i % 5 == 0), int(i % 5 == 0), 0) for i in range(1500)]
    docs = spark.createDataFrame(rows + [(2000, None, 0, 0), (2001, "zork", None, 0)], SCHEMA)
    model = learn_toxicity(docs, docs)
    assert len(model.cells) < 300
    test = [(i, made_up(rng, i % 5 == 0), None, 0) for i in range(300)]
    test += [(300, None, 0, 0), (301, "", 0, 0), (302, "word1 " * 100_000 + "zork grumf", 0, 0), (303, "x", 0, 0), (303, "x", 0, 0), (None, "x", 0, 0)]
    got = [(r.doc_id, r.score) for r in score_toxicity(spark.createDataFrame(test, SCHEMA), model).collect()]
    assert len(got) == len(test) and all(0 <= s <= 1 for _, s in got)
    scores = dict(got)
    assert np.mean([(scores[i] >= 0.7) == (i % 5 == 0) for i in range(300)]) > 0.97
    assert scores[300] == scores[301] < 0.5 and scores[302] > 0.7


def test_nothing_labelled(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = learn_toxicity(none, none)
    assert score_toxicity(none, model).count() == 0
    assert [r.score for r in score_toxicity(spark.createDataFrame([(1, "a", None, 0)], SCHEMA), model).collect()] == [0.5]
