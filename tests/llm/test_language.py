import random

import numpy as np
import pytest

from tidyshard.llm.gru import WINDOW, ByteTagger
from tidyshard.llm.language import LanguageModel, drop_unidentified, identify_languages, learn_languages

SCHEMA = "doc_id long, text string, lang string, score int"
SYLLABLES = {"aa": ["ba", "ko", "ti", "lu"], "bb": ["sch", "ein", "ung", "or"], "cc": ["é", "ão", "que", "ñi"]}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(3)) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, 40), lang, 0) for i in range(240) for lang in [list(SYLLABLES)[i % 3]]]
    rows += [(900, None, "aa", 0), (901, "12", "dd", 0), (902, "abc", None, 0)]
    return learn_languages(spark.createDataFrame(rows, SCHEMA))


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    tagger = ByteTagger(3, hidden=4)
    windows = rng.integers(0, 5, (6, 9)).astype(np.uint8)
    classes, weights = rng.integers(0, 3, 6), rng.random(6) + 0.5
    _, found = tagger.gradients(windows, classes, weights)
    for held, slopes in found:
        for name, slope in slopes.items():
            for at in [tuple(rng.integers(0, n) for n in slope.shape) for _ in range(8)] + [(1,) * slope.ndim]:
                value, losses = held[name][at], []
                for step in (0.01, -0.01):
                    held[name][at] = value + step
                    losses.append(tagger.gradients(windows, classes, weights)[0])
                held[name][at] = value
                assert abs((losses[0] - losses[1]) / 0.02 - slope[at]) < 2e-3


def test_held_out_texts(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang, rng.choice([3, 20, 400])), lang, 0) for i in range(150) for lang in [list(SYLLABLES)[i % 3]]]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang, _ in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in got.values())


def test_odd_texts(spark, model):
    rows = [(1, None, "aa", 1), (2, "", None, 1), (3, "12 .\n", "aa", 1), (4, "bakoti" * 50_000, "aa", 1), (4, "bakoti" * 50_000, "aa", 1), (None, "baba koko titi", "aa", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(((r.doc_id or 0, r.lang_pred) for r in identify_languages(docs, model).collect()))
    assert got == [(0, "aa"), (1, "und"), (2, "und"), (3, "und"), (4, "aa"), (4, "aa")]
    left = drop_unidentified(docs, model)
    assert left.columns == docs.columns and sorted((r.doc_id or 0 for r in left.collect())) == [0, 4, 4]


def test_whole_texts_are_learned_from(spark):
    rng = random.Random(3)
    # Both languages begin alike, and only the ends of the texts tell them apart.
    rows = [(i, "x" * 2000 + " " + sentence(rng, lang, 300), lang, 0) for i in range(40) for lang in [("aa", "bb")[i % 2]]]
    rows += [(7, "repeated", "bb", 0)] * 500
    found = learn_languages(spark.createDataFrame(rows, SCHEMA))
    test = spark.createDataFrame([(i, sentence(rng, ("aa", "bb")[i % 2], 20), None, 0) for i in range(60)], SCHEMA)
    assert np.mean([r.lang_pred == ("aa", "bb")[r.doc_id % 2] for r in identify_languages(test, found).collect()]) > 0.95


def test_nothing_to_learn_from_or_to_read(spark, model):
    docs = spark.createDataFrame([(1, "abc", None, 0)], SCHEMA)
    none = learn_languages(docs)
    assert none == LanguageModel([], None)
    assert [r.lang_pred for r in identify_languages(docs, none).collect()] == ["und"]
    assert drop_unidentified(docs, none).count() == 1
    assert identify_languages(docs.limit(0), model).count() == 0 and drop_unidentified(docs.limit(0), model).count() == 0


def test_every_byte_is_labelled():
    assert ByteTagger(2).tag(np.ones((3, WINDOW), np.uint8)).shape == (WINDOW, 2, 3)
