import random

import numpy as np
import pytest

from tidyshard.llm.quality import BINS, TRAITS, count_reached, estimate_prior, learn_from_tables, learn_quality, measured, score_quality, traits

SCHEMA = "doc_id long, text string, traits int, score int"


def made_up(rng, good):
    words = [rng.choice(["la", "mer", "est", "grande", "Nous", "vert"]) + str(rng.randint(0, 99) or "") for _ in range(rng.choice([30, 200]))]
    if good:
        return ". ".join(" ".join(words[i:i + 9]) for i in range(0, len(words), 9)) + "."
    return "!! ".join(words).upper() if rng.random() < 0.5 else " | ".join(words)


def test_traits_of_known_text():
    found = dict(zip(TRAITS, traits("Ab ab\n12 é!")))
    assert found["upper_case"] == 1 / 12 and found["digits"] == 2 / 12 and found["line_ends"] == 1 / 12 and found["non_ascii"] == 2 / 12
    assert found["repeated_words"] == 1 / 4 and found["distinct_lines"] == 1 and found["other_signs"] == 1 / 12
    assert all(np.isfinite(traits(t)).all() for t in (None, "", "\n"))


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9])
def test_prior_is_near_the_true_share(share):
    rng = np.random.default_rng(0)
    good, n = rng.normal(2, 1, 8000), 8000
    mixed = np.where(rng.random(n) < share, rng.normal(2, 1, n), rng.normal(-2, 1, n))
    assert abs(estimate_prior(good, lambda cuts: (mixed[:, None] >= cuts).sum(axis=0), n) - share) < 0.05


def test_held_out_texts_without_any_bad_label(spark):
    rng = random.Random(4)
    web = spark.createDataFrame([(i, made_up(rng, i % 4 > 0), 0, 0) for i in range(1600)], SCHEMA)
    good = spark.createDataFrame([(i, made_up(rng, True), 0, 0) for i in range(800)], SCHEMA)
    model = learn_from_tables(web, good)
    assert abs(model.prior - 0.75) < 0.08
    test = [(i, made_up(rng, i % 2 > 0), 0, 0) for i in range(300)]
    test += [(300, None, 0, 0), (301, "", 0, 0), (302, "la mer. " * 50_000, 0, 0), (303, "x", 0, 0), (303, "x", 0, 0), (None, "x", 0, 0)]
    got = [(r.doc_id, r.score) for r in score_quality(spark.createDataFrame(test, SCHEMA), model).collect()]
    scores = dict(got)
    assert len(got) == len(test) and all(0 <= s <= 1 for _, s in got) and scores[300] == scores[301]
    assert np.mean([(scores[i] >= 0.3) == (i % 2 > 0) for i in range(300)]) > 0.97


def test_every_unlabelled_text_counts(spark):
    rng = random.Random(6)
    web = spark.createDataFrame([(i, made_up(rng, i % 2 > 0), 0, 0) for i in range(600)], SCHEMA)
    good = spark.createDataFrame([(i, made_up(rng, True), 0, 0) for i in range(300)], SCHEMA)
    rows = measured(web)
    model = learn_quality(rows, measured(good), most=100)  # weights from a sixth of the texts, edges from all
    found = np.array([r.traits for r in rows.collect()])
    for edges, column in zip(model.edges, found.T):
        ranks = [np.searchsorted(np.sort(column), e, side=side) / len(column) for e, side in ((edges, "left"), (edges, "right"))]
        levels = np.arange(1, BINS) / BINS
        assert (ranks[0] <= levels + 0.01).all() and (ranks[1] >= levels - 0.01).all()
    margins = model.margin(model.bins(found))
    cuts = np.unique(np.quantile(margins, [0, 0.3, 0.9]))
    assert count_reached(rows, model, cuts).tolist() == [(margins >= c).sum() for c in cuts]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = learn_from_tables(none, none)
    assert score_quality(none, model).count() == 0
    assert [r.score for r in score_quality(spark.createDataFrame([(1, "a", 0, 0)], SCHEMA), model).collect()] == [0.5]
