"""Test word vectors against a reference implementation, and the classifier on held-out rows."""

import random

import numpy as np
import pytest

from staylake.llm import queries
from staylake.llm.network import fit_temperature, sigmoid, train_network
from staylake.llm.quality import fit_quality_model, filter_by_quality
from staylake.llm.word_vectors import (
    RandomIndexingConfig,
    WordVectors,
    learn_word_vectors,
)
from staylake.llm.words import Tokens, words_and_symbols
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.made_up import table, collect_sorted_tuples


def slots_of(text, config=RandomIndexingConfig()):
    return config.slots_of(Tokens([text], words_and_symbols))


def create_labels_df(spark, rows):
    return with_conflicting_columns(table(spark, "doc_id long, quality int", rows))


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [
        "feed cats daily",
        "feed dogs daily",
        "bake bread slowly",
        "tune harps often",
        None,
    ]
    docs = documents(spark, list(enumerate(texts * 20)))
    vectors = learn_word_vectors(docs)
    cats, dogs, bread = vectors.table[slots_of("cats dogs bread")]

    assert cats @ dogs > 0.35 > 0.2 > cats @ bread
    assert (learn_word_vectors(docs.coalesce(1)).table == vectors.table).all()


def test_pooling_does_not_truncate_long_text():
    config = RandomIndexingConfig(slots=500, dimensions=8)
    vectors = WordVectors(
        config, np.random.default_rng(1).normal(size=(500, 8)).astype("f4")
    )
    text = prose(random.Random(1), 10_000)
    token_vectors = vectors.table[slots_of(text, config)].astype(float)
    lag_products = [
        (token_vectors[lag:] * token_vectors[:-lag]).sum() for lag in (1, 2)
    ]
    sums = np.array(
        [*token_vectors.sum(0), np.linalg.norm(token_vectors.sum(0)), *lag_products]
    )

    pooled = vectors.pool(["", text, "one"])
    np.testing.assert_allclose(pooled[1], sums / (len(token_vectors) + 4), atol=1e-5)
    assert not pooled[0].any() and not pooled[2, 9:].any()


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(2).normal(size=(1200, 2))
    labels = (points.prod(1) > 0).astype(int)
    network = train_network(points[:800], labels[:800])

    assert np.mean((network.probabilities(points[800:]) > 0.5) == labels[800:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < sigmoid(logits)

    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_drops_low_quality_text_and_scores_edge_case_rows(spark):
    rng = random.Random(4)
    rows = [
        (n, (prose if n % 4 else junk)(rng, rng.randint(30, 200))) for n in range(900)
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, rows[1][1]),
        rows[1],
        (2000, prose(rng, 200_000)),
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(600)] + [
        (1, 0),
        (None, 1),
        (2, None),
        (5000, 0),
    ]
    docs = documents(spark, rows + edge_cases)
    model = fit_quality_model(docs, create_labels_df(spark, labels), max_rows=500)

    retained_ids = {
        doc_id
        for (doc_id,) in collect_sorted_tuples(filter_by_quality(docs, model), "doc_id")
    }
    assert sum((n in retained_ids) == (n % 4 > 0) for n in range(600, 900)) >= 294
    assert 2000 in retained_ids
    scores = set(collect_sorted_tuples(docs, "text", model.score(docs.text)))
    assert len(scores) == len(dict(scores)) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, score):
    docs = documents(spark, [(1, "some words"), (2, None)])
    model = fit_quality_model(docs, create_labels_df(spark, marks))

    assert [
        row[0] for row in collect_sorted_tuples(docs, model.score(docs.text))
    ] == pytest.approx([score] * 2)


def test_held_out_accuracy_on_sample_data(spark, sample_dir, sample_rows):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    held_out = [row for row in sample_rows("labels") if scores[row["doc_id"]].held_out]

    assert len(scores) == len(sample_rows("documents"))
    assert all(row.predicted == (row.score >= 0.3) for row in scores.values())
    assert (
        np.mean([scores[row["doc_id"]].predicted == row["quality"] for row in held_out])
        > 0.95
    )
