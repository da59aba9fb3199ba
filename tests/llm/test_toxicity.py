"""Test the CRF against enumeration and the toxicity model on held-out rows. Insults are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from staylake.llm import queries
from staylake.llm.chain_crf import forward_backward
from staylake.llm.toxicity import fit_toxicity_model
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.made_up import table

INSULTS = ["grumplewart", "snarfhog", "blightwit"]


def predict_toxicity(model, spark, texts):
    docs_df = documents(spark, enumerate(texts))
    return [
        row[1]
        for row in sorted(docs_df.select("doc_id", model.judge(docs_df.text)).collect())
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)

    def generate_toxic_text():
        return " ".join(f"{prose(rng, 30)} {rng.choice(INSULTS)}" for _ in range(2))

    rows = [
        (n, prose(rng, 60) if n % 5 else generate_toxic_text(), int(n % 5 == 0))
        for n in range(500)
    ]
    duplicated_text = f"{prose(rng, 200)} teapot {generate_toxic_text()}"
    rows += [
        (1000 + n, apply_random_edits(rng, duplicated_text, 1), 1) for n in range(150)
    ]
    docs_df = documents(
        spark, [row[:2] for row in rows] + [(None, "text"), (2000, None), rows[1][:2]]
    )
    label_rows = [row[::2] for row in rows] + [(None, 1), (2000, 0), (3, None), (5, 0)]
    labels_df = with_conflicting_columns(
        table(spark, "doc_id long, toxic int", label_rows)
    )
    return fit_toxicity_model(docs_df, labels_df)


@pytest.mark.parametrize("length", [1, 2, 3, 6, 11])
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(0, 3, length)
    couplings = rng.normal(0, 3, length) * (np.arange(length) % 4 > 0)
    tags = np.array(list(product((0, 1), repeat=length)))
    pairs = tags * np.roll(tags, 1, axis=1) * (np.arange(length) > 0)
    weights = np.exp(tags @ scores + pairs @ couplings)

    unary_marginals, pairwise_marginals = forward_backward(scores, couplings)
    np.testing.assert_allclose(unary_marginals, weights @ tags / weights.sum())
    np.testing.assert_allclose(pairwise_marginals, weights @ pairs / weights.sum())


def test_long_chain_with_extreme_scores_is_numerically_stable():
    scores = np.repeat([500.0, -500.0], 100_000)
    unary_marginals, _ = forward_backward(
        scores, np.where(np.arange(200_000) > 0, 9.0, 0)
    )
    assert (unary_marginals.round() == (scores > 0)).all()


def test_detects_insults_with_correct_offsets_in_long_text(spark, model):
    rng = random.Random(2)
    clean_text = "😀 İ " + prose(rng, 100_000)
    toxic_text = f"{clean_text} Snarfhog! {prose(rng, 9)} grumplewart"
    clean_pred, toxic_pred, repeated_pred = predict_toxicity(
        model, spark, [clean_text, toxic_text, toxic_text]
    )

    assert clean_pred.score < 0.5 < toxic_pred.score == repeated_pred.score
    assert [toxic_text[span.start : span.end] for span in toxic_pred.spans] == [
        "Snarfhog",
        "grumplewart",
    ]


def test_benign_words_from_near_duplicate_training_texts_are_not_flagged(spark, model):
    for pred in predict_toxicity(
        model, spark, ["a teapot and a teapot", *EDGE_CASE_TEXTS]
    ):
        assert pred.spans == [] and 0 <= pred.score < 0.5


def test_sparse_ambiguous_words_do_not_make_long_text_toxic(spark):
    rng = random.Random(4)

    def generate_text(num_insults, gap_words):
        return " ".join(
            f"{prose(rng, gap_words)} {rng.choice(INSULTS)}" for _ in range(num_insults)
        )

    examples = [(generate_text(5, 20), 1) for _ in range(60)] + [
        (generate_text(1, 100), 0) for _ in range(20)
    ]
    examples += [(prose(rng, 100), 0) for _ in range(300)]
    doc_rows, label_rows = map(enumerate, zip(*examples))
    labels_df = table(spark, "doc_id long, toxic int", label_rows)
    model = fit_toxicity_model(documents(spark, doc_rows), labels_df)

    sparse_pred, dense_pred = predict_toxicity(
        model,
        spark,
        [generate_text(40, 500), f"{generate_text(1, 20_000)} {generate_text(8, 10)}"],
    )
    assert len(sparse_pred.spans) > len(dense_pred.spans)
    assert sparse_pred.score < 0.5 < dense_pred.score


def test_learns_multiword_toxic_phrases_from_span_labels(spark):
    rng = random.Random(3)
    doc_rows = []
    label_rows = []
    for doc_id in range(300):
        prefix, toxic = prose(rng, 20), doc_id % 2
        phrase = "soggy turnip" if toxic else f"soggy {prose(rng, 3)} turnip"
        doc_rows.append((doc_id, f"{prefix} {phrase} {prose(rng, 5)}"))
        label_rows.append(
            (
                doc_id,
                toxic,
                [{"start": len(prefix) + 1, "end": len(prefix) + 13}] * toxic,
            )
        )
    schema = "doc_id long, toxic int, marked array<struct<start: long, end: long>>"
    model = fit_toxicity_model(
        documents(spark, doc_rows), table(spark, schema, label_rows), spans="marked"
    )

    adjacent_pred, separated_pred = predict_toxicity(
        model, spark, ["a soggy turnip is", "the soggy is a turnip in"]
    )
    assert model.tagger.coupling > 0
    assert [span[:2] for span in adjacent_pred.spans] == [
        (2, 14)
    ] and separated_pred.spans == []


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, marks):
    docs_df = documents(spark, [(1, "snarfhog"), (2, None)])
    model = fit_toxicity_model(docs_df, table(spark, "doc_id long, toxic int", marks))

    assert all(
        pred.score < 0.5 for pred in predict_toxicity(model, spark, ["snarfhog", None])
    )
    assert predict_toxicity(model, spark, []) == []


def test_recall_and_false_positive_rate_on_held_out_rows(spark, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    scores_df = queries.toxicity_scores(spark, larger_sample_dir).where("held_out")
    results = scores_df.join(
        queries.read_table(spark, larger_sample_dir, "labels"), "doc_id"
    ).toPandas()

    assert results[results.toxic == 1].predicted.mean() > 0.9
    assert results[results.toxic == 0].predicted.mean() < 0.01
