"""Test raking against a reference implementation, and sampling against its target proportions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake.llm import queries
from staylake.llm.mixing import (
    Margin,
    MixtureConfig,
    assign_sample_counts,
    sample_mixture,
    vocabulary_topic,
    word_count,
)
from tests.llm.made_up import with_conflicting_columns
from tests.made_up import table, collect_sorted_tuples

SCHEMA = "doc_id long, source string, lang string, topic int, size long"
SOURCES = {"hot": 1, "b": 1, None: 2}
LANGUAGES = {"en": 0.6, "de": 0.4}


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(12_000):
        source = rng.choice(["hot", "hot", "b", None])
        lang = "en" if rng.random() < (0.8 if source == "hot" else 0.6) else "de"
        rows.append((doc_id, source, lang, rng.randrange(2), rng.randint(1, 100)))
    return table(spark, SCHEMA, rows)


def weighted_proportions(pdf, group_col, weight_col):
    totals = (
        (pdf["size"] * pdf[weight_col]).groupby(pdf[group_col].fillna("none")).sum()
    )
    return (totals / totals.sum()).to_dict()


def test_sampling_rates_match_per_document_raking(corpus, as_on_a_cluster):
    margins = [
        Margin("source", SOURCES),
        Margin("lang", LANGUAGES),
        Margin("topic", exponent=0),
    ]
    config = MixtureConfig(margins, token_share=0.3)
    pdf = assign_sample_counts(
        with_conflicting_columns(corpus), F.col("size"), config
    ).toPandas()

    targets = {
        "source": {"hot": 0.25, "b": 0.25, "none": 0.5},
        "lang": LANGUAGES,
        "topic": {0: 0.5, 1: 0.5},
    }
    pdf["raked"] = 0.3
    for column, target in list(targets.items()) * 30:
        values = pdf[column].fillna("none")
        pdf["raked"] *= values.map(target) / values.map(
            weighted_proportions(pdf, column, "raked")
        )

    np.testing.assert_allclose(pdf.rate, pdf.raked, rtol=2e-3)
    assert len(pdf) == 12_000 and set(pdf.factor) == {"extra"}
    for column, target in targets.items():
        assert weighted_proportions(pdf, column, "copies") == pytest.approx(
            target, abs=0.03
        )


def test_upsampling_small_source_respects_max_copies(corpus):
    def draw_sample(max_copies):
        config = MixtureConfig([Margin("source", {"hot": 1, "b": 3})], 0.5, max_copies)
        return sample_mixture(corpus, F.col("size"), config).toPandas()

    capped, upsampled = draw_sample(1), draw_sample(2)
    assert capped.doc_id.is_unique and set(capped[capped.source == "b"].rate) == {1.0}
    assert upsampled.doc_id.value_counts().max() == 2
    assert weighted_proportions(
        upsampled.assign(one=1), "source", "one"
    ) == pytest.approx({"hot": 0.25, "b": 0.75}, abs=0.02)


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = [(1, "a", None, 0, 5)] * 2 + [
        (None, "a", None, 0, None),
        (2, "z", "en", 0, -3),
    ]
    docs = table(spark, SCHEMA, rows)
    config = MixtureConfig([Margin("source"), Margin("lang")], 1.0)

    counts_df = assign_sample_counts(docs, F.col("size"), config)
    assert collect_sorted_tuples(counts_df, "doc_id", "copies") == [
        (None, 1),
        (1, 1),
        (1, 1),
        (2, 0),
    ]
    assert assign_sample_counts(docs.limit(0), F.col("size"), config).isEmpty()


def test_word_count_and_topic_use_full_text(spark):
    texts = [(None,), ("",), ("a b\nc",), ("Harbours",), ("x " * 100_000 + "HARBOURS",)]
    text = F.col("text")
    actual = collect_sorted_tuples(
        table(spark, "text string", texts), word_count(text), vocabulary_topic(text)
    )

    topic = actual[2][1]
    assert topic is not None
    assert actual == [(0, None), (0, None), (1, topic), (3, None), (100_001, topic)]


def test_mixes_sample_data_without_python_udfs(spark, sample_dir, sample_rows, capsys):
    mixed_df = queries.mix_sources(spark, sample_dir)
    mixed_df.explain()
    pdf = mixed_df.toPandas().rename(columns={"n_tokens": "size"})

    assert "Python" not in capsys.readouterr().out
    assert len(pdf) == len(sample_rows("documents"))
    weights = pdf.groupby("lang")["size"].sum() ** 0.7
    expected = dict(weights / weights.sum())
    assert weighted_proportions(pdf, "lang", "probability") == pytest.approx(
        expected, abs=2e-3
    )
