"""Test each pipeline stage against its own input. The corpus is synthetic."""

import random
import zlib

import pytest

import corpus_pipeline
from staylake.llm import queries
from staylake.scratch import materialize
from tests.llm.made_up import EDGE_CASE_TEXTS, junk, prose, with_conflicting_columns
from tests.made_up import table, collect_sorted_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = range(400)
JUNK = range(400, 520)
COPIES = range(600, 700)
LEAKS = range(700, 710)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    item = prose(rng, 30)
    texts = {doc_id: prose(rng, rng.randint(60, 200)) for doc_id in CLEAN}
    texts |= {doc_id: junk(rng, 80) for doc_id in JUNK}
    texts |= {doc_id: texts[doc_id % 3].replace(" ", "\n") for doc_id in COPIES}
    texts |= {doc_id: f"{prose(rng, 100)} {item}" for doc_id in LEAKS}
    texts |= dict(enumerate([*EDGE_CASE_TEXTS, prose(rng, 50_000)], 800))
    pairs = [*texts.items(), (5, texts[5]), (None, prose(rng, 99))]
    rows = [
        (*pair, rng.choice(["en", None]), rng.choice([*"aa", None]), None)
        for pair in pairs
    ]

    tables = {
        "documents": table(spark, SCHEMA, rows),
        "labels": table(
            spark, "doc_id long, quality int", [(n, int(n < 400)) for n in range(500)]
        ),
        "benchmark": table(spark, "item_id long, text string", [(1, item), (2, None)]),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def results(spark, folder):
    outputs = [queries.read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], folder)))
    return outputs[1:]


def planned_ids(docs):
    return [
        doc_id
        for (doc_id,) in collect_sorted_tuples(docs.filter("doc_id < 800"), "doc_id")
    ]


def test_each_filter_drops_only_targeted_rows(results):
    high_quality_ids, deduplicated_ids, decontaminated_ids = map(
        planned_ids, results[:3]
    )

    assert high_quality_ids == sorted([*CLEAN, 5, *COPIES, *LEAKS])
    assert deduplicated_ids == [*CLEAN, *LEAKS]
    assert decontaminated_ids == list(CLEAN)


def test_mixture_is_sampled_from_clean_rows_and_fully_stored(results):
    clean_df, mixed_df, stored_df = results[2:]

    assert all(docs.columns == list(corpus_pipeline.COLUMNS) for docs in results[:-1])
    assert set(collect_sorted_tuples(mixed_df)) < set(collect_sorted_tuples(clean_df))
    assert 0.3 < mixed_df.count() / clean_df.count() < 0.7
    assert collect_sorted_tuples(stored_df, "doc_id") == collect_sorted_tuples(
        mixed_df.dropna(subset=["doc_id"]), "doc_id"
    )


def test_empty_corpus_gives_empty_result(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    def run_with_filters(**conditions):
        stages = [
            (name, lambda _, docs, __, condition=condition: docs.filter(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, folder, str(tmp_path))

    failing_condition = "isnull(assert_true(doc_id < 0, 'stopped'))"
    with pytest.raises(Exception, match="stopped"):
        run_with_filters(first="doc_id < 3", second=failing_condition)
    assert planned_ids(
        run_with_filters(first=failing_condition, second="doc_id > 0")
    ) == [1, 2]


def test_training_labels_exclude_held_out_rows(spark, folder):
    labels = queries.read_table(spark, folder, "labels")
    expected = [
        (n,)
        for (n,) in collect_sorted_tuples(labels, "doc_id")
        if zlib.crc32(str(n).encode()) % 5
    ]

    assert (
        collect_sorted_tuples(queries.training_labels(spark, folder), "doc_id")
        == expected
    )
