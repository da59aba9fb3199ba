"""Test every job and the pipeline on edge-case and empty tables. All rows are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staylake.llm.__main__ import JOBS
from staylake.session import run_concurrently
from tests.llm.made_up import EDGE_CASE_TEXTS, junk, prose, with_conflicting_columns
from tests.made_up import NAN, table

BENCHMARK_ITEM = prose(random.Random(1), 12)
# Deliberately invalid UTF-8, and the same synthetic text as read, with a replacement character.
BROKEN = b"MIT license \xff of a"
REPAIRED = "MIT license \ufffd of a".encode()
BROKEN_ID, REPAIRED_ID, LONG_ID = 100, 101, 102
# Column names used by the other input tables and by the job outputs.
CLASHING_COLUMNS = (
    "doc_id embedding held_out html item_id n_chars n_tokens page_id predicted probability quality "
    "query_id record_type selected text topic toxic vec_id verdict"
).split()


def edge_case_tables():
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate(rng, 60) for generate in [prose, prose, junk] * 10),
    ]
    texts = [*enumerate(text and text.encode() for text in texts)]
    long_text = f"{prose(rng, 300_000)} {BENCHMARK_ITEM}".encode()
    texts += [(BROKEN_ID, BROKEN), (REPAIRED_ID, REPAIRED), (LONG_ID, long_text)]
    texts += [(None, None), (None, b"no id"), texts[9], (-(2**63), texts[9][1])]
    label_rows = [(n, int(n % 3 < 2), 0) for n in range(6, 36)]
    label_rows += [label_rows[0], (None, 1, 1), (0, None, None), (BROKEN_ID, 1, 1)]
    vectors = [[1.0, 0.0], [1.0, 0.0], [1.0, 0.0], None, [], [NAN, 1.0], [None, 1.0]]
    return {
        "documents": (
            "doc_id long, text binary, lang string, source string, n_chars long",
            [
                (*row, rng.choice(["en", None]), rng.choice(["", None]), None)
                for row in texts
            ],
        ),
        "labels": ("doc_id long, quality int, toxic int", label_rows),
        "benchmark": (
            "item_id long, text binary",
            [(None, BENCHMARK_ITEM.encode()), (1, None), (2, b""), (3, BROKEN)],
        ),
        "pages": (
            "page_id long, url binary, html binary",
            [(page_id, BROKEN if page_id else None, text) for page_id, text in texts],
        ),
        "embeddings": (
            "vec_id long, embedding array<float>",
            [*enumerate(vectors), (1, vectors[1]), (None, vectors[0])],
        ),
    }


def run_jobs(spark, input_dir, tables):
    for name, (schema, rows) in tables.items():
        df = table(spark, schema, rows)
        casts = {
            col: F.col(col).cast("string")
            for col, dtype in df.dtypes
            if dtype == "binary"
        }
        extra_cols = {
            col: F.lit("extra") for col in CLASHING_COLUMNS if col not in df.columns
        }
        df = with_conflicting_columns(df.withColumns(casts | extra_cols))
        df.write.parquet(f"{input_dir}/{name}.parquet")
    jobs = [corpus_pipeline.run, *JOBS]
    results = run_concurrently(
        spark, lambda job: job(spark, str(input_dir)).collect(), jobs, 4
    )
    return {job.__name__: rows for job, rows in zip(jobs, results)}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_jobs(spark, tmp_path_factory.mktemp("odd-corpus"), edge_case_tables())


def test_no_rows_are_dropped_or_duplicated(results):
    num_docs = len(edge_case_tables()["documents"][1])
    overrides = {
        "stored_tokens": num_docs - 2,
        "benchmark_leaks": 3,
        "embedding_neighbours": 2,
    }

    for name in (job.__name__ for job in JOBS):
        assert len(results[name]) == overrides.get(name, num_docs), name
        assert not any("extra" in tuple(row) for row in results[name]), name
    assert 0 < len(results["run"]) == len({row.doc_id for row in results["run"]})


@pytest.mark.parametrize(
    ("job", "column"),
    [
        ("quality_scores", "score"),
        ("toxicity_scores", "score"),
        ("license_findings", "n_words"),
        ("simhash_groups", "component_id"),
        ("benchmark_leaks", "item_id"),
        ("stored_tokens", "ids_crc32"),
    ],
)
def test_invalid_utf8_is_treated_as_replacement_character(results, job, column):
    values = {row.doc_id: row[column] for row in results[job]}
    assert values[BROKEN_ID] == values[REPAIRED_ID] is not None


def test_long_text_is_not_truncated_and_ties_break_by_lowest_id(results):
    assert (LONG_ID, None, 1.0) in [row[:3] for row in results["benchmark_leaks"]]
    assert sorted(results["embedding_neighbours"]) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]


def test_empty_tables_give_empty_results(spark, tmp_path):
    empty_tables = {
        name: (schema, []) for name, (schema, _) in edge_case_tables().items()
    }
    assert not any(run_jobs(spark, tmp_path, empty_tables).values())
