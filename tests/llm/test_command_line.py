"""Tests for the corpus job CLI. Pages, texts and insults are synthetic."""

import random

import pytest

from staylake.llm.__main__ import main
from staylake.llm.warc import read_archives
from tests.llm.made_up import documents, junk, prose
from tests.made_up import table, collect_sorted_tuples


def test_job_writes_output_table_and_archives(spark, tmp_path):
    pages = table(
        spark, "page_id long, url string, html string", [(1, "http://a/", "<p>Hello")]
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    output = f"{tmp_path}/records"
    folder = f"{tmp_path}/archives"

    main(
        [
            "archived-pages",
            f"--inputs={tmp_path}",
            "--output",
            output,
            "--folder",
            folder,
        ],
        spark,
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output), "page_id", "payload_bytes"
    ) == [(1, 8)]
    assert collect_sorted_tuples(read_archives(spark, folder), "payload") == [
        (b"<p>Hello",)
    ]


@pytest.mark.parametrize("job", ["quality-scores", "toxicity-scores"])
def test_saved_model_reproduces_scores_on_unlabelled_corpus(spark, tmp_path, job):
    rng = random.Random(1)
    texts = [
        prose(rng, 40) if n % 4 else f"{junk(rng, 40)} snarfhog" for n in range(200)
    ]
    label_rows = [(n, int(n % 4 > 0), int(n % 4 == 0)) for n in range(200)]
    labels = table(spark, "doc_id long, quality int, toxic int", label_rows)
    labels.write.parquet(f"{tmp_path}/labelled/labels.parquet")

    def run_scoring_job(folder):
        documents(spark, enumerate(texts)).write.parquet(f"{folder}/documents.parquet")
        args = [
            f"--inputs={folder}",
            f"--output={folder}/scores",
            f"--model-dir={tmp_path}/model",
        ]
        main([job, *args], spark)
        return collect_sorted_tuples(
            spark.read.parquet(f"{folder}/scores"), "doc_id", "score", "predicted"
        )

    labelled_scores = run_scoring_job(tmp_path / "labelled")
    assert run_scoring_job(tmp_path / "unlabelled") == labelled_scores
    assert {predicted for _, _, predicted in labelled_scores} == {0, 1}
