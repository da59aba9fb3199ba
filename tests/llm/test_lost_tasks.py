"""Tests for writer recovery when a worker crashes mid-write. All texts are synthetic."""

import os
import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from staylake.llm import queries, shards, token_store, warc
from tests.llm.made_up import documents, prose
from tests.made_up import collect_sorted_tuples

ROWS = [(doc_id, prose(random.Random(doc_id % 20), 40)) for doc_id in range(30)]


@pytest.fixture
def lose_first_attempts(monkeypatch):
    """Return a function that patches a module so first task attempts crash in their second file."""
    started_files = []

    def create_file_or_crash(folder, name):
        file = shards.create_file(folder, name)
        task = TaskContext.get()
        if task and task.attemptNumber() == 0 and started_files:
            file.write(b"cut off")
            file.flush()
            os._exit(1)
        if task:
            started_files.append(name)
        return file

    return lambda module: monkeypatch.setattr(
        module, "create_file", create_file_or_crash
    )


def find_orphan_files(spark, folder):
    committed = {
        name
        for (name,) in collect_sorted_tuples(
            shards.read_manifest(spark, str(folder)), "name"
        )
    }
    return {file.name for file in folder.glob("shard-*")} - committed


def test_archives_contain_each_page_once_after_retries(
    spark, tmp_path, lose_first_attempts
):
    pages = documents(spark, ROWS).selectExpr(
        "doc_id AS page_id", "'' AS url", "text AS html"
    )
    lose_first_attempts(warc)
    warc.write_archives(pages, str(tmp_path), settings=warc.ArchiveConfig(file_bytes=1))

    records = warc.read_archives(spark, str(tmp_path))
    restored = warc.resolve_revisits(records, html=F.col("payload").cast("string"))
    assert find_orphan_files(spark, tmp_path)
    assert collect_sorted_tuples(restored, "page_id", "html") == ROWS


def test_token_store_matches_baseline_after_retries(
    spark, tmp_path, tokenizer_file, lose_first_attempts
):
    def write_and_read(folder):
        args = (
            tokenizer_file(queries.TOKENIZER),
            1,
            token_store.TokenStoreConfig(shard_bytes=1),
        )
        token_store.write_token_store(documents(spark, ROWS), str(folder), *args)
        return collect_sorted_tuples(token_store.read_token_store(spark, str(folder)))

    baseline = write_and_read(tmp_path / "undisturbed")
    lose_first_attempts(token_store)
    assert write_and_read(tmp_path / "disturbed") == baseline
    assert find_orphan_files(spark, tmp_path / "disturbed")
