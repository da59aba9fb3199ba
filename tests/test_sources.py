"""Tests for Parquet tables, file I/O, JDBC access and the checkpoint directory."""

import time
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from staylake import schemas
from staylake.scratch import get_checkpoint_dir
from staylake.session import run_concurrently, clone_session, create_small_df
from staylake.sources.boundary_csv import read_boundary_csv, write_boundary_csv
from staylake.sources.database import Database
from staylake.sources.exports import read_flat_json, write_flat_json
from staylake.sources.inputs import Inputs
from staylake.sources.tables import KeyedTable, ParquetTable
from tests.made_up import (
    HUGE_ID,
    make_listing,
    table,
    collect_sorted_tuples,
    write_inputs,
)

NOTES_SCHEMA = schemas.build_schema(id=schemas.LONG, note=schemas.TEXT)


@pytest.fixture
def notes(spark):
    return lambda *rows: table(spark, "id bigint, note string", rows)


@pytest.fixture
def stored(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "notes"), NOTES_SCHEMA)


def test_write_modes(stored, notes):
    with pytest.raises(FileNotFoundError):
        stored.read()
    stored.write(notes((1, "first")))
    with pytest.raises(FileExistsError):
        stored.write(notes((2, "refused")))
    with pytest.raises(ValueError):
        stored.write(notes((2, "refused")), "overwrite")
    stored.write(notes((3, "ignored")), "ignore")
    stored.write(notes((4, "appended")), "append")
    snapshot_df = stored.read()
    stored.write(notes((5, "alone")), "replace")

    assert collect_sorted_tuples(snapshot_df) == [(1, "first"), (4, "appended")]
    assert collect_sorted_tuples(stored.read()) == [(5, "alone")]
    assert [Path(commit_dir).name for commit_dir in stored.commits.superseded()] == [
        "commit=1",
        "commit=2",
    ]


def test_failed_writes_are_not_visible_to_readers(spark, stored, notes):
    def fail_validation(_):
        raise ValueError("not good enough")

    stored.write(notes((1, "kept")))
    failing_expr = F.when(F.col("id") == 7, F.raise_error("stopped")).otherwise(
        "partial"
    )
    with pytest.raises(Exception, match="stopped"):
        stored.write(spark.range(8).withColumn("note", failing_expr), "append")
    with pytest.raises(ValueError, match="not good enough"):
        stored.write(notes((2, "unchecked")), "replace", check=fail_validation)
    stored.write(notes((3, "later")), "append")

    assert collect_sorted_tuples(stored.read()) == [(1, "kept"), (3, "later")]


def test_compaction_preserves_upserts(spark, tmp_path, notes):
    keyed_table = KeyedTable(
        spark, str(tmp_path), NOTES_SCHEMA, ["id"], compact_after=2
    )
    batches = [[(1, "a"), (2, "b")], [(2, None)], [(3, "c")], [(1, "d")]]
    for batch_id, rows in enumerate(batches):
        keyed_table.upsert(notes(*rows), progress=batch_id)

    assert collect_sorted_tuples(keyed_table.read()) == [(1, "d"), (2, None), (3, "c")]
    assert keyed_table.progress() == 3
    assert ParquetTable(spark, str(tmp_path), NOTES_SCHEMA).read().count() == 4


def test_boundary_csv_preserves_quotes_spaces_and_line_breaks(spark, tmp_path):
    rows = [
        (0, ' "Old", town ', "a\\b", "POLYGON ((0 0,\n1 1))", "Málaga"),
        (1, "", None, "", ""),
        (2, "line\r\nbreak", "#1", "x" * 100_000, "null"),
    ]
    boundaries_df = create_small_df(spark, rows, schemas.BOUNDARIES_RAW)
    write_boundary_csv(boundaries_df, str(tmp_path / "csv"))

    assert (
        collect_sorted_tuples(read_boundary_csv(spark, str(tmp_path / "csv"))) == rows
    )


def test_inputs_read_published_boundary_csv(spark, tmp_path):
    lines = [
        ",neighbourhood,neighbourhood_group,geometry,city",
        '0,Sol,,"POLYGON ((0 0, 1 1))",Madrid',
    ]
    path = tmp_path / "boundaries.csv"
    path.write_text("\n".join(lines))

    boundaries_df = Inputs(spark, str(tmp_path), boundary_csv=str(path)).read(
        "boundaries_raw"
    )
    assert collect_sorted_tuples(boundaries_df) == [
        (0, "Sol", None, "POLYGON ((0 0, 1 1))", "Madrid")
    ]


def test_fingerprint_changes_only_when_input_files_change(spark, tmp_path):
    inputs = Inputs(spark, write_inputs(tmp_path))
    original_fingerprint = inputs.fingerprint()
    assert inputs.fingerprint() == original_fingerprint

    write_inputs(tmp_path, listings_raw=[make_listing(1)])
    assert inputs.fingerprint() != original_fingerprint


def test_map_columns_round_trip_through_flat_json(spark, tmp_path):
    rows = [
        (HUGE_ID + 1, {"Café": ['24" tv', "a\\b"]}, {"Early Spring": 1e7}),
        (2, None, None),
    ]
    schema = "id bigint, items map<string,array<string>>, prices map<string,double>"
    mart_df = table(spark, schema, rows)
    write_flat_json(mart_df, str(tmp_path / "json"))

    assert (
        collect_sorted_tuples(
            read_flat_json(spark, str(tmp_path / "json"), mart_df.schema)
        )
        == rows[::-1]
    )


def test_database_write_modes_and_round_trip(spark, notes):
    database = Database.of_session(spark)
    rows = [(None, "no id"), (-3, None), (HUGE_ID + 1, "l'àrea 🏠 " * 5000)]

    database.write(notes((1, "old")), "notes")
    with pytest.raises(AnalysisException, match="already exists"):
        database.write(notes((2, "refused")), "notes")
    database.write(notes(*rows[:2]), "notes", "replace")
    database.write(notes(*rows[2:]), "notes", "append")

    assert (
        collect_sorted_tuples(
            database.read_table("notes", database.even_ranges(notes(*rows), "id"))
        )
        == rows
    )
    assert collect_sorted_tuples(
        database.read_query('SELECT "id" FROM notes WHERE "id" > 0')
    ) == [(HUGE_ID + 1,)]


def test_published_table_is_indexed_and_read_in_balanced_partitions(spark):
    database = Database.of_session(spark)
    skewed_df = spark.range(4000).selectExpr(
        f"if(id % 4 = 0, id, {HUGE_ID} + 4096 * id) AS id"
    )
    database.publish(skewed_df, "crowded", "replace", index="id")

    ranges = database.even_ranges(skewed_df, "id")
    sizes_df = (
        database.read_table("crowded", ranges).groupBy(F.spark_partition_id()).count()
    )
    expected_size = 4000 / len(ranges)
    assert [size for _, size in collect_sorted_tuples(sizes_df)] == pytest.approx(
        [expected_size] * len(ranges), abs=20
    )
    indexes_df = database.read_query(
        "SELECT conglomeratename FROM sys.sysconglomerates WHERE isindex"
    )
    assert ("CROWDED_BY_ID",) in collect_sorted_tuples(indexes_df)


def test_string_partition_values_round_trip(spark, tmp_path):
    cities = [None, "", "007", "Málaga 😀", "a+b %41/c=d", "~"]
    df = table(spark, "city string, number int", [(city, 1) for city in cities])
    parquet_table = ParquetTable(spark, str(tmp_path), df.schema, partition_by=["city"])
    parquet_table.write(df)

    assert collect_sorted_tuples(parquet_table.read()) == collect_sorted_tuples(df)
    assert parquet_table.read().filter("city = ''").count() == 1


def test_publish_retries_after_duplicate_inserts(spark, notes, monkeypatch):
    database = Database.of_session(spark)
    original_write = Database.write

    def write_duplicates_once(self, df, table_name, mode):
        monkeypatch.setattr(Database, "write", original_write)
        original_write(self, df.union(df), table_name, mode)

    monkeypatch.setattr(Database, "write", write_duplicates_once)
    database.publish(notes((1, "once")), "published")

    assert collect_sorted_tuples(database.read_table("published")) == [(1, "once")]


def test_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_dir(spark)


def mock_unconfigured_session(master):
    checkpoint_dirs = [None]
    context = Mock(master=master, setCheckpointDir=checkpoint_dirs.append)
    context.getCheckpointDir = lambda: checkpoint_dirs[-1]
    return Mock(sparkContext=context, conf={})


def test_local_session_reuses_temporary_checkpoint_dir():
    session = mock_unconfigured_session("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)

    assert (
        Path(checkpoint_dir).is_dir() and get_checkpoint_dir(session) == checkpoint_dir
    )


def test_checkpoint_dir_set_at_runtime_overrides_default():
    session = mock_unconfigured_session("local[2]")
    get_checkpoint_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///scratch"

    assert get_checkpoint_dir(session) == "hdfs:///scratch"


def test_cloned_session_inherits_checkpoint_dir_set_at_runtime(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", "hdfs:///scratch")
    session.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")

    assert (
        clone_session(session, {}).conf.get("spark.checkpoint.dir") == "hdfs:///scratch"
    )


def test_cluster_requires_explicit_checkpoint_dir_and_jdbc_url():
    cluster_session = mock_unconfigured_session("yarn")

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
    with pytest.raises(RuntimeError, match="spark.staylake.jdbc.url"):
        Database.of_session(cluster_session)


def test_pending_jobs_are_not_started_after_failure(spark):
    started_jobs = []

    def run_job(job_id):
        started_jobs.append(job_id)
        time.sleep(0.05)
        return 1 / (job_id - 1)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, run_job, range(200), at_once=2)
    assert len(started_jobs) < 200
