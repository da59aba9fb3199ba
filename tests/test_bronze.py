"""Test batch ingestion into the bronze table."""

import pytest
from pyspark.sql import DataFrameWriter

from staylake.plans.bronze import BronzeTable
from staylake.plans.deliveries import (
    load_deliveries,
    quarterly_deliveries,
    snapshot_lag,
)
from tests.made_up import NAN, make_listing, listings, table, collect_sorted_tuples


@pytest.fixture
def bronze(spark, tmp_path):
    return BronzeTable(spark, str(tmp_path / "bronze"))


@pytest.fixture
def blocked(spark):
    return table(spark, "id bigint, city string", [(9, "Madrid"), (9, "Madrid")])


def test_load_validates_and_deduplicates_batch(spark, bronze, blocked, as_on_a_cluster):
    batch_df = listings(
        spark,
        make_listing(1, quarter="", beds=NAN),
        *[make_listing(2)] * 500,
        make_listing(3, beds=NAN),
        make_listing(3, beds=None),
        make_listing(4),
        make_listing(4, license="second scrape"),
        make_listing(None),
        make_listing(9),
        make_listing(9, city="Malaga"),
    )
    bronze.load(batch_df, blocked)

    assert collect_sorted_tuples(bronze.read(), "id", "quarter", "city", "beds") == [
        (1, "", "Madrid", None),
        (2, "Q1", "Madrid", None),
        (3, "Q1", "Madrid", None),
        (9, "Q1", "Malaga", None),
    ]
    reasons = collect_sorted_tuples(bronze.quarantine(), "id", "reason")
    assert reasons == [(None, "null_key"), (4, "conflict"), (4, "conflict")]

    bronze.load(batch_df, blocked)
    assert bronze.version() == 1


def test_load_uses_small_input_partitions(spark, bronze, blocked, monkeypatch):
    original_write = DataFrameWriter.parquet
    partition_sizes = set()

    def record_and_write(writer, *args, **options):
        partition_sizes.add(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    bronze.load(listings(spark, make_listing(1), make_listing(1)), blocked)

    assert partition_sizes == {str(16 * 1024 * 1024)}


def test_later_load_preserves_existing_rows_and_resolves_conflicts(
    spark, bronze, blocked
):
    bronze.load(
        listings(spark, make_listing(1), make_listing(2), make_listing(2, name="Loft")),
        blocked,
    )
    bronze.load(
        listings(spark, make_listing(1, name="Loft"), make_listing(2, name="Loft")),
        blocked,
    )

    assert collect_sorted_tuples(bronze.read(), "id", "name") == [
        (1, "Attic"),
        (2, "Loft"),
    ]
    assert collect_sorted_tuples(bronze.read(version=1), "id") == [(1,)]
    assert collect_sorted_tuples(
        bronze.quarantine().filter("id = 1"), "name", "reason"
    ) == [("Loft", "key_taken")]


def test_backfill_resumes_after_interruption(spark, bronze, blocked):
    rows = [
        make_listing(1, "Q1", 24),
        make_listing(1, "Q4", 23),
        make_listing(1, "Q4", 23),
        make_listing(2, "Q1", 24),
    ]
    batches = list(quarterly_deliveries(listings(spark, *rows)))

    load_deliveries(bronze, batches[:1], blocked)
    load_log_df = load_deliveries(bronze, batches, blocked)

    assert collect_sorted_tuples(load_log_df) == [
        (1, 23, "Q4", 2, 0, 1),
        (2, 24, "Q1", 2, 2, 3),
    ]


def test_export_overwrites_only_incomplete_snapshots(spark, bronze, blocked, tmp_path):
    snapshot_dir = tmp_path / "snapshot"
    # Simulate partial output from an interrupted export.
    (snapshot_dir / "commit=1").mkdir(parents=True)
    (snapshot_dir / "commit=1" / "part-0.parquet").write_text("half a file")

    bronze.load(listings(spark, make_listing(1, year=23)), blocked)
    assert collect_sorted_tuples(
        bronze.export_snapshot(str(snapshot_dir))
    ) == collect_sorted_tuples(bronze.read())

    bronze.load(listings(spark, make_listing(1, year=24)), blocked)
    lag_df = snapshot_lag(bronze.read(), bronze.export_snapshot(str(snapshot_dir)))
    assert collect_sorted_tuples(lag_df) == [
        (23, "Q1", "Madrid", 1, 1),
        (24, "Q1", "Madrid", 1, 0),
    ]
