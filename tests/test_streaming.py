"""Test streaming jobs with restarts, replayed micro-batches and late-arriving data."""

from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest

from staylake import schemas
from staylake.plans.bronze import BronzeTable
from staylake.streaming import listings
from staylake.streaming.arrivals import FileStreamSource, stage_backfill
from tests.made_up import (
    make_listing,
    records,
    table,
    collect_sorted_tuples,
    write_parquet,
)


@pytest.fixture
def arrivals(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    checkpoint_dir = str(tmp_path / "checkpoint")
    return FileStreamSource(spark, landing_dir, checkpoint_dir, state_partitions=2)


@pytest.fixture
def deliver(arrivals):
    file_counter = count()
    return lambda schema, *rows: write_parquet(
        Path(arrivals.folder, f"{next(file_counter)}.parquet"), schema, rows
    )


@pytest.fixture
def blocked(spark):
    return table(spark, "id bigint, city string", [(9, "Madrid")])


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Return a runner that fails a job after the batch write but before the checkpoint commit."""

    def run_until_failure(start_query):
        original_start = FileStreamSource.start

        def start_with_failing_writer(source, stream, write):
            def write_then_fail(batch_df, batch_id):
                write(batch_df, batch_id)
                raise RuntimeError("stopped by the test")

            return original_start(source, stream, write_then_fail)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(FileStreamSource, "start", start_with_failing_writer)
            start_query().awaitTermination()

    return run_until_failure


def test_late_conflict_permanently_retracts_stored_row(
    spark, tmp_path, arrivals, deliver, blocked, stop_after_writing
):
    bronze = BronzeTable(spark, str(tmp_path / "bronze"))

    def start_query():
        return listings.start_bronze_load(arrivals, blocked, bronze)

    deliver(
        schemas.LISTINGS_RAW,
        make_listing(1),
        make_listing(2),
        make_listing(None),
        make_listing(9),
    )
    stop_after_writing(start_query)
    assert collect_sorted_tuples(bronze.read(), "id") == [(1,), (2,)]

    # A row with the same value in a different column is not a duplicate.
    conflicting_row = make_listing(2, name=None, description="Attic")
    deliver(schemas.LISTINGS_RAW, make_listing(1), conflicting_row, make_listing(None))
    start_query().awaitTermination()
    deliver(schemas.LISTINGS_RAW, make_listing(2), make_listing(3, year=20))
    start_query().awaitTermination()

    assert collect_sorted_tuples(bronze.read(), "id") == [(1,), (3,)]
    reasons = collect_sorted_tuples(bronze.quarantine(), "id", "reason")
    assert reasons == [(None, "null_key"), (2, "late_conflict"), (2, "withdrawn")]


def test_batch_replay_is_idempotent(
    spark, tmp_path, arrivals, deliver, stop_after_writing
):
    availability = listings.availability_table(spark, str(tmp_path / "table"))

    def make_booked_row(days):
        return {
            "listing_id": 1,
            "season": "Early Spring",
            "available": "f",
            "date": days,
        }

    deliver(schemas.CALENDAR_RAW, make_booked_row(1), make_booked_row(2))
    stop_after_writing(lambda: listings.start_availability(arrivals, availability))
    assert collect_sorted_tuples(availability.read()) == [
        (1, "Early Spring", 2, 1, 0, 1.0)
    ]

    deliver(schemas.CALENDAR_RAW, make_booked_row(3))
    listings.start_availability(arrivals, availability).awaitTermination()
    assert collect_sorted_tuples(availability.read()) == [
        (1, "Early Spring", 3, 2, 0, 1.0)
    ]


def test_late_snapshot_does_not_overwrite_newer_snapshot(
    spark, tmp_path, arrivals, deliver, blocked
):
    current_listings = listings.current_listings_table(spark, str(tmp_path / "table"))
    for rows in [
        [make_listing(1, "Q2", price=None), make_listing(9)],
        [make_listing(1, "Q1"), make_listing(1, "T2")],
    ]:
        deliver(schemas.LISTINGS_RAW, *rows)
        listings.start_current_listings(
            arrivals, blocked, current_listings
        ).awaitTermination()

    assert collect_sorted_tuples(
        current_listings.read(), "id", "quarter", "price", "periods"
    ) == [(1, "Q2", None, 2)]


def test_offers_are_deduplicated_across_batches(
    spark, tmp_path, arrivals, deliver, blocked
):
    prices = listings.neighbourhood_prices_table(spark, str(tmp_path / "table"))
    for rows in [
        [make_listing(1, price="$100.00")],
        [make_listing(1, price="100"), make_listing(1, price="$50")],
    ]:
        deliver(schemas.LISTINGS_RAW, *rows)
        listings.start_neighbourhood_prices(
            arrivals, blocked, prices
        ).awaitTermination()

    assert collect_sorted_tuples(prices.read()) == [
        ("Madrid", "centro", 24, "Q1", 2, 75.0, 50.0, 100.0)
    ]


def test_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, tmp_path, arrivals, deliver
):
    original_conf = spark.conf.getAll
    deliver(
        schemas.CALENDAR_RAW,
        {"listing_id": 1, "season": "Early Spring", "available": "f"},
    )
    availability = listings.availability_table(spark, str(tmp_path / "table"))
    query = listings.start_availability(arrivals, availability)
    assert spark.conf.getAll == original_conf
    query.awaitTermination()

    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numShufflePartitions == 2
        and "rocksdbPutCount" in state_operator.customMetrics
    )


def test_rows_are_partially_deduplicated_before_shuffle(spark):
    df = spark.range(30_000, numPartitions=2).selectExpr("nullif(id % 3, 0) AS id")
    deduplicated_rows = collect_sorted_tuples(listings.deduplicate_within_batches(df))
    assert (
        set(deduplicated_rows) == {(None,), (1,), (2,)} and len(deduplicated_rows) < 20
    )


def test_stage_backfill_writes_all_rows_with_zstd_compression(spark):
    staged_df = spark.read.parquet(stage_backfill(spark.range(30)).folder)

    assert collect_sorted_tuples(staged_df) == [(i,) for i in range(30)]
    assert all(path.endswith(".zstd.parquet") for path in staged_df.inputFiles())
