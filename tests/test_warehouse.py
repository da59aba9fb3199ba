"""Test building, resuming and refreshing the warehouse."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from staylake.operators.keys import KeyViolationError
from staylake.plans import warehouse as tables
from staylake.plans.building import WarehouseBuilder
from staylake.plans.cleaning import clean_export
from staylake.plans.refresh import refresh_map_mart
from staylake.plans.warehouse import BuildOptions, Warehouse
from staylake.sources.inputs import Inputs
from tests.made_up import (
    make_listing,
    listings,
    table,
    collect_sorted_tuples,
    write_inputs,
)


def get_file_mtimes(warehouse):
    paths = Path(warehouse.root).rglob("*")
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


@pytest.fixture
def builder_with(spark, tmp_path):
    def make_builder(*rows, **options):
        inputs = Inputs(spark, write_inputs(tmp_path / "inputs", listings_raw=rows))
        return WarehouseBuilder(
            inputs, str(tmp_path / "warehouse"), BuildOptions(**options)
        )

    return make_builder


def test_store_enforces_key_constraints(builder_with):
    builder = builder_with(make_listing(1))
    activity_df = builder.table(tables.HOST_ACTIVITY)

    with pytest.raises(FileExistsError):
        builder.store(tables.DATES, builder.table(tables.DATES))
    with pytest.raises(KeyViolationError, match=r"foreign key \(host_id\)"):
        builder.store(
            tables.HOST_ACTIVITY, activity_df.withColumn("host_id", F.lit(99))
        )
    assert collect_sorted_tuples(
        builder.table(tables.HOST_ACTIVITY), "host_id", "host_about"
    ) == [(7, None)]

    builder.store(
        tables.HOST_ACTIVITY, activity_df.withColumn("host_about", F.lit("Hello"))
    )
    assert collect_sorted_tuples(
        builder.table(tables.HOST_ACTIVITY), "host_id", "host_about"
    ) == [(7, "Hello")]


def test_appended_batch_requires_rebuild(spark, builder_with):
    builder = builder_with(make_listing(1, "Q1", 25), make_listing(1, "Q1", 24))
    reader = Warehouse(spark, builder.root)
    original_dates = [(0, "Q1_24"), (1, "Q1_25")]
    with pytest.raises(FileNotFoundError):
        reader.table(tables.DATES)
    assert collect_sorted_tuples(builder.table(tables.DATES)) == original_dates

    builder.append(listings(spark, make_listing(1, "Q4", 23)))
    mtimes_after_append = get_file_mtimes(reader)
    for operation in (builder.build, lambda: builder.table(tables.DATES)):
        with pytest.raises(FileExistsError, match="out of date: silver.dates"):
            operation()
    assert collect_sorted_tuples(reader.table(tables.DATES)) == original_dates
    assert get_file_mtimes(reader) == mtimes_after_append

    builder.rebuild()
    assert collect_sorted_tuples(reader.table(tables.DATES)) == [
        (0, "Q4_23"),
        (1, "Q1_24"),
        (2, "Q1_25"),
    ]


def test_build_options_persist_until_full_rebuild(builder_with):
    rows = [make_listing(1, city="Madrid"), make_listing(2, city="Malaga")]
    original_builder = builder_with(*rows, names_per_city=True)
    assert original_builder.table(tables.UNMATCHED).isEmpty()
    assert (
        WarehouseBuilder(original_builder.inputs, original_builder.root).options
        == original_builder.options
    )

    new_builder = builder_with(*rows, names_per_city=False)
    for operation in (
        new_builder.build,
        new_builder.rebuild,
        lambda: refresh_map_mart(new_builder),
    ):
        with pytest.raises(ValueError, match="names_per_city=True"):
            operation()
    new_builder.rebuild(afresh=True)
    assert collect_sorted_tuples(new_builder.table(tables.UNMATCHED), "id") == [(2,)]


def test_block_list_applies_retroactively(spark, builder_with, tmp_path):
    blocked_rows = [make_listing(listing_id, city="Malaga") for listing_id in (2, 3, 4)]
    conflicting_rows = [make_listing(3), make_listing(4), make_listing(4, price="$1")]
    builder = builder_with(
        make_listing(1), make_listing(None), *blocked_rows, *conflicting_rows
    )
    builder.table(tables.CITIES)
    (tmp_path / "inputs" / "listings_raw.parquet").unlink()
    blocked_keys = [
        (2, "Malaga"),
        (2, "Malaga"),
        (3, "Malaga"),
        (4, "Malaga"),
        (1, "Sevilla"),
    ]
    block_list_df = table(spark, "id bigint, city string", blocked_keys)

    builder.apply_block_list(block_list_df)
    assert collect_sorted_tuples(builder.warehouse.table(tables.SEARCH_MART), "id") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_tuples(builder.warehouse.table(tables.CITIES)) == [
        (0, "Madrid")
    ]
    quarantined = collect_sorted_tuples(
        builder.bronze().quarantine(), "id", "city", "reason"
    )
    assert quarantined == [
        (None, "Madrid", "null_key"),
        *[(4, "Madrid", "conflict")] * 2,
    ]

    mtimes_after_apply = get_file_mtimes(builder)
    builder.apply_block_list(block_list_df)
    assert get_file_mtimes(builder) == mtimes_after_apply


def test_clean_export_requires_commit_marker(builder_with, tmp_path):
    builder = builder_with(make_listing(1), make_listing(2, bedrooms=None))
    export_dir = tmp_path / "export"
    rules_df = builder.inputs.read("amenity_rules")
    builder.bronze().export_snapshot(str(export_dir))
    assert collect_sorted_tuples(
        clean_export(str(export_dir), rules_df)
    ) == collect_sorted_tuples(builder.cleaned())

    next(export_dir.glob("_commit-*")).unlink()
    with pytest.raises(FileNotFoundError):
        clean_export(str(export_dir), rules_df)


def test_full_rebuild_reloads_changed_inputs(builder_with, tmp_path):
    builder = builder_with(make_listing(1))
    assert builder.table(tables.EARNINGS_MART).first().unavailable_days == 0

    booked_row = {
        "listing_id": 1,
        "season": "Early Spring",
        "available": "f",
        "date": 9,
    }
    rule = {"priority": 1, "category": "Signals", "keyword": "wire"}
    write_inputs(tmp_path / "inputs", calendar_raw=[booked_row], amenity_rules=[rule])
    builder.rebuild(afresh=True)

    row = builder.table(tables.EARNINGS_MART).first()
    assert (row.unavailable_days, row.categorized_amenities) == (
        9,
        {"Signals": ["wireless"]},
    )


def test_tables_with_missing_files_are_rebuilt(builder_with, tmp_path):
    builder = builder_with(make_listing(1))
    original_dates = collect_sorted_tuples(builder.table(tables.DATES))

    shutil.rmtree(tmp_path / "warehouse")
    assert collect_sorted_tuples(builder.table(tables.DATES)) == original_dates


def test_pick_newest_uses_latest_listing_snapshot_in_marts(builder_with):
    builder = builder_with(
        make_listing(1, "Q1", 23, picture_url="old.jpg", price="$90"),
        make_listing(1, "Q1", 24, picture_url="new.jpg", price="$110"),
        make_listing(1, "Q2", 24),
        pick="newest",
    )
    marts = builder.tables(tables.MAP_MART, tables.EARNINGS_MART, tables.SEARCH_MART)
    expected_prices = {"Early Spring": 110.0, "Early Summer": 100.0}

    assert collect_sorted_tuples(marts[0], "picture_url", "seasonal_prices") == [
        ("new.jpg", expected_prices)
    ]
    assert (
        dict(collect_sorted_tuples(marts[1], "season", "price_float"))
        == expected_prices
    )
    assert collect_sorted_tuples(marts[2], "picture_url", "price_float") == [
        ("new.jpg", 100),
        ("new.jpg", 110),
    ]


@pytest.mark.parametrize(
    ("names_per_city", "loaded", "unmatched"),
    [(False, [(1,)], [(2, "name_taken")]), (True, [(1,), (2,)], [])],
)
def test_names_per_city_allows_shared_neighbourhood_names(
    builder_with, names_per_city, loaded, unmatched
):
    rows = [make_listing(1, city="Madrid"), make_listing(2, city="Malaga")]
    builder = builder_with(*rows, names_per_city=names_per_city, exact_statistics=False)

    assert collect_sorted_tuples(builder.table(tables.LISTINGS), "id") == loaded
    assert (
        collect_sorted_tuples(builder.table(tables.UNMATCHED), "id", "reason")
        == unmatched
    )
