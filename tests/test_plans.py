"""Regression tests for physical plan properties that matter at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from staylake.operators.joins import split_by_keys
from staylake.operators.keys import count_keys
from staylake.operators.layout import estimate_size_bytes
from staylake.operators.lookups import BROADCAST_LIMIT_SETTING, prepare_lookup
from staylake.operators.nearest_points import nearest_points
from staylake.plans.bronze import BronzeTable, validate_delivery
from staylake.plans.building import TABLE_BUILDERS, WarehouseBuilder
from staylake.plans.refresh import refresh_map_mart
from staylake.plans.search import StayFilter
from staylake.plans.warehouse import (
    CITIES,
    EARNINGS_MART,
    LISTINGS,
    MAP_MART,
    SEARCH_MART,
)
from staylake.queries import cleaning, search, tables
from staylake.queries.workspace import get_builder
from staylake.schemas import LONG, build_schema
from staylake.scratch import materialize
from staylake.sources.inputs import Inputs
from staylake.sources.tables import ParquetTable


@pytest.fixture
def plan_of(configure, capsys):
    """Return a function that captures a DataFrame's formatted plan.

    Auto-broadcast is disabled, so only the library's explicit, size-checked broadcasts appear.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles_with_column(column, plan):
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", plan, re.MULTILINE
    )
    return sum(column in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    ("name", "column", "shuffles"),
    [
        (LISTINGS, "id#", 0),
        (MAP_MART, "id#", 1),
        (EARNINGS_MART, "categorized_amenities#", 1),
        (SEARCH_MART, "description#", 1),
    ],
)
def test_wide_rows_are_shuffled_at_most_once(
    spark, sample_dir, plan_of, name, column, shuffles
):
    df = TABLE_BUILDERS[name](get_builder(spark, sample_dir))
    assert count_shuffles_with_column(column, plan_of(df)) == shuffles


@pytest.mark.parametrize("mart", [SEARCH_MART, EARNINGS_MART, MAP_MART])
def test_mart_task_count_scales_with_fact_table_size(
    spark, sample_dir, as_on_a_cluster, configure, plan_of, mart
):
    builder = get_builder(spark, sample_dir)
    num_tasks = spark.sparkContext.defaultParallelism + 30
    bytes_per_task = estimate_size_bytes(builder.table(LISTINGS)) // num_tasks + 1
    configure({"spark.staylake.storedBytesPerTask": bytes_per_task})
    plan = plan_of(TABLE_BUILDERS[mart](builder))

    assert set(re.findall(r"hashpartitioning\(id#\d+L, (\d+)\)", plan)) == {
        str(num_tasks)
    }


@pytest.mark.parametrize("mart", [SEARCH_MART, EARNINGS_MART, MAP_MART])
def test_facts_are_shuffled_with_surrogate_keys_instead_of_names(
    spark, odd_dir, plan_of, mart
):
    plan = plan_of(TABLE_BUILDERS[mart](get_builder(spark, odd_dir)))
    name_columns = ["city_name#", "neighbourhood#", "property_type#", "room_type#"]

    assert count_shuffles_with_column("city_id#", plan) == 1
    assert [count_shuffles_with_column(column, plan) for column in name_columns] == [
        0,
        0,
        0,
        0,
    ]


def test_marts_reuse_one_cached_shuffle_during_build(
    spark, odd_dir, stored_plans, tmp_path
):
    builder = WarehouseBuilder(Inputs(spark, odd_dir), str(tmp_path))
    with stored_plans() as plans:
        builder.build()

    downstream_plans = [
        plan.split("InMemoryTableScan")[0] for plan in plans if "InMemoryTable" in plan
    ]
    assert len(downstream_plans) == 3
    assert not [subplan for subplan in downstream_plans if "Exchange" in subplan]
    with stored_plans() as post_build_plans:
        materialize(TABLE_BUILDERS[MAP_MART](builder))
    assert "InMemoryTable" not in post_build_plans[-1]


def test_host_about_is_not_shuffled_by_host_id(
    spark, sample_dir, as_on_a_cluster, plan_of
):
    plan = plan_of(TABLE_BUILDERS[SEARCH_MART](get_builder(spark, sample_dir)))
    shuffle_inputs = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: hashpartitioning\(host_id#", plan
    )
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "host_about" in columns
    ]


@pytest.mark.parametrize("mart", [MAP_MART, SEARCH_MART])
def test_city_filter_prunes_partitions(spark, sample_dir, plan_of, mart):
    plan = plan_of(
        StayFilter("Madrid").apply(get_builder(spark, sample_dir).table(mart))
    )
    assert re.search(r"PartitionFilters: .*city_name#\d+.* = Madrid", plan)


def test_boundary_load_does_not_rescan_listings(spark, sample_dir, stored_plans):
    get_builder(spark, sample_dir).table(CITIES)
    with stored_plans() as plans:
        tables.silver_neighbourhoods(spark, sample_dir)
    assert plans and not [plan for plan in plans if "price" in plan]


def test_large_batch_is_fully_scanned_only_once(
    spark, odd_dir, as_on_a_cluster, plan_of
):
    inputs = Inputs(spark, odd_dir)
    validated_df = validate_delivery(
        inputs.read("listings_raw"), inputs.read("blocked_listings")
    )
    validated_df.toArrow()

    plan = plan_of(validated_df)
    executed_scans = re.findall(
        r"Scan parquet +\((\d+)\)", plan.split("== Initial Plan ==")[0]
    )
    wide_scans = re.findall(
        r"^\((\d+)\) Scan parquet *\nOutput \[78\]", plan, re.MULTILINE
    )
    assert len(set(executed_scans) & set(wide_scans)) == 1


@pytest.mark.parametrize("hot_rows", [100, 10_000], ids=["a hot key", "no hot key"])
def test_split_by_large_key_set_prefilters_before_shuffle(
    spark, configure, stored_plans, hot_rows
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_LIMIT_SETTING: 256}
    )
    df = spark.range(3_000).selectExpr("id", "IF(id < 200, NULL, id) AS site")
    keys_df = count_keys(df, ["site"]).filter("site IS NULL OR site % 10 = 0")
    matched_df, unmatched_df = split_by_keys(df, keys_df, ["site"], hot_rows)
    with stored_plans() as plans:
        matched_df = materialize(matched_df)

    expected_ids = {
        row_id for row_id in range(3_000) if row_id < 200 or row_id % 10 == 0
    }
    assert sorted(row.id for row in matched_df.collect()) == sorted(expected_ids)
    assert sorted(row.id for row in unmatched_df.collect()) == sorted(
        set(range(3_000)) - expected_ids
    )
    operators = re.findall(r"\w+Join|Exchange hashpartitioning", plans[0])
    assert operators[:3] == [
        "ShuffledHashJoin",
        "Exchange hashpartitioning",
        "BroadcastHashJoin",
    ]


def test_cleaning_step_prunes_columns_and_partitions(spark, sample_dir, plan_of):
    plan = plan_of(cleaning.replace_price_outliers(spark, sample_dir))

    assert "ReadSchema: struct<id:bigint,price:string>" in plan
    assert re.search(r"PartitionFilters: .*verdict#\d+.* = accepted", plan)


@pytest.mark.parametrize(
    "query", [cleaning.clean_listings, cleaning.categorize_amenities]
)
def test_amenity_udf_is_evaluated_once(spark, sample_dir, plan_of, query):
    assert plan_of(query(spark, sample_dir)).count(") ArrowEvalPython") == 1


def test_search_applies_window_group_limit_before_each_shuffle(
    spark, sample_dir, stored_plans
):
    get_builder(spark, sample_dir).table(SEARCH_MART)
    with stored_plans() as plans:
        materialize(search.search_batch(spark, sample_dir))
    plan = "".join(plans)
    assert (
        len(re.findall(r"row_number\(\), \d+, Partial", plan))
        == plan.count("Window [")
        == 3
    )


def test_joining_aggregate_back_on_hot_key_uses_skew_join(
    spark, as_on_a_cluster, configure, plan_of
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    row_id = F.col("id")
    host = F.when(row_id % 3 > 0, 0).otherwise(row_id)
    df = spark.range(60_000, numPartitions=8).select(host.alias("host"), F.hash(row_id))
    joined_df = df.join(prepare_lookup(df.groupBy("host").count()), "host", "left")

    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_stored_tables_use_zstd_compression(spark, sample_dir):
    files = get_builder(spark, sample_dir).table(LISTINGS).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_nearest_points_scales_tasks_and_omits_group_columns_from_shuffle_key(
    spark, configure, stored_plans
):
    configure({"spark.staylake.storedBytesPerTask": 500})
    points_df = spark.range(200).selectExpr(
        "string(id % 2) area", "id", "sin(id) x", "cos(id) y"
    )
    with stored_plans() as plans:
        nearest_points(points_df, ["area"], 2)

    cell_shuffles = re.findall(
        r"hashpartitioning\((.*cell_y#\d+L), (\d+)\)", "".join(plans)
    )
    assert len(cell_shuffles) == 2
    assert all(
        "area" not in key and int(num_tasks) > 8 for key, num_tasks in cell_shuffles
    )


def test_partitioned_write_uses_concurrent_writers_to_avoid_sort(
    spark, monkeypatch, tmp_path
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def record_and_write(writer, *args, **options):
        writer_limits.append(int(spark.conf.get(config_key)))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    df = spark.range(200, numPartitions=1).withColumn("folder", F.col("id") % 20)
    parquet_table = ParquetTable(
        spark, str(tmp_path), build_schema(id=LONG, folder=LONG), ["folder"]
    )
    parquet_table.write(df)

    assert writer_limits == [16] and spark.conf.get(config_key) == "0"
    assert sorted(parquet_table.read().collect()) == df.collect()


def test_append_joins_existing_keys_without_shuffle(
    spark, odd_dir, configure, stored_plans, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    inputs = Inputs(spark, odd_dir)
    bronze = BronzeTable(spark, str(tmp_path))
    raw_df = inputs.read("listings_raw")
    blocked_df = inputs.read("blocked_listings")
    bronze.load(raw_df.filter("id % 2 = 0"), blocked_df)
    with stored_plans() as plans:
        bronze.load(raw_df, blocked_df)

    assert "clash#" in plans[-1]
    post_validation_plan = plans[-1].split("Union")[0]
    assert (
        re.findall(r"\w+Join|Exchange|Sort", post_validation_plan)
        == ["BroadcastHashJoin"] * 2
    )


def test_refresh_task_count_scales_with_input_size(
    spark, odd_dir, configure, stored_plans, tmp_path
):
    builder = WarehouseBuilder(Inputs(spark, odd_dir), str(tmp_path))
    num_tasks = spark.sparkContext.defaultParallelism + 9
    bytes_per_task = estimate_size_bytes(builder.bronze().entries()) // num_tasks + 1
    configure({"spark.staylake.storedBytesPerTask": bytes_per_task})
    with stored_plans() as plans:
        refresh_map_mart(builder)

    assert re.findall(r"hashpartitioning\(id#\d+L, (\d+)\)", plans[-1]) == [
        str(num_tasks)
    ]


def test_amenity_maps_are_stored_without_being_rebuilt(
    spark, odd_dir, stored_plans, tmp_path
):
    with stored_plans() as plans:
        WarehouseBuilder(Inputs(spark, odd_dir), str(tmp_path)).table(EARNINGS_MART)

    amenity_plans = [plan for plan in plans if "categorized_amenities#" in plan]
    assert len(amenity_plans) == 2
    assert not [plan for plan in amenity_plans if "transform(map_values(" in plan]
