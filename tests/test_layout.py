"""Tests for scan and shuffle partition sizing during table builds."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from staylake import schemas
from staylake.operators.layout import estimate_size_bytes
from staylake.plans import audits
from staylake.plans.bronze import BronzeTable
from staylake.plans.warehouse import CITIES, Warehouse, publish_table
from staylake.scratch import materialize
from staylake.session import create_small_df
from tests.made_up import (
    AMENITY_RULES,
    make_listing,
    listings,
    records,
    collect_sorted_tuples,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
STORED_BYTES_PER_PARTITION_KEY = "spark.staylake.storedBytesPerPartition"


@pytest.mark.parametrize(
    ("own", "used"), [(None, str(16 * 1024 * 1024)), ("64m", "64m")]
)
def test_publish_defaults_to_small_scan_partitions(
    spark, configure, monkeypatch, tmp_path, own, used
):
    original_write = DataFrameWriter.parquet
    partition_sizes = []

    def record_and_write(writer, *args, **options):
        partition_sizes.append(spark.conf.get(MAX_PARTITION_BYTES_KEY))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    configure({MAX_PARTITION_BYTES_KEY: own} if own else {})
    warehouse = Warehouse(spark, str(tmp_path))
    publish_table(
        warehouse, CITIES, create_small_df(spark, [], schemas.CITY), warehouse.table
    )

    assert (
        partition_sizes == [used]
        and spark.conf.get(MAX_PARTITION_BYTES_KEY, None) == own
    )


def shuffle_partition_counts(plans):
    return set(
        re.findall(r"Exchange \w+partitioning\(.*, (\d+)\), ENSURE", "".join(plans))
    )


def test_bronze_load_scales_shuffle_partitions_with_input_size(
    spark, configure, stored_plans, tmp_path
):
    rows = [
        make_listing(1),
        make_listing(1),
        make_listing(2),
        make_listing(2, name="Loft"),
        make_listing(3),
    ]
    batch_df = materialize(listings(spark, *rows))
    bronze = BronzeTable(spark, str(tmp_path))
    configure({STORED_BYTES_PER_PARTITION_KEY: estimate_size_bytes(batch_df) // 20 + 1})
    with stored_plans() as plans:
        bronze.load(batch_df, create_small_df(spark, [], schemas.BLOCKED_LISTINGS))
    with stored_plans() as post_load_plans:
        materialize(batch_df.groupBy("id").count())

    assert (
        shuffle_partition_counts(plans),
        shuffle_partition_counts(post_load_plans),
    ) == ({"20"}, {"8"})
    assert collect_sorted_tuples(bronze.read(), "id") == [(1,), (3,)]


def test_amenity_token_count_limits_partition_size(
    spark, configure, stored_plans, monkeypatch
):
    original_number_rows = audits.number_rows
    partition_sizes = []

    def record_and_number(*args):
        partition_sizes.append(spark.conf.get(MAX_PARTITION_BYTES_KEY))
        return original_number_rows(*args)

    monkeypatch.setattr(audits, "number_rows", record_and_number)
    amenities = [(1, "lamp, lamp, tv"), (1, "lamp, rug"), (2, "rug")]
    snapshots_df = materialize(
        listings(spark, *(make_listing(key, amenities=text) for key, text in amenities))
    )
    configure(
        {STORED_BYTES_PER_PARTITION_KEY: estimate_size_bytes(snapshots_df) // 20 + 1}
    )
    rules_df = records(spark, schemas.AMENITY_RULES, AMENITY_RULES)
    with stored_plans() as plans:
        ranking_df = audits.uncategorized_tokens(snapshots_df, rules_df)

    assert partition_sizes == [str(16 * 1024 * 1024)] and shuffle_partition_counts(
        plans
    ) == {"20"}
    assert collect_sorted_tuples(ranking_df) == [("lamp", 3, 1, 2), ("rug", 2, 2, 1)]
