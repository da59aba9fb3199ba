"""Incremental refresh of the map mart after ingestion, without rebuilding the silver layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.dimensions import replace_with_surrogate_key
from staylake.operators.layout import estimate_sort_partitions
from staylake.operators.lookups import prepare_lookup
from staylake.plans import gold, silver
from staylake.plans.building import WarehouseBuilder
from staylake.plans.cleaning import (
    ROOM_COLUMNS,
    ImputationStats,
    clean_snapshots,
    parse_snapshots,
)
from staylake.plans.warehouse import MAP_MART
from staylake.scratch import materialize
from staylake.session import run_concurrently


def refresh_map_mart(builder: WarehouseBuilder) -> DataFrame:
    """Merge new bronze rows into the stored map mart and return the mart.

    The result equals a full rebuild. A listing is reprocessed only if it has a new row, or if the
    updated medians and price outlier bounds change how its existing rows are imputed. Readers see
    the previous mart until the merged one has passed key validation.
    """
    builder.require_same_options()
    bronze_version = builder.bronze().version()
    mart_table = builder.warehouse.stored(MAP_MART)
    merged_version = mart_table.progress()
    if merged_version is None:
        snapshots = builder.snapshots()
        mart = _build_mart_rows(
            builder, snapshots, builder.options.learn_repairs(snapshots)
        )
        builder.store(MAP_MART, mart, "fail", bronze_version)
    elif merged_version != bronze_version:
        mart = _merge_new_snapshots(builder, mart_table.read(), merged_version)
        builder.store(MAP_MART, mart, "replace", bronze_version)
    return builder.table(MAP_MART)


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each listing's refreshed values with an ``is_new`` flag and its ``old_price``."""
    previous = before.select("id", F.lit(False), "price_float").toDF(
        "id", "is_new", "old_price"
    )
    joined = after.join(previous, "id", "left").fillna({"is_new": True})
    return joined.select(
        *previous.columns, "price_float", "bedrooms", "seasonal_prices"
    )


def _merge_new_snapshots(
    builder: WarehouseBuilder, mart: DataFrame, merged_version: int
) -> DataFrame:
    bronze = builder.bronze()
    snapshots = builder.snapshots()
    old_snapshots = parse_snapshots(bronze.read(merged_version))
    old_stats, stats = run_concurrently(
        builder.spark, builder.options.learn_repairs, [old_snapshots, snapshots]
    )
    changed_ids = bronze.ids_changed_since(merged_version)
    affected_ids = prepare_lookup(
        changed_ids.union(
            _ids_with_changed_imputation(old_snapshots, old_stats, stats)
        ).distinct()
    )

    rebuilt = _build_mart_rows(
        builder, snapshots.join(affected_ids, "id", "left_semi"), stats
    )
    return mart.join(affected_ids, "id", "left_anti").unionByName(rebuilt)


def _ids_with_changed_imputation(
    snapshots: DataFrame, old: ImputationStats, new: ImputationStats
) -> DataFrame:
    """Return the ``id`` of each snapshot whose imputed rooms or price change with the new stats."""
    original_values = F.struct("id", "accommodates", "parsed_price", *ROOM_COLUMNS)
    imputed_values = F.struct("price_float", *ROOM_COLUMNS)
    old_imputed = old.apply(snapshots.withColumn("delivered", original_values))
    new_imputed = new.apply(
        old_imputed.select("delivered.*", imputed_values.alias("old_outcome"))
    )
    return new_imputed.filter(~imputed_values.eqNullSafe(F.col("old_outcome"))).select(
        "id"
    )


def _build_mart_rows(
    builder: WarehouseBuilder, snapshots: DataFrame, stats: ImputationStats
) -> DataFrame:
    """Build map mart rows from ``snapshots``, which must contain each listing's full history."""
    cleaned = clean_snapshots(snapshots, builder.inputs.read("amenity_rules"), stats)
    periods = materialize(silver.period_dimension(builder.snapshots()))
    join_keys = ["city_name", "neighbourhood"]
    raw_boundaries = builder.inputs.read("boundaries_raw").drop("geometry")
    boundaries = silver.assign_boundary_ids(
        raw_boundaries, builder.options.names_per_city
    )
    enriched = (
        replace_with_surrogate_key(cleaned, periods, "date")
        .withColumnRenamed("city", "city_name")
        .join(
            prepare_lookup(boundaries.select(*join_keys, "neighbourhood_id")), join_keys
        )
    )
    facts = gold.repartition_by_listing(
        enriched, estimate_sort_partitions(builder.bronze().entries())
    )
    return gold.map_mart(facts, builder.options.pick)
