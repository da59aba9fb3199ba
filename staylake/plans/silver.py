"""Silver layer: a star schema of listing and host fact tables and their dimensions.

``snapshots`` is the output of ``cleaning.parse_snapshots``. The dimension and host tables use only
a few of its columns, so they do not depend on the full cleaning step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake import schemas
from staylake.functions.geometry import is_multipolygon_wkt, parse_wkt
from staylake.functions.text import normalize_place_name
from staylake.operators.columns import conform_to_schema
from staylake.operators.dimensions import (
    assign_surrogate_keys,
    build_dimension,
    replace_with_surrogate_key,
)
from staylake.operators.lookups import broadcast_if_small
from staylake.operators.ranking import first_per_key


def dimension_members(snapshots: DataFrame) -> DataFrame:
    """Reduce the snapshots to the distinct rows needed to build the four dimensions below."""
    columns = ["city", "property_type", "room_type", "year", "quarter", "date"]
    return snapshots.select(columns).distinct()


def city_dimension(snapshots: DataFrame) -> DataFrame:
    return build_dimension(
        snapshots.withColumnRenamed("city", "city_name"), "city_name", "city_id"
    )


def property_type_dimension(snapshots: DataFrame) -> DataFrame:
    return build_dimension(snapshots, "property_type", "property_id")


def room_type_dimension(snapshots: DataFrame) -> DataFrame:
    return build_dimension(snapshots, "room_type", "room_type_id")


def period_dimension(snapshots: DataFrame) -> DataFrame:
    """Build the period dimension, assigning ``date_id`` in ascending chronological order."""
    periods = snapshots.select("year", "quarter", "date").distinct()
    return assign_surrogate_keys(periods, "date_id", ["year", "quarter"]).select(
        "date_id", "date"
    )


def normalize_boundaries(boundaries: DataFrame) -> DataFrame:
    """Normalise ``neighbourhood`` and rename ``city`` to ``city_name``."""
    normalized = boundaries.withColumn(
        "neighbourhood", normalize_place_name("neighbourhood")
    )
    return normalized.withColumnRenamed("city", "city_name")


def deduplicate_boundaries(
    boundaries: DataFrame, names_per_city: bool = False
) -> DataFrame:
    """Keep the first record per neighbourhood name, or per city and name if ``names_per_city``."""
    key_columns = (
        ["city_name", "neighbourhood"] if names_per_city else ["neighbourhood"]
    )
    return first_per_key(
        normalize_boundaries(boundaries), key_columns, order=["src_order"]
    )


def assign_boundary_ids(
    boundaries: DataFrame, names_per_city: bool = False
) -> DataFrame:
    """Deduplicate the boundaries and assign ``neighbourhood_id`` in source file order."""
    deduplicated = deduplicate_boundaries(boundaries, names_per_city)
    return assign_surrogate_keys(deduplicated, "neighbourhood_id", ["src_order"])


def neighbourhood_dimension(boundaries: DataFrame, cities: DataFrame) -> DataFrame:
    """Build the neighbourhood dimension from the output of ``assign_boundary_ids``.

    Rows whose WKT cannot be parsed are kept with a null geometry.
    """
    wkt = F.col("geometry")
    parsed = boundaries.withColumns(
        {
            "neighbourhood_group": F.nullif("neighbourhood_group", F.lit("")),
            "is_multipolygon": is_multipolygon_wkt(wkt),
            "geometry": parse_wkt(wkt),
        }
    )
    return (
        replace_with_surrogate_key(parsed, cities, "city_name")
        .withColumn(
            "is_multipolygon", F.when(F.isnotnull("geometry"), F.col("is_multipolygon"))
        )
        .select(schemas.NEIGHBOURHOODS.names)
    )


def host_dimension(snapshots: DataFrame) -> DataFrame:
    """Build the host dimension, taking the name and sign-up date from each host's earliest row."""
    sort_columns = ["year", "quarter", "id"]
    hosts = snapshots.filter(F.isnotnull("host_id")).select(
        *schemas.HOST_DETAILS.names, *sort_columns
    )
    return first_per_key(hosts, ["host_id"], sort_columns).drop(*sort_columns)


def host_activity_facts(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """Build the fact table of time-varying host attributes, one row per listing and period."""
    facts = replace_with_surrogate_key(
        snapshots.withColumnRenamed("id", "listing_id"), dates, "date"
    )
    return facts.select(schemas.HOST_ACTIVITY.names)


def listing_facts(
    cleaned_snapshots: DataFrame,
    cities: DataFrame,
    property_types: DataFrame,
    room_types: DataFrame,
    dates: DataFrame,
    neighbourhoods: DataFrame,
) -> DataFrame:
    """Build the listing fact table, replacing natural keys with surrogate keys.

    Listings are inner-joined to neighbourhoods on name and city. ``unmatched_snapshots`` returns
    the rows that this join drops.
    """
    facts = replace_with_surrogate_key(
        cleaned_snapshots.withColumnRenamed("city", "city_name"), cities, "city_name"
    )
    facts = replace_with_surrogate_key(facts, property_types, "property_type")
    facts = replace_with_surrogate_key(facts, room_types, "room_type")
    facts = replace_with_surrogate_key(facts, dates, "date")
    neighbourhood_lookup = neighbourhoods.select(
        "neighbourhood_id", "neighbourhood", "city_id"
    )
    matched = facts.join(
        broadcast_if_small(neighbourhood_lookup), ["neighbourhood", "city_id"]
    )
    return conform_to_schema(matched, schemas.LISTINGS)


def unmatched_snapshots(
    snapshots: DataFrame, boundaries: DataFrame, names_per_city: bool = False
) -> DataFrame:
    """Return snapshots that match no neighbourhood on name and city, with a ``reason`` column."""
    join_keys = ["neighbourhood", "city_name"]

    def build_flag_lookup(
        df: DataFrame, key_columns: list[str], flag_column: str
    ) -> DataFrame:
        return broadcast_if_small(
            df.select(*key_columns, F.lit(True).alias(flag_column)).distinct()
        )

    normalized = normalize_boundaries(boundaries)
    deduplicated = deduplicate_boundaries(boundaries, names_per_city)
    reason = (
        F.when(F.isnull("neighbourhood"), "no_name")
        .when(F.col("in_this_city"), "name_taken")
        .when(F.col("in_any_city"), "other_city")
        .otherwise("unknown_name")
    )
    return (
        snapshots.withColumn("city_name", F.col("city"))
        .join(
            build_flag_lookup(deduplicated, join_keys, "kept"), join_keys, "left_anti"
        )
        .join(
            build_flag_lookup(normalized, join_keys, "in_this_city"), join_keys, "left"
        )
        .join(
            build_flag_lookup(normalized, ["neighbourhood"], "in_any_city"),
            "neighbourhood",
            "left",
        )
        .select("id", "date", "city", "neighbourhood", reason.alias("reason"))
    )
