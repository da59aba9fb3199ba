"""Queries that read the warehouse tables, building them first if needed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.json_text import maps_as_json
from staylake.plans import silver
from staylake.plans import warehouse as tables
from staylake.plans.boundaries import with_geometry_stats
from staylake.plans.warehouse import Warehouse, publish_table
from staylake.queries.workspace import get_builder, get_table
from staylake.scratch import scratch_path
from staylake.sources.boundary_csv import read_boundary_csv, write_boundary_csv

BRONZE_SUMMARY_COLUMNS = ["id", "quarter", "year", "city", "host_id", "last_scraped"]


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of the snapshots ingested into bronze."""
    bronze = get_table(spark, data_dir, tables.BRONZE)
    return bronze.select(
        *BRONZE_SUMMARY_COLUMNS, "name", "price", "review_scores_rating"
    )


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct quarantined rows with their occurrence count and rejection reason."""
    rejected = get_builder(spark, data_dir).bronze().quarantine()
    return rejected.select(*BRONZE_SUMMARY_COLUMNS, "price", "copies", "reason")


def silver_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar day counts with a numeric availability flag."""
    return get_table(spark, data_dir, tables.CALENDAR)


def silver_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and values of the city, property type and room type dimensions."""
    table_names = {
        "city": tables.CITIES,
        "property_type": tables.PROPERTY_TYPES,
        "room_type": tables.ROOM_TYPES,
    }
    dimensions = get_builder(spark, data_dir).tables(*table_names.values())
    labelled = (
        df.select(F.lit(label), "*") for label, df in zip(table_names, dimensions)
    )
    return reduce(DataFrame.union, labelled).toDF("dimension", "id", "value")


def silver_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period dimension, with keys assigned in chronological order."""
    return get_table(spark, data_dir, tables.DATES)


def silver_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the neighbourhood dimension from CSV, the format the boundaries are published in.

    Each geometry is replaced by its polygon, ring and vertex counts.
    """
    shared_builder = get_builder(spark, data_dir)
    temp_warehouse = Warehouse(spark, scratch_path(spark, "boundaries"))
    csv_path = f"{temp_warehouse.root}/boundaries.csv"
    write_boundary_csv(shared_builder.inputs.read("boundaries_raw"), csv_path)
    boundaries = silver.assign_boundary_ids(read_boundary_csv(spark, csv_path))
    dimension = silver.neighbourhood_dimension(
        boundaries, shared_builder.table(tables.CITIES)
    )
    publish_table(
        temp_warehouse,
        tables.NEIGHBOURHOODS,
        dimension,
        parent_table=shared_builder.table,
    )

    neighbourhoods = temp_warehouse.table(tables.NEIGHBOURHOODS)
    attribute_columns = neighbourhoods.drop("geometry").columns
    return with_geometry_stats(neighbourhoods).select(
        *attribute_columns, "polygons", "rings", "vertices"
    )


def silver_host_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host dimension: one row of static attributes per host."""
    return get_table(spark, data_dir, tables.HOST_DETAILS)


def silver_host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-varying host attributes per listing and period."""
    return get_table(spark, data_dir, tables.HOST_ACTIVITY)


def silver_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing fact table of the star schema."""
    return maps_as_json(get_table(spark, data_dir, tables.LISTINGS))


def unmatched_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots excluded from the fact table for matching no boundary, with the reason."""
    return get_table(spark, data_dir, tables.UNMATCHED)


def gold_listings_aggregated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map mart: one row per listing."""
    return maps_as_json(get_table(spark, data_dir, tables.MAP_MART))


def gold_earnings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earnings mart: host flags and day counts per listing and season."""
    return maps_as_json(get_table(spark, data_dir, tables.EARNINGS_MART))


def gold_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search mart: text fields, host profile and price band per listing and season."""
    return maps_as_json(get_table(spark, data_dir, tables.SEARCH_MART))


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full warehouse and return the row count of each bronze, silver and gold table."""
    builder = get_builder(spark, data_dir)
    builder.build()
    return builder.warehouse.row_counts()
