"""Data quality checks for the raw input, the load and the amenity rules."""

from pyspark.sql import DataFrame, SparkSession

from staylake.plans import audits
from staylake.plans.warehouse import CALENDAR, LISTINGS, UNMATCHED
from staylake.queries.workspace import get_builder
from staylake.sources.inputs import Inputs


def bronze_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate keys in the raw listings without ingesting them."""
    inputs = Inputs(spark, data_dir)
    raw_listings = inputs.read("listings_raw")
    blocked_listings = inputs.read("blocked_listings")
    return audits.delivery_key_violations(raw_listings, blocked_listings)


def calendar_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calendar ids that are missing from the listing fact table, with the reason."""
    builder = get_builder(spark, data_dir)
    builder.tables(CALENDAR, LISTINGS)
    return audits.orphaned_calendars(builder.warehouse, builder.inputs)


def load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped at each stage between the raw file and the fact table."""
    builder = get_builder(spark, data_dir)
    builder.tables(LISTINGS, UNMATCHED)
    return audits.funnel(builder.warehouse, builder.inputs)


def uncategorized_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amenity tokens that match no rule, ranked by listing count."""
    builder = get_builder(spark, data_dir)
    rules = builder.inputs.read("amenity_rules")
    return audits.uncategorized_tokens(builder.snapshots(), rules)


def amenity_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rules are applied, which are shadowed by earlier rules and which never match."""
    builder = get_builder(spark, data_dir)
    return audits.rule_usage(builder.snapshots(), builder.inputs.read("amenity_rules"))
