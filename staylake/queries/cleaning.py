"""Queries for the full bronze snapshot cleaning pipeline and its individual steps."""

from pyspark.sql import DataFrame, SparkSession

from staylake.functions.json_text import maps_as_json
from staylake.operators.amenities import Categorizer
from staylake.operators.imputation import approximate_group_medians
from staylake.plans import cleaning
from staylake.plans.audits import approx_price_bounds
from staylake.plans.availability import calendar_counts, seasonal_availability
from staylake.plans.bronze import KEY
from staylake.queries.workspace import get_builder
from staylake.sources.inputs import Inputs


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return priced snapshots with parsed fields, amenities and imputed room counts and prices."""
    return maps_as_json(get_builder(spark, data_dir).cleaned())


def parse_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's cleaned text, season, period, host fields and missing-value flags."""
    text_columns = ["name", "description", "neighbourhood"]
    host_columns = ["host_since", "host_response_time", "host_is_superhost"]
    snapshots = get_builder(spark, data_dir).snapshots()
    return snapshots.select(
        "id", "date", "season", *text_columns, *host_columns, "review_missing"
    )


def impute_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing bedroom and bathroom counts with the median for the same guest count."""
    snapshots = get_builder(spark, data_dir).snapshots()
    imputed = cleaning.impute_room_counts(snapshots, cleaning.room_medians(snapshots))
    flag_columns = [f"{column}_imputed" for column in cleaning.ROOM_COLUMNS]
    return imputed.select(*KEY, "accommodates", *cleaning.ROOM_COLUMNS, *flag_columns)


def replace_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price before and after replacing outliers with the median."""
    snapshots = get_builder(spark, data_dir).snapshots()
    imputed = cleaning.impute_price_outliers(
        snapshots, cleaning.price_fences(snapshots)
    )
    return imputed.select(*KEY, "parsed_price", "price_float", "replaced")


def categorize_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the amenity lists into one row per token, with its position and category."""
    builder = get_builder(spark, data_dir)
    categorizer = Categorizer(builder.inputs.read("amenity_rules"))
    return categorizer.token_rows(builder.snapshots(), keep=KEY)


def availability_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unavailable days, available days and occupancy per listing and season."""
    calendar = calendar_counts(Inputs(spark, data_dir).read("calendar_raw"))
    return seasonal_availability(calendar).drop("calendar_rows")


def approx_price_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price outlier bounds with a single-pass sketch and count the outliers."""
    return approx_price_bounds(get_builder(spark, data_dir).snapshots())


def approx_room_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median room counts per guest count with single-pass sketches."""
    snapshots = get_builder(spark, data_dir).snapshots()
    return approximate_group_medians(
        snapshots, cleaning.ROOM_COLUMNS, by="accommodates"
    )
