"""Listing search queries."""

from pyspark.sql import DataFrame, SparkSession

from staylake.plans import search
from staylake.plans.search_requests import process_search_requests
from staylake.plans.warehouse import (
    CITIES,
    LISTINGS,
    NEIGHBOURHOODS,
    ROOM_TYPES,
    SEARCH_MART,
)
from staylake.queries.workspace import get_builder, get_table

FAMILY_STAY = search.StayFilter(
    city_name="Madrid",
    room_type="Entire home/apt",
    price_range="Moderate ($100-$200)",
    guests=4,
    nights=3,
)


def search_listings(
    spark: SparkSession,
    data_dir: str,
    wanted: search.StayFilter = FAMILY_STAY,
    sort_by: str | None = "price",
) -> DataFrame:
    """Return all offers that match the search filters, ranked and with a price quote."""
    return search.search_offers(
        get_table(spark, data_dir, SEARCH_MART), wanted, sort_by
    )


def paginate_results(
    spark: SparkSession,
    data_dir: str,
    wanted: search.StayFilter = search.StayFilter(guests=2, nights=3),
    sort_by: str | None = "rating",
    offset: int = 10,
    size: int = 10,
) -> DataFrame:
    """Return one page of results, by default the second page of top-rated stays for two guests."""
    return search.search_page(
        get_table(spark, data_dir, SEARCH_MART), wanted, sort_by, offset, size
    )


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of results for each row of ``search_requests``."""
    builder = get_builder(spark, data_dir)
    return process_search_requests(
        builder.table(SEARCH_MART), builder.inputs.read("search_requests")
    )


def search_by_amenities(
    spark: SparkSession,
    data_dir: str,
    words: tuple[str, ...] = ("wireless", "terrace"),
    min_bedrooms: int = 2,
    nights: int = 5,
    budget: float = 1000,
) -> DataFrame:
    """Return offers within budget that match the amenity keywords, ranked per city and season."""
    offers = get_table(spark, data_dir, SEARCH_MART)
    return search.search_with_amenities(offers, words, min_bedrooms, nights, budget)


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facet values for the search and map forms, in display order."""
    tables = get_builder(spark, data_dir).tables(
        CITIES, ROOM_TYPES, LISTINGS, SEARCH_MART
    )
    return search.form_choices(*tables)


def city_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each city's neighbourhoods with their ids."""
    tables = get_builder(spark, data_dir).tables(NEIGHBOURHOODS, CITIES)
    return search.neighbourhoods_by_city(*tables)


def listing_amenity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's amenities as one display row per category."""
    return search.amenity_display_rows(get_table(spark, data_dir, SEARCH_MART))
