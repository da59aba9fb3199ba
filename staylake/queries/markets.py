"""Reports on neighbourhoods, markets and hosts."""

from pyspark.sql import DataFrame, SparkSession

from staylake.plans import comparisons, markets, neighbourhoods
from staylake.plans.warehouse import (
    EARNINGS_MART,
    HOST_ACTIVITY,
    HOST_DETAILS,
    LISTINGS,
    MAP_MART,
    SEARCH_MART,
)
from staylake.queries.workspace import get_builder, get_table


def neighbourhood_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbourhood's typical listing and mean price with a 95% confidence interval."""
    return neighbourhoods.profiles(get_table(spark, data_dir, EARNINGS_MART))


def neighbourhood_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighbourhood's centroid and its distance to the market centre."""
    return neighbourhoods.centroids(get_table(spark, data_dir, EARNINGS_MART))


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the prices in each neighbourhood."""
    return neighbourhoods.price_boxes(get_table(spark, data_dir, EARNINGS_MART))


def approx_neighbourhood_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles and distinct host counts per neighbourhood over all periods."""
    return neighbourhoods.sketched_history(get_table(spark, data_dir, LISTINGS))


def neighbourhood_amenity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing counts and prices per neighbourhood and amenity category."""
    builder = get_builder(spark, data_dir)
    rules = builder.inputs.read("amenity_rules")
    return neighbourhoods.amenity_coverage(builder.table(MAP_MART), rules)


def observed_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each existing listing's earnings from its observed prices and occupancy."""
    return markets.listing_earnings(get_table(spark, data_dir, EARNINGS_MART))


def best_neighbourhoods_to_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighbourhoods by host earnings within each city and room type."""
    return markets.neighbourhood_ranking(get_table(spark, data_dir, EARNINGS_MART))


def seasonal_market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report seasonal price and occupancy trends per city and room type."""
    return markets.seasonal_trends(get_table(spark, data_dir, EARNINGS_MART))


def price_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share and rating of each price band per city and season."""
    return markets.band_mix(get_table(spark, data_dir, SEARCH_MART))


def host_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each host's portfolio and market share per period."""
    tables = get_builder(spark, data_dir).tables(LISTINGS, HOST_DETAILS, HOST_ACTIVITY)
    return markets.portfolios(*tables)


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's price change between consecutive snapshots."""
    return markets.price_changes(get_table(spark, data_dir, LISTINGS))


def best_value_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Pareto frontier on price and rating among comparable offers.

    Dominated offers are returned with a better alternative.
    """
    return comparisons.value_for_money(get_table(spark, data_dir, SEARCH_MART))


def nearest_competitors(
    spark: SparkSession, data_dir: str, count: int = comparisons.NUM_COMPETITORS
) -> DataFrame:
    """Find each listing's nearest comparable listings per season, with their prices."""
    return comparisons.closest_competitors(
        get_table(spark, data_dir, EARNINGS_MART), count
    )
