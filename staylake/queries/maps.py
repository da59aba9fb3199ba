"""Queries for the price map, listing markers and boundary geometries."""

from pyspark.sql import DataFrame, SparkSession

from staylake.functions.json_text import maps_as_json
from staylake.plans import boundaries, marker_clusters, price_map
from staylake.plans.search import StayFilter
from staylake.plans.warehouse import MAP_MART, NEIGHBOURHOODS
from staylake.queries.workspace import get_builder, get_table

MADRID_FOR_FOUR = StayFilter(city_name="Madrid", guests=4, nights=3)
COARSE_TOLERANCE_M = 50


def price_hotspots(
    spark: SparkSession,
    data_dir: str,
    wanted: StayFilter = MADRID_FOR_FOUR,
    sample: bool = False,
) -> DataFrame:
    """Return each neighbourhood's geometry with the mean price and band of matching listings."""
    listings, neighbourhoods = get_builder(spark, data_dir).tables(
        MAP_MART, NEIGHBOURHOODS
    )
    return price_map.neighbourhood_choropleth(listings, neighbourhoods, wanted, sample)


def hotspot_markers(
    spark: SparkSession,
    data_dir: str,
    wanted: StayFilter = MADRID_FOR_FOUR,
    sample: bool = False,
) -> DataFrame:
    """Return a map marker with the price of the stay for each listing that matches the filter."""
    listings = get_table(spark, data_dir, MAP_MART)
    return maps_as_json(price_map.listing_markers(listings, wanted, sample))


def seasonal_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's seasonal prices as labelled rows."""
    return price_map.seasonal_price_labels(get_table(spark, data_dir, MAP_MART))


def sample_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic sample used to limit the number of listings on the map."""
    sample = get_table(spark, data_dir, MAP_MART).filter(price_map.in_city_sample())
    return sample.select("id", "city_name", "neighbourhood_id", "price_float")


def sampled_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each neighbourhood's mean price from the map's sample."""
    return price_map.sampled_prices(get_table(spark, data_dir, MAP_MART))


def price_map_all_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price map for every combination of room type, guest count and length of stay."""
    return price_map.prices_for_every_filter(get_table(spark, data_dir, MAP_MART))


def cluster_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster markers into grid cells at every zoom level."""
    return marker_clusters.grid_clusters(get_table(spark, data_dir, MAP_MART))


def radius_marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster markers within a radius of leader markers at the map's initial zoom level."""
    return marker_clusters.radius_clusters(get_table(spark, data_dir, MAP_MART))


def dense_listing_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of high listing density, ignoring neighbourhood boundaries."""
    return marker_clusters.dense_regions(get_table(spark, data_dir, MAP_MART))


def reproject_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every boundary vertex to Web Mercator and back."""
    return boundaries.projected_vertices(get_table(spark, data_dir, NEIGHBOURHOODS))


def simplify_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the vertices retained by simplification at the display and coarse tolerances."""
    tolerances = [price_map.DISPLAY_TOLERANCE_M, COARSE_TOLERANCE_M]
    return boundaries.flag_retained_vertices(
        get_table(spark, data_dir, NEIGHBOURHOODS), tolerances
    )


def locate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the boundary that contains each snapshot with its declared neighbourhood."""
    builder = get_builder(spark, data_dir)
    raw_boundaries = builder.inputs.read("boundaries_raw")
    return boundaries.located_snapshots(builder.snapshots(), raw_boundaries)
