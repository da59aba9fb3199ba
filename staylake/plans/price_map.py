"""Price map queries on the map mart: the neighbourhood choropleth and listing markers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.geometry import to_geojson
from staylake.functions.numeric import (
    DEFAULT_SEED,
    collection_literal,
    round_half_even,
    uniform_draw,
)
from staylake.functions.pricing import price_band, price_label
from staylake.operators.layout import repartition_before_explode
from staylake.operators.simplify import simplify_shapes
from staylake.plans.search import ALL, StayFilter

# Fraction of listings shown on a sampled map; lower for the two largest markets.
CITY_SAMPLE_FRACTIONS = {"Madrid": 0.6, "Barcelona": 0.6}
DEFAULT_SAMPLE_FRACTION = 0.9

DISPLAY_TOLERANCE_M = 0.01
# Maximum guests and nights accepted by the map's filter form.
MAX_GUESTS = 50
MAX_NIGHTS = 50
# Floating-point error can push a mean that lies on a price band boundary into the wrong band.
_MEAN_TOLERANCE = 1e-9

_MARKER_COLUMNS = [
    "id",
    "neighbourhood",
    "property_type",
    "bedrooms",
    "bathrooms",
    "listing_url",
    "picture_url",
    "latitude",
    "longitude",
    "price_float",
    "seasonal_prices",
]


def in_city_sample(
    fractions: Mapping[str, float] = CITY_SAMPLE_FRACTIONS,
    default_fraction: float = DEFAULT_SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a stratified sampling predicate, deterministic in the listing id, city and seed."""
    fraction = F.try_element_at(
        collection_literal(dict(fractions), "map<string,double>"), "city_name"
    )
    return uniform_draw("map sample", seed, "id") < F.coalesce(
        fraction, F.lit(default_fraction)
    )


def filter_map_listings(
    listings: DataFrame, filters: StayFilter, sample: bool = False
) -> DataFrame:
    matches = filters.apply(listings)
    return matches.filter(in_city_sample()) if sample else matches


def neighbourhood_choropleth(
    listings: DataFrame,
    neighbourhoods: DataFrame,
    filters: StayFilter,
    sample: bool = False,
    tolerance_m: float = DISPLAY_TOLERANCE_M,
) -> DataFrame:
    """Return every neighbourhood's simplified GeoJSON and the mean price of matching listings."""
    join_key = "neighbourhood_id"
    prices = (
        filter_map_listings(listings, filters, sample)
        .groupBy(join_key)
        .agg(F.count("*").alias("listings"), F.avg("price_float").alias("mean_price"))
    )
    return (
        neighbourhoods.select(join_key, "neighbourhood")
        .join(prices, join_key, "left")
        .join(simplify_shapes(neighbourhoods, join_key, tolerance_m), join_key, "left")
        .select(
            join_key,
            "neighbourhood",
            F.coalesce("listings", F.lit(0)).alias("listings"),
            "mean_price",
            price_band(F.col("mean_price"), _MEAN_TOLERANCE).alias("price_range"),
            to_geojson(F.col("geometry")).alias("geometry"),
        )
    )


def listing_markers(
    listings: DataFrame, filters: StayFilter, sample: bool = False
) -> DataFrame:
    """Return matching listings with the total stay price, excluding fees, and the map centre."""
    matches = filter_map_listings(listings, filters, sample)
    latitude, longitude = matches.agg(F.avg("latitude"), F.avg("longitude")).first()
    return matches.select(
        *_MARKER_COLUMNS,
        round_half_even(F.col("price_float") * F.lit(filters.nights), 2).alias(
            "total_price"
        ),
        F.lit(latitude).cast("double").alias("map_latitude"),
        F.lit(longitude).cast("double").alias("map_longitude"),
    )


def seasonal_price_labels(listings: DataFrame) -> DataFrame:
    """Explode seasonal prices into marker pop-up labels; a listing with none gets one empty row."""
    entries = F.explode_outer("seasonal_prices").alias("season", "price")
    return listings.select("id", entries).withColumn(
        "label", price_label("season", "price")
    )


def sampled_prices(listings: DataFrame) -> DataFrame:
    """Return each neighbourhood's listing count, and the count and mean of its sampled prices."""
    sampled_price = F.when(in_city_sample(), F.col("price_float"))
    return listings.groupBy("neighbourhood_id").agg(
        F.count("*").alias("listings"),
        F.count(sampled_price).alias("sampled"),
        F.avg(sampled_price).alias("mean_price"),
    )


def prices_for_every_filter(
    listings: DataFrame, max_guests: int = MAX_GUESTS, max_nights: int = MAX_NIGHTS
) -> DataFrame:
    """Compute the listing count and mean price by neighbourhood, room type, guests and nights.

    Combinations without a match are omitted. Listings are pre-aggregated by their stay length
    range, so only the partial aggregates are exploded per night.
    """
    totals = [F.sum(name).alias(name) for name in ("listings", "priced", "price_sum")]
    room_types = F.array_distinct(F.array_compact(F.array("room_type", F.lit(ALL))))
    stay_ranges = (
        listings.filter(F.col("accommodates").between(1, max_guests))
        .dropna(subset=["minimum_nights", "maximum_nights"])
        .groupBy(
            "neighbourhood_id",
            "room_type",
            F.col("accommodates").alias("guests"),
            F.greatest("minimum_nights", F.lit(1)).alias("shortest"),
            F.least("maximum_nights", F.lit(max_nights)).alias("longest"),
        )
        .agg(
            F.count("*").alias("listings"),
            F.count("price_float").alias("priced"),
            F.sum("price_float").alias("price_sum"),
        )
        .filter(F.col("shortest") <= F.col("longest"))
    )
    return (
        repartition_before_explode(stay_ranges, "neighbourhood_id", "guests")
        .withColumn("nights", F.explode(F.sequence("shortest", "longest")))
        .withColumn("room_type", F.explode(room_types))
        .groupBy("neighbourhood_id", "room_type", "guests", "nights")
        .agg(*totals)
        .withColumn("mean_price", F.try_divide("price_sum", "priced"))
        .drop("priced", "price_sum")
    )
