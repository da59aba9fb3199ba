"""Map marker clustering: grid clusters, radius-based leader clusters and dense regions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.geometry import mercator_x, mercator_y, pixels_to_metres
from staylake.operators.grid_regions import label_regions
from staylake.operators.leader_clusters import assign_leaders
from staylake.operators.lookups import prepare_lookup
from staylake.scratch import materialize

CLUSTER_PIXELS = 80
INITIAL_ZOOM = 12
MAX_CLUSTER_ZOOM = 17

_CELL_KEY = ["cell_x", "cell_y"]
_COORDINATES = ["latitude", "longitude"]


def projected_points(listings: DataFrame) -> DataFrame:
    """Add Web Mercator coordinates ``x`` and ``y``, dropping listings that cannot be projected."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    valid_listings = listings.filter(
        longitude.isNotNull() & (latitude > -90) & (latitude < 90)
    )
    return valid_listings.withColumns(
        {"x": mercator_x(longitude), "y": mercator_y(latitude)}
    )


def grid_clusters(listings: DataFrame, last_zoom: int = MAX_CLUSTER_ZOOM) -> DataFrame:
    """Return the count and centroid of each city's non-empty cells per zoom up to ``last_zoom``.

    Each cell covers four cells of the next zoom level, so listings are aggregated once at
    ``last_zoom`` and then rolled up.
    """
    parent_cell = {
        name: F.expr(f"shiftright({name}, {last_zoom} - zoom)") for name in _CELL_KEY
    }
    return (
        _cell_totals(listings, last_zoom)
        .withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(last_zoom))))
        .withColumns(parent_cell)
        .groupBy("city_name", "zoom", *_CELL_KEY)
        .agg(*_cluster_aggregates())
    )


def radius_clusters(listings: DataFrame, zoom: int = INITIAL_ZOOM) -> DataFrame:
    """Return each listing's cluster leader, with the size and centroid of its cluster."""
    points = projected_points(listings).select(
        "id", "city_name", *_COORDINATES, "x", "y"
    )
    assignments = assign_leaders(
        points, "city_name", pixels_to_metres(CLUSTER_PIXELS, zoom)
    )
    members = materialize(assignments.drop("x", "y"))
    clusters = members.groupBy("leader_id").agg(
        F.count("*").alias("cluster_size"),
        *(F.avg(name).alias(f"cluster_{name}") for name in _COORDINATES),
    )
    joined = members.join(prepare_lookup(clusters), "leader_id")
    return joined.select("id", "city_name", *clusters.columns)


def dense_regions(
    listings: DataFrame, zoom: int = 14, min_listings: int = 3
) -> DataFrame:
    """Return connected regions of cells that each contain at least ``min_listings`` listings.

    Each region is identified by its first cell.
    """
    dense_cells = materialize(
        _cell_totals(listings, zoom).filter(F.col("listings") >= min_listings)
    )
    return (
        label_regions(dense_cells, "city_name")
        .groupBy(
            "city_name", *(F.col(f"region.{name}").alias(name) for name in _CELL_KEY)
        )
        .agg(
            F.count("*").alias("cells"),
            *_cluster_aggregates(),
            F.try_divide(F.sum("price_sum"), F.sum("priced")).alias("mean_price"),
        )
    )


def _cell_totals(listings: DataFrame, zoom: int) -> DataFrame:
    cell_size = pixels_to_metres(CLUSTER_PIXELS, zoom)
    cell_keys = [
        F.floor(F.col(axis) / cell_size).alias(f"cell_{axis}") for axis in "xy"
    ]
    return (
        projected_points(listings)
        .groupBy("city_name", *cell_keys)
        .agg(
            F.count("*").alias("listings"),
            *(F.sum(name).alias(f"{name}_sum") for name in _COORDINATES),
            F.count("price_float").alias("priced"),
            F.sum("price_float").alias("price_sum"),
        )
    )


def _cluster_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up ``_cell_totals`` rows into a count and centroid."""
    listing_count = F.sum("listings")
    centroid = [
        (F.sum(f"{name}_sum") / listing_count).alias(name) for name in _COORDINATES
    ]
    return [listing_count.alias("listings"), *centroid]
