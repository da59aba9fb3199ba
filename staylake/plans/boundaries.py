"""Neighbourhood geometry jobs: statistics, projection, simplification and spatial joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions import geometry
from staylake.operators.layout import repartition_before_explode
from staylake.operators.point_in_polygon import locate_points
from staylake.operators.simplify import explode_rings, vertex_keep_mask
from staylake.plans.silver import normalize_boundaries

_RING_KEY = ["neighbourhood_id", "polygon_no", "ring_no"]


def with_geometry_stats(shapes: DataFrame) -> DataFrame:
    """Add the polygon, ring and vertex counts and the bounding box of each ``geometry``."""
    vertices = geometry.shape_vertices("geometry")
    longitudes = F.transform(vertices, lambda vertex: vertex[0])
    latitudes = F.transform(vertices, lambda vertex: vertex[1])
    return shapes.withColumns(
        {
            "polygons": F.array_size("geometry"),
            "rings": F.array_size(F.flatten("geometry")),
            "vertices": F.array_size(vertices),
            "min_longitude": F.array_min(longitudes),
            "min_latitude": F.array_min(latitudes),
            "max_longitude": F.array_max(longitudes),
            "max_latitude": F.array_max(latitudes),
        }
    )


def projected_vertices(neighbourhoods: DataFrame) -> DataFrame:
    """Return each vertex in degrees, in Web Mercator metres, and projected back to degrees."""
    return (
        _explode_vertices(explode_rings(neighbourhoods, ["neighbourhood_id"]))
        .select(*_RING_KEY, *_vertex_columns())
        .withColumn("x", geometry.mercator_x(F.col("longitude")))
        .withColumn("y", geometry.mercator_y(F.col("latitude")))
        .withColumn("longitude_back", geometry.mercator_longitude(F.col("x")))
        .withColumn("latitude_back", geometry.mercator_latitude(F.col("y")))
    )


def flag_retained_vertices(
    neighbourhoods: DataFrame, tolerances_m: Sequence[float]
) -> DataFrame:
    """Flag whether each vertex is ``kept`` after simplification at each tolerance."""
    rings = (
        explode_rings(neighbourhoods, ["neighbourhood_id"])
        .withColumn(
            "tolerance_m", F.explode(F.lit([float(metres) for metres in tolerances_m]))
        )
        .withColumn("kept", vertex_keep_mask("ring", F.col("tolerance_m")))
    )
    is_kept = F.get("kept", "index").alias("kept")
    return _explode_vertices(rings).select(
        "tolerance_m", *_RING_KEY, *_vertex_columns(), is_kept
    )


def located_snapshots(snapshots: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Find the boundary containing each snapshot and check it against the reported neighbourhood.

    All boundary records in the snapshot's city are candidates, including those whose name was
    assigned to another city. Where shapes overlap, the first record in source order is used.
    """
    shapes = normalize_boundaries(
        repartition_before_explode(boundaries, "src_order")
    ).select(
        F.col("city_name").alias("city"),
        F.struct("src_order", F.col("neighbourhood").alias("name")).alias("boundary"),
        geometry.parse_wkt("geometry").alias("geometry"),
    )
    points = snapshots.select(
        "id", "date", "city", "neighbourhood", "latitude", "longitude"
    )
    boundary_name = F.col("boundary.name")
    outcome = (
        F.when(F.isnull("latitude") | F.isnull("longitude"), "no_point")
        .when(F.isnull("boundary"), "outside")
        .when(boundary_name == F.col("neighbourhood"), "agrees")
        .otherwise("differs")
    )
    return locate_points(points, shapes, region="city", label="boundary").select(
        "id",
        "date",
        "boundary.src_order",
        boundary_name.alias("located_neighbourhood"),
        outcome.alias("outcome"),
    )


def _explode_vertices(rings: DataFrame) -> DataFrame:
    return rings.select("*", F.posexplode("ring").alias("index", "vertex"))


def _vertex_columns() -> list[Column]:
    return [
        (F.col("index") + 1).alias("vertex_no"),
        F.col("vertex")[0].alias("longitude"),
        F.col("vertex")[1].alias("latitude"),
    ]
