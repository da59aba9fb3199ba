"""Geometry as nested arrays, Web Mercator projection and distances to market centres.

A geometry is a multipolygon: an array of polygons, each an array of rings of
``[longitude, latitude]`` vertices. A polygon's first ring is its exterior and the rest are holes.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake import schemas
from staylake.functions.numeric import collection_literal

Centers = Mapping[str, tuple[float, float]]

# Latitude and longitude of each market's centre.
CITY_CENTERS: Centers = {
    "Barcelona": (41.3851, 2.1734),
    "Euskadi": (42.9896, -2.6189),
    "Girona": (41.9818, 2.8237),
    "Madrid": (40.4168, -3.7038),
    "Malaga": (36.7213, -4.4213),
    "Mallorca": (39.6953, 3.0176),
    "Menorca": (39.8895, 4.2642),
    "Sevilla": (37.3891, -5.9845),
    "Valencia": (39.4699, -0.3763),
}

EARTH_RADIUS_M = 6378137.0
TILE_PIXELS = 256


def _wkt_list_pattern(item_pattern: str) -> str:
    # Possessive quantifiers avoid recursion, so rings of any length can be matched.
    return rf"\({item_pattern}(?:,{item_pattern})*+\)"


_NUMBER = r"[-+]?(?:\d++\.?\d*+|\.\d++)(?:e[-+]?\d++)?"
_POLYGON = _wkt_list_pattern(_wkt_list_pattern(f"{_NUMBER} {_NUMBER}"))
_SUPPORTED_WKT_PATTERN = (
    rf"(?i)\A(?:POLYGON{_POLYGON}|MULTIPOLYGON{_wkt_list_pattern(_POLYGON)})\z"
)


def parse_wkt(wkt: Column | str) -> Column:
    """Parse a 2D WKT POLYGON or MULTIPOLYGON, returning null for any other input."""
    normalized = F.regexp_replace(
        F.trim(F.regexp_replace(wkt, r"\s+", " ")), r" ?([(),]) ?", "$1"
    )
    coords = F.regexp_replace(normalized, r"\A[A-Za-z]+\(+|\)+\z", "")

    def parse_ring(ring: Column) -> Column:
        return F.transform(
            F.split(ring, ","), lambda v: F.split(v, " ").try_cast("array<double>")
        )

    def parse_polygon(polygon: Column) -> Column:
        return F.transform(F.split(polygon, r"\),\("), parse_ring)

    return F.when(
        normalized.rlike(_SUPPORTED_WKT_PATTERN),
        F.transform(F.split(coords, r"\)\),\(\("), parse_polygon),
    )


def is_multipolygon_wkt(wkt: Column) -> Column:
    return wkt.rlike(r"(?i)\A\s*MULTIPOLYGON")


def shape_vertices(geometry: Column | str) -> Column:
    """Flatten a geometry into a single array of vertices."""
    return F.flatten(F.flatten(geometry))


def to_geojson_struct(geometry: Column) -> Column:
    """Convert a geometry to a GeoJSON MultiPolygon struct."""
    geojson = F.struct(
        F.lit("MultiPolygon").alias("type"), geometry.alias("coordinates")
    )
    return F.when(geometry.isNotNull(), geojson)


def to_geojson(geometry: Column) -> Column:
    return F.to_json(to_geojson_struct(geometry))


def from_geojson(geojson: Column | str) -> Column:
    """Parse a GeoJSON MultiPolygon string into a geometry."""
    return F.from_json(geojson, schemas.build_schema(coordinates=schemas.GEOMETRY))[
        "coordinates"
    ]


def mercator_x(longitude: Column) -> Column:
    return F.radians(longitude) * EARTH_RADIUS_M


def mercator_y(latitude: Column) -> Column:
    """Return the Web Mercator northing in metres, or null where undefined (|latitude| >= 90)."""
    northing = F.ln(F.tan(F.radians(latitude) / 2 + math.pi / 4)) * EARTH_RADIUS_M
    return F.when(F.abs(latitude) < 90, northing)


def mercator_longitude(x: Column) -> Column:
    return F.degrees(x / EARTH_RADIUS_M)


def mercator_latitude(y: Column) -> Column:
    return F.degrees(F.atan(F.exp(y / EARTH_RADIUS_M)) * 2 - math.pi / 2)


def pixels_to_metres(pixels: float, zoom: int) -> float:
    """Convert screen pixels to projected metres at the given zoom level."""
    return pixels * 2 * math.pi * EARTH_RADIUS_M / (TILE_PIXELS * 2**zoom)


def distance_to_center(centers: Centers = CITY_CENTERS) -> Column:
    """Compute the distance from ``latitude`` and ``longitude`` to the centre of ``city_name``.

    This model feature is a Euclidean distance in degrees, or null if the city has no known centre.
    """
    center = F.try_element_at(
        collection_literal(dict(centers), "map<string,array<double>>"), "city_name"
    )
    return F.hypot(F.col("latitude") - center[0], F.col("longitude") - center[1])
