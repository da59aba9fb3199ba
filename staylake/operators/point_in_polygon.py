"""Point-in-polygon spatial join, implemented as an equi-join on grid cells.

Each region gets a grid over the extent of its shapes. A cell indexes the polygons whose bounding
box overlaps it, keeping only the edges that cross the cell's row. Each point is joined to its cell
and tested by ray casting to the east, so it is never compared with distant polygons or whole rings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.operators.layout import repartition_before_explode
from staylake.operators.lookups import prepare_lookup
from staylake.operators.simplify import explode_rings
from staylake.scratch import materialize

# Grid cells per ring along each axis, assuming sqrt(ring count) rings per side.
_CELLS_PER_RING = 4


def locate_points(
    points: DataFrame, shapes: DataFrame, region: str, label: str
) -> DataFrame:
    """Assign each point the lowest ``label`` among the shapes in its ``region`` that contain it.

    ``points`` must have ``longitude`` and ``latitude`` columns, and ``shapes`` a ``geometry``
    column. The label is null if no shape contains the point.
    """
    rings = materialize(_rings_with_bbox(shapes, region, label))
    grids = prepare_lookup(_region_grids(rings, region))
    index = prepare_lookup(_cell_index(rings.join(grids, region), region, label))

    x, y = F.col("longitude"), F.col("latitude")

    def crosses_ray(edge: Column) -> Column:
        slope = F.try_divide(edge["x2"] - edge["x1"], edge["y2"] - edge["y1"])
        return ((edge["y1"] > y) != (edge["y2"] > y)) & (
            x < edge["x1"] + (y - edge["y1"]) * slope
        )

    def contains_point(polygon: Column) -> Column:
        enclosing_rings = F.filter(
            polygon["rings"],
            lambda ring: F.size(F.filter(ring["edges"], crosses_ray)) % 2 == 1,
        )
        return enclosing_rings["ring_no"] == F.array(F.lit(1))

    return (
        points.join(grids, region, "left")
        .withColumns({"_column": _grid_column(x), "_row": _grid_row(y)})
        .join(index, [region, "_column", "_row"], "left")
        .withColumn(label, F.array_min(F.filter("_polygons", contains_point)[label]))
        .select(*points.columns, label)
    )


def _grid_column(x: Column) -> Column:
    return F.floor((x - F.col("_grid.west")) / F.col("_grid.width"))


def _grid_row(y: Column) -> Column:
    return F.floor((y - F.col("_grid.south")) / F.col("_grid.height"))


def _rings_with_bbox(shapes: DataFrame, region: str, label: str) -> DataFrame:
    """Return one row per ring with its coordinate arrays and bounding box."""
    return (
        explode_rings(shapes, [region, label])
        .withColumns(
            {
                "xs": F.transform("ring", lambda vertex: vertex[0]),
                "ys": F.transform("ring", lambda vertex: vertex[1]),
            }
        )
        .withColumns(
            {
                "west": F.array_min("xs"),
                "east": F.array_max("xs"),
                "south": F.array_min("ys"),
                "north": F.array_max("ys"),
            }
        )
        .drop("ring")
    )


def _region_grids(rings: DataFrame, region: str) -> DataFrame:
    """Compute each region's grid origin (south-west corner) and cell size."""
    cells_per_axis = F.ceil(F.sqrt(F.count("*")) * _CELLS_PER_RING)

    def cell_size(min_col: str, max_col: str) -> Column:
        return F.greatest(
            (F.max(max_col) - F.min(min_col)) / cells_per_axis, F.lit(1e-9)
        )

    grid = F.struct(
        F.min("west").alias("west"),
        F.min("south").alias("south"),
        cell_size("west", "east").alias("width"),
        cell_size("south", "north").alias("height"),
    )
    return rings.groupBy(region).agg(grid.alias("_grid"))


def _cell_index(rings: DataFrame, region: str, label: str) -> DataFrame:
    """Index polygons and their rings by cell, keeping only the edges that cross the cell's row."""

    def build_edge(x: Column, index: Column) -> Column:
        next_index = (index + 1) % F.size("xs")
        return F.struct(
            x.alias("x1"),
            F.get("ys", index).alias("y1"),
            F.get("xs", next_index).alias("x2"),
            F.get("ys", next_index).alias("y2"),
        )

    polygon_key = [region, "_row", label, "polygon_no"]
    rows_crossed = F.sequence(_grid_row(F.col("edge.y1")), _grid_row(F.col("edge.y2")))
    edges = (
        rings.withColumns(
            {side: _grid_column(F.col(side)) for side in ("west", "east")}
        )
        .withColumn("edge", F.explode(F.transform("xs", build_edge)))
        .withColumn("_row", F.explode(rows_crossed))
    )
    return (
        repartition_before_explode(edges, region, "_row")
        .groupBy(*polygon_key, "ring_no", "west", "east")
        .agg(F.collect_list("edge").alias("edges"))
        .withColumn("_column", F.explode(F.sequence("west", "east")))
        .groupBy(*polygon_key, "_column")
        .agg(F.collect_list(F.struct("ring_no", "edges")).alias("rings"))
        .groupBy(region, "_row", "_column")
        .agg(F.collect_list(F.struct(label, "rings")).alias("_polygons"))
    )
