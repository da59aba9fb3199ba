"""Distributed greedy leader clustering of 2D points, equivalent to the sequential algorithm.

Within a region, points are processed by descending ``id``. A point leads a new cluster unless an
earlier leader lies strictly within the radius, in which case it joins the nearest earlier leader.

The algorithm runs in passes over tiles of radius-sized cells. Each task processes the unassigned
points of its tile and a surrounding halo in order. If a point might depend on one outside the
task's input, its cell is marked unresolved; only leaders unaffected by such cells are confirmed.
Points covered by confirmed leaders are removed, and the next pass handles the rest. The unassigned
point with the highest id is always confirmed, and each pass resolves a chain of dependent points
across a whole tile.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.numeric import collection_literal
from staylake.operators.lookups import prepare_lookup
from staylake.scratch import materialize

logger = logging.getLogger(__name__)

_CELL_COLUMNS = ["cell_x", "cell_y"]
_TILE_COLUMNS = ["tile_x", "tile_y"]
_NEIGHBOURHOOD_OFFSETS = list(product((-1, 0, 1), repeat=2))
# Cells are slightly wider than the radius so that rounding cannot put close points two cells apart.
_CELL_MARGIN = 1 + 1e-9


@dataclass(frozen=True)
class TilingConfig:
    """Settings for partitioning the work into tiles. They never affect the result.

    Each task processes a square tile ``tile_cells`` wide, plus ``halo_cells`` (at least 1) on every
    side. It receives the top ``points_per_cell`` unassigned points of each cell by id; the rest are
    deferred to a later pass.
    """

    tile_cells: int = 8
    halo_cells: int = 4
    points_per_cell: int = 16_384


def assign_leaders(
    points: DataFrame, region: str, radius: float, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Add ``leader_id`` to points with a unique ``id`` and coordinates ``x`` and ``y``.

    Ties between equidistant leaders go to the higher id.
    """
    cells = {
        f"cell_{axis}": F.floor(F.col(axis) / (radius * _CELL_MARGIN)) for axis in "xy"
    }
    with_cells = points.withColumns(cells)
    # Among points with identical coordinates, only the highest id can be a leader.
    deduplicated = with_cells.groupBy(region, *_CELL_COLUMNS, "x", "y").agg(
        F.max("id").alias("id")
    )
    leaders = _find_leaders(materialize(deduplicated), region, radius, tiling)

    earlier_leaders = F.filter("nearby", lambda leader: leader["id"] >= F.col("id"))
    scored_leaders = F.transform(
        earlier_leaders,
        lambda leader: F.struct(
            (-_distance(leader)).alias("closeness"), leader["id"].alias("id")
        ),
    )
    return (
        _with_nearby_leaders(with_cells, leaders, region)
        .withColumn("leader_id", F.array_max(scored_leaders)["id"])
        .select(*points.columns, "leader_id")
    )


def _find_leaders(
    unassigned: DataFrame, region: str, radius: float, tiling: TilingConfig
) -> DataFrame:
    def process_tile(key: tuple, points: pa.Table) -> pa.Table:
        tile = [coordinate.as_py() for coordinate in key[1:]]
        indices = np.fromiter(
            _find_confirmed_leaders(points, tile, radius, tiling), np.int64
        )
        return points.take(indices).drop_columns(_TILE_COLUMNS)

    is_covered = F.exists(
        "nearby",
        lambda leader: (leader["id"] == F.col("id")) | (_distance(leader) < radius),
    )
    leaders_by_pass = []
    while not leaders_by_pass or not unassigned.isEmpty():
        tiled = _replicate_to_tiles(
            _top_points_per_cell(unassigned, region, tiling), tiling
        )
        leaders = tiled.groupBy(region, *_TILE_COLUMNS).applyInArrow(
            process_tile, unassigned.schema
        )
        leaders_by_pass.append(materialize(leaders.distinct()))
        with_leaders = _with_nearby_leaders(unassigned, leaders_by_pass[-1], region)
        remaining = with_leaders.filter(F.isnull("nearby") | ~is_covered)
        unassigned = materialize(remaining.select(unassigned.columns))
    logger.info("Found all leaders in %d passes", len(leaders_by_pass))
    return reduce(DataFrame.union, leaders_by_pass)


def _top_points_per_cell(
    points: DataFrame, region: str, tiling: TilingConfig
) -> DataFrame:
    """Return each cell's top ``points_per_cell`` points by id. A salted first pass limits skew."""

    def top_n(df: DataFrame, *salt: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(region, *_CELL_COLUMNS, *salt).orderBy(F.desc("id"))
        )
        ranked = df.withColumn("place", rank)
        return ranked.filter(F.col("place") <= tiling.points_per_cell).drop("place")

    num_salts = points.sparkSession.sparkContext.defaultParallelism
    return top_n(top_n(points, F.pmod(F.hash("id"), num_salts)))


def _replicate_to_tiles(points: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Replicate each point to its own tile and every tile whose halo contains it."""
    for cell_col, tile_col in zip(_CELL_COLUMNS, _TILE_COLUMNS):
        cell_decimal = F.col(cell_col).cast("decimal(20)")
        first, last = (
            F.floor((cell_decimal + sign * tiling.halo_cells) / tiling.tile_cells).cast(
                "long"
            )
            for sign in (-1, 1)
        )
        points = points.withColumn(tile_col, F.explode(F.sequence(first, last)))
    return points


def _distance(other: Column) -> Column:
    return F.hypot(other["x"] - F.col("x"), other["y"] - F.col("y"))


def _replicate_to_neighbour_cells(df: DataFrame) -> DataFrame:
    """Replicate each row to its own cell and the eight adjacent cells."""
    offset = F.col("step")
    return (
        df.withColumn(
            "step",
            F.explode(collection_literal(_NEIGHBOURHOOD_OFFSETS, "array<array<int>>")),
        )
        .withColumns(
            {
                name: F.try_add(name, offset[axis])
                for axis, name in enumerate(_CELL_COLUMNS)
            }
        )
        .drop("step")
    )


def _with_nearby_leaders(
    points: DataFrame, leaders: DataFrame, region: str
) -> DataFrame:
    """Add a ``nearby`` array of the leaders in each point's 3x3 cell neighbourhood.

    Leaders are at least one radius apart, so the array stays small.
    """
    nearby = F.collect_list(F.struct("id", "x", "y")).alias("nearby")
    per_cell = (
        _replicate_to_neighbour_cells(leaders)
        .groupBy(region, *_CELL_COLUMNS)
        .agg(nearby)
    )
    return points.join(prepare_lookup(per_cell), [region, *_CELL_COLUMNS], "left")


def _find_confirmed_leaders(
    points: pa.Table, tile: list[int], radius: float, tiling: TilingConfig
) -> Iterator[int]:
    """Yield indices of rows in a tile and its halo that are leaders regardless of unseen points."""
    ids, x, y, *cells = (
        points[name].to_numpy() for name in ("id", "x", "y", *_CELL_COLUMNS)
    )
    order = np.lexsort((~ids, *cells))
    splits = np.flatnonzero(np.diff(cells[0][order]) | np.diff(cells[1][order])) + 1
    pending = {
        tuple(axis.item(rows[0]) for axis in cells): rows
        for rows in np.split(order, splits)
    }
    # A cell at the limit may be truncated, so it becomes unresolved once its last id is reached.
    limit = tiling.points_per_cell
    cutoff_rows = {
        cell: rows[-1] for cell, rows in pending.items() if len(rows) >= limit
    }
    origin = [coord * tiling.tile_cells - tiling.halo_cells for coord in tile]
    max_offset = tiling.tile_cells + 2 * tiling.halo_cells - 1

    def next_id(cell: tuple[int, int]) -> int:
        return ids[pending[cell][0] if len(pending[cell]) else cutoff_rows[cell]]

    unresolved = set()
    while pending:
        cell = max(pending, key=next_id)
        neighbourhood = [
            (cell[0] + dx, cell[1] + dy) for dx, dy in _NEIGHBOURHOOD_OFFSETS
        ]
        on_boundary = any(
            coord - start in (0, max_offset) for coord, start in zip(cell, origin)
        )
        if (
            on_boundary
            or not len(pending[cell])
            or not unresolved.isdisjoint(neighbourhood)
        ):
            unresolved.add(cell)
            del pending[cell]
            continue
        leader, pending[cell] = pending[cell][0], pending[cell][1:]
        yield leader
        for neighbour in filter(pending.__contains__, neighbourhood):
            rows = pending[neighbour]
            pending[neighbour] = rows[
                ~(np.hypot(x[rows] - x[leader], y[rows] - y[leader]) < radius)
            ]
            if not len(pending[neighbour]) and neighbour not in cutoff_rows:
                del pending[neighbour]
