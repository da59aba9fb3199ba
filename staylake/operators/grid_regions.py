"""Connected-component labelling of grid cells by hierarchical tile merging.

Links between adjacent cells are first merged within small tiles. The remaining links cross tile
boundaries and now connect whole components; they are merged within tiles sixteen times as wide.
Each tile is processed independently, and the number of passes is logarithmic in the grid width,
regardless of a region's shape.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.numeric import collection_literal
from staylake.operators.lookups import prepare_lookup
from staylake.scratch import materialize

INITIAL_TILE_CELLS = 256
_TILE_GROWTH = 16
# Half of the eight neighbours, so that each adjacent pair is linked once.
_FORWARD_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def label_regions(
    cells: DataFrame, area_col: str, tile_cells: int = INITIAL_TILE_CELLS
) -> DataFrame:
    """Add ``region``, the minimum ``(cell_x, cell_y)`` in each cell's connected component.

    Two cells in the same area are connected if they share a side or a corner. ``cells`` must be
    distinct, and should be materialized because it is read several times.
    """
    labelled = cells.withColumn("region", F.struct("cell_x", "cell_y"))
    links = _links(labelled.select(area_col, "region"), area_col)

    while True:
        same_tile = _tile_index("a", tile_cells) == _tile_index("b", tile_cells)
        label_mapping = prepare_lookup(
            links.filter(same_tile)
            .withColumn("tile", _tile_index("a", tile_cells))
            .groupBy(area_col, "tile")
            .applyInArrow(_merge_links, links.schema)
        )
        labelled = _relabel(labelled, "region", label_mapping, area_col)
        cross_tile_links = links.filter(~same_tile)
        for endpoint in ("a", "b"):
            cross_tile_links = _relabel(
                cross_tile_links, endpoint, label_mapping, area_col
            )
        links = materialize(cross_tile_links.select(area_col, "a", "b").distinct())
        if links.isEmpty():
            return labelled.select(*cells.columns, "region")
        tile_cells *= _TILE_GROWTH


def _links(cells: DataFrame, area_col: str) -> DataFrame:
    """Return the edge list of adjacent cells, with endpoints ``a`` and ``b``."""
    offset = F.explode(
        collection_literal(_FORWARD_NEIGHBOUR_OFFSETS, "array<array<int>>")
    )
    neighbour = F.struct(
        F.try_add("a.cell_x", F.col("step")[0]).alias("cell_x"),
        F.try_add("a.cell_y", F.col("step")[1]).alias("cell_y"),
    )
    return (
        cells.toDF(area_col, "a")
        .withColumn("step", offset)
        .withColumn("b", neighbour)
        .join(cells.toDF(area_col, "b"), [area_col, "b"], "left_semi")
        .select(area_col, "a", "b")
    )


def _tile_index(cell_col: str, width: int) -> Column:
    """Return a cell's tile index. One tile is centred on the origin to eventually cover all cells."""
    return F.array(
        *(
            F.floor(F.col(f"{cell_col}.cell_{axis}") / float(width) + 0.5)
            for axis in "xy"
        )
    )


def _relabel(
    df: DataFrame, label_col: str, label_mapping: DataFrame, area_col: str
) -> DataFrame:
    return (
        df.join(
            label_mapping.toDF(area_col, label_col, "_merged"),
            [area_col, label_col],
            "left",
        )
        .withColumn(label_col, F.coalesce("_merged", label_col))
        .drop("_merged")
    )


def _merge_links(links: pa.Table) -> pa.Table:
    """Run union-find on one tile, mapping each linked cell ``a`` to its component minimum ``b``."""
    parent: dict[tuple, tuple] = {}

    def find_root(cell: tuple) -> tuple:
        while parent.setdefault(cell, cell) != cell:
            parent[cell] = parent[parent[cell]]
            cell = parent[cell]
        return cell

    for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist()):
        min_root, max_root = sorted(
            find_root((endpoint["cell_x"], endpoint["cell_y"])) for endpoint in (a, b)
        )
        parent[max_root] = min_root

    schema = links.drop_columns("tile").schema
    area = pa.repeat(links.column(0)[0], len(parent))
    return pa.table(
        [area, list(parent), [find_root(cell) for cell in parent]], schema=schema
    )
