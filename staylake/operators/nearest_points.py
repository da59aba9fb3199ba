"""Exact k-nearest-neighbour search for 2D points, without a cross join within each group.

Points with identical coordinates form one *location*. A location's neighbours along a Z-order curve
give an upper bound on its search radius. It is then joined to the few cells within that radius, in
a grid whose cells are about that wide, so both dense and sparse areas produce few candidate pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.layout import repartition_by_key, estimate_sort_partitions
from staylake.operators.lookups import prepare_lookup
from staylake.scratch import materialize

_AXES = ("x", "y")
# Cell width ratio between consecutive grid levels.
_GRID_RATIO = 4.0
# The Z-order curve resolves 2^31 values per axis from -256 to 256, which suits degrees.
_CURVE_BITS, _CURVE_LIMIT = 31, 256.0
# Approximate number of rows per location after exploding it into grid cells.
_ROWS_PER_LOCATION = 4


def nearest_points(
    points: DataFrame, group_cols: Sequence[str], k: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row for each point and each of its ``k`` nearest neighbours in the same group.

    Points must have finite ``x`` and ``y``, non-null ``group_cols`` and an ``id`` that is unique in
    the group. Adds a 1-based ``position`` and a ``neighbour`` struct with ``distance``, ``id`` and
    the ``carry`` columns. Ties go to the higher id.
    """
    # Each location is replicated several times, so replace the group columns with a surrogate key.
    group_ids = (
        points.select(*group_cols)
        .distinct()
        .withColumn("_group", F.monotonically_increasing_id())
    )
    with_group_id = points.join(prepare_lookup(group_ids), list(group_cols))
    neighbours = _nearest_within_group(with_group_id, ["_group"], k, carry)
    return neighbours.select(*points.columns, "position", "neighbour")


def _nearest_within_group(
    points: DataFrame, group_cols: Sequence[str], k: int, carry: Sequence[str]
) -> DataFrame:
    location_key = [*group_cols, *_AXES]
    # Keep k + 1 points, since a point is excluded from its own neighbours.
    members = _top_n_per_key(
        points, location_key, [F.bitwise_not("id")], ["id", *carry], k + 1
    )
    locations = materialize(_with_search_radius(members, group_cols, k))

    distance = _distance(F.col("other"))
    candidates = (
        _candidate_pairs(locations, group_cols)
        .filter(distance <= F.col("reach"))
        .select(*location_key, distance.alias("distance"), F.inline("other.few"))
    )
    order = [F.col("distance"), F.bitwise_not("id")]
    nearest = _top_n_per_key(
        candidates, location_key, order, ["distance", "id", *carry], k + 1
    )

    neighbours = F.slice(
        F.filter("few", lambda other: other["id"] != F.col("id")), 1, k
    )
    return (
        points.join(prepare_lookup(nearest), location_key)
        .select(
            *points.columns, F.posexplode(neighbours).alias("position", "neighbour")
        )
        .withColumn("position", F.col("position") + 1)
    )


def _top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str],
    n: int,
) -> DataFrame:
    """Collect each key's top ``n`` rows into the array ``few``. Hot keys are limited map-side."""
    window = Window.partitionBy(*key).orderBy(*order)
    top_df = df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= n
    )
    # Reuse the window, since grouping by a floating-point key would add another shuffle.
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    top_rows = F.collect_list(F.struct(*columns)).over(full_window)
    return (
        top_df.withColumn("few", top_rows)
        .filter(F.col("place") == 1)
        .select(*key, "few")
    )


def _distance(other: Column) -> Column:
    dx, dy = (other[axis] - F.col(axis) for axis in _AXES)
    return F.sqrt(dx * dx + dy * dy)


def _with_search_radius(
    locations: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Add a search radius (``reach``) covering ``k`` other locations, and its cell ``width``."""
    z_ordered = locations.withColumn("curve", _z_order_index()).repartitionByRange(
        *group_cols, "curve"
    )
    window = Window.partitionBy("stretch", *group_cols).orderBy("curve")
    offsets = [offset for offset in range(-k, k + 1) if offset]
    neighbours = F.array(
        *(F.lag(F.struct(*_AXES), offset).over(window) for offset in offsets)
    )
    distances = F.array_sort(F.transform("beside", _distance))
    radius = F.coalesce(distances[k - 1], F.lit(float("inf")))
    # Pad the radius so that rounding cannot exclude a location exactly on the boundary.
    padded_radius = F.greatest(radius * (1 + 1e-9), F.lit(1e-12))
    return (
        z_ordered.withColumn("stretch", F.spark_partition_id())
        .withColumn("beside", neighbours)
        .select(*locations.columns, padded_radius.alias("reach"))
        .withColumn("width", F.pow(_GRID_RATIO, F.ceil(F.log(_GRID_RATIO, "reach"))))
    )


def _z_order_index() -> Column:
    """Compute a location's Z-order (Morton) index by interleaving the bits of its coordinates."""
    scale = 2 ** (_CURVE_BITS - 1) / _CURVE_LIMIT
    x, y = (F.floor((F.col(axis) + _CURVE_LIMIT) * scale) for axis in _AXES)
    return F.aggregate(
        F.sequence(F.lit(_CURVE_BITS - 1), F.lit(0)),
        F.lit(0).cast("long"),
        lambda acc, bit: acc * 4 + F.getbit(x, bit) * 2 + F.getbit(y, bit),
    )


def _candidate_pairs(locations: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pair each location with itself and every ``other`` in the cells its search radius touches."""
    cell_cols = [f"cell_{axis}" for axis in _AXES]

    def to_cell(coordinate: Column) -> Column:
        return F.floor(F.nanvl(coordinate / F.col("width"), F.lit(0.0)))

    queries = locations.drop("few")
    for name, axis in zip(cell_cols, _AXES):
        first, last = (to_cell(F.col(axis) + sign * F.col("reach")) for sign in (-1, 1))
        queries = queries.withColumn(name, F.explode(F.sequence(first, last)))

    widths = prepare_lookup(locations.select(*group_cols, "width").distinct())
    candidates = (
        locations.drop("width")
        .join(widths, list(group_cols))
        .withColumns(
            {name: to_cell(F.col(axis)) for name, axis in zip(cell_cols, _AXES)}
        )
        .select(
            *group_cols, "width", *cell_cols, F.struct(*_AXES, "few").alias("other")
        )
    )
    join_key = [*group_cols, "grid", *cell_cols]
    num_partitions = estimate_sort_partitions(locations, _ROWS_PER_LOCATION)
    # Join on an integer grid level, since the floating-point width would add another shuffle.
    level = F.floor(F.log(_GRID_RATIO, "width") + 0.5)
    queries, candidates = (
        repartition_by_key(
            side.withColumn("grid", level).drop("width"), num_partitions, *join_key
        )
        for side in (queries, candidates)
    )
    # Force a sort-merge join: Spark uses the pre-explode size and might otherwise broadcast this.
    return queries.hint("merge").join(candidates, join_key)
