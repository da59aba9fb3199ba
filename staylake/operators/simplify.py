"""Polygon simplification for display, using the Douglas-Peucker algorithm (1973)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from staylake.functions.geometry import mercator_x, mercator_y

MIN_RING_VERTICES = 4


def explode_rings(shapes: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode ``geometry`` to one row per ``ring``, with 1-based ``polygon_no`` and ``ring_no``."""
    return (
        shapes.select(
            *keep_cols, F.posexplode("geometry").alias("polygon_no", "polygon")
        )
        .select(
            *keep_cols, "polygon_no", F.posexplode("polygon").alias("ring_no", "ring")
        )
        .withColumns({name: F.col(name) + 1 for name in ("polygon_no", "ring_no")})
    )


def vertex_keep_mask(ring: Column | str, tolerance_m: Column) -> Column:
    """Return a mask of vertices to keep, for a ring in degrees and tolerance in Mercator metres."""

    @F.arrow_udf(ArrayType(BooleanType()))
    def compute_masks(xs: pa.Array, ys: pa.Array, tolerances: pa.Array) -> pa.Array:
        masks = [
            _douglas_peucker_mask(
                np.asarray(x.values) + 1j * np.asarray(y.values), tolerance.as_py()
            )
            for x, y, tolerance in zip(xs, ys, tolerances)
        ]
        return pa.array(masks, pa.list_(pa.bool_()))

    xs = F.transform(ring, lambda vertex: mercator_x(vertex[0]))
    ys = F.transform(ring, lambda vertex: mercator_y(vertex[1]))
    return compute_masks(xs, ys, tolerance_m)


def simplify_shapes(shapes: DataFrame, key: str, tolerance_m: float) -> DataFrame:
    """Simplify the rings of each non-null ``geometry`` without moving the retained vertices."""

    def collect_sorted(order_col: str, value_col: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]

    return (
        explode_rings(shapes, [key])
        .withColumn("kept", vertex_keep_mask("ring", F.lit(float(tolerance_m))))
        .withColumn("ring", F.filter("ring", lambda _, index: F.get("kept", index)))
        .repartition(key)
        .groupBy(key, "polygon_no")
        .agg(collect_sorted("ring_no", "ring").alias("polygon"))
        .groupBy(key)
        .agg(collect_sorted("polygon_no", "polygon").alias("geometry"))
    )


def _douglas_peucker_mask(points: np.ndarray, tolerance: float) -> np.ndarray:
    """Return a mask of the points to keep, given points encoded as complex numbers.

    Each pass splits every segment whose error exceeds the tolerance.
    """
    mask = np.ones(len(points), dtype=bool)
    if len(points) <= MIN_RING_VERTICES or not np.isfinite(points).all():
        return mask
    mask[1:-1] = False
    while True:
        kept_indices = np.flatnonzero(mask)
        segment_ids = np.cumsum(mask[:-1]) - 1
        start = points[kept_indices[segment_ids]]
        end = points[kept_indices[segment_ids + 1]]
        error = np.where(mask[:-1], -1.0, _distance_to_segment(points[:-1], start, end))

        max_error = np.maximum.reduceat(error, kept_indices[:-1])
        candidates = np.flatnonzero(
            (error == max_error[segment_ids]) & (error > tolerance)
        )
        if len(candidates):
            mask[candidates[np.diff(segment_ids[candidates], prepend=-1) > 0]] = True
        elif len(kept_indices) < MIN_RING_VERTICES:
            mask[np.argmax(error)] = True
        else:
            return mask


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    segment = end - start
    fraction = ((point - start) / np.where(segment == 0, 1, segment)).real.clip(0, 1)
    return np.abs(point - start - fraction * segment)
