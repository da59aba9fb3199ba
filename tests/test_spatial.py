"""Test spatial operators and queries against brute-force reference implementations."""

import json
import math
import random
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import fmean

import pytest

from staylake.functions.geometry import pixels_to_metres
from staylake.operators.grid_regions import label_regions
from staylake.operators.leader_clusters import TilingConfig, assign_leaders
from staylake.operators.nearest_points import nearest_points
from staylake.operators.point_in_polygon import locate_points
from staylake.operators.simplify import simplify_shapes
from staylake.queries import maps
from tests import brute_force
from tests.compare import assert_same_rows
from tests.made_up import table, collect_sorted_tuples

MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(2, 2, 6)],
    ids=["large tiles", "small tiles"],
)
def test_assign_leaders_matches_sequential_clustering(spark, tiling):
    rng = random.Random(2)
    # Integer coordinates produce exact ties and distances equal to the radius.
    coords = [("wide", rng.randint(-15, 15), rng.randint(-15, 15)) for _ in range(500)]
    coords += [("wide", 3, 3)] * 300 + [
        ("small", rng.randint(0, 12), 0) for _ in range(20)
    ]
    rng.shuffle(coords)
    points = [
        (area, 2**60 + n, float(x), float(y)) for n, (area, x, y) in enumerate(coords)
    ]

    points_df = table(spark, "area string, id bigint, x double, y double", points)
    clustered_df = assign_leaders(points_df, "area", 5.0, tiling)

    assert dict(
        collect_sorted_tuples(clustered_df, "id", "leader_id")
    ) == brute_force.leader_of_each(points, 5.0)


def test_assign_leaders_advances_one_tile_per_pass_for_increasing_ids(spark, caplog):
    collinear_df = spark.range(200_000).selectExpr(
        "'strip' AS area", "id", "id / 8192 AS x", "0D AS y"
    )
    with caplog.at_level("INFO", "staylake"):
        leaders_df = assign_leaders(collinear_df, "area", 1.0).filter("id = leader_id")

    assert collect_sorted_tuples(leaders_df, "id") == sorted(
        zip(range(199_999, 0, -8192))
    )
    assert caplog.records[-1].args[0] <= math.ceil(
        200_000 / 8192 / TilingConfig().tile_cells
    )


def test_nearest_points_matches_brute_force(spark, as_on_a_cluster):
    rng = random.Random(5)
    coords = [("a", rng.gauss(0, 0.01), rng.gauss(40, 0.01)) for _ in range(600)]
    coords += [("a", 0.0, 40.0)] * 300 + [
        ("a", 170.0, -80.0),
        ("a", 1e300, -1e300),
        ("b", 1.0, 1.0),
    ]
    coords += [
        ("grid", float(rng.randint(-4, 4)), float(rng.randint(-4, 4)))
        for _ in range(90)
    ]
    coords += [
        ("few", 0.0, -0.0),
        ("few", -0.0, 0.0),
        ("few", 1e-200, 0.0),
        ("few", 5.0, 5.0),
    ]
    rng.shuffle(coords)
    points = [(area, point_id, x, y) for point_id, (area, x, y) in enumerate(coords)]

    expected_rows = []
    for area, point_id, x, y in points:
        offsets = [
            (x - p[2], y - p[3], p[1])
            for p in points
            if p[0] == area and p[1] != point_id
        ]
        ranked = sorted(
            (math.sqrt(dx * dx + dy * dy), -other_id) for dx, dy, other_id in offsets
        )
        expected_rows += [
            (point_id, rank, -neg_id, d)
            for rank, (d, neg_id) in enumerate(ranked[:5], 1)
        ]

    points_df = table(spark, "area string, id bigint, x double, y double", points)
    nearest_df = nearest_points(points_df, ["area"], 5)
    assert (
        collect_sorted_tuples(
            nearest_df, "id", "position", "neighbour.id", "neighbour.distance"
        )
        == expected_rows
    )


def test_label_regions_merges_connected_cells_across_tiles(spark):
    rng = random.Random(3)
    random_cells = {
        ("a", rng.randint(-20, 20), rng.randint(-20, 20)) for _ in range(700)
    }
    zigzag_cells = {("b", x, abs(x % 12 - 6)) for x in range(-300, 300)}
    cells = random_cells | zigzag_cells | {("b", 0, 50), ("c", 2**62, -(2**62))}

    cells_df = table(spark, "area string, cell_x bigint, cell_y bigint", cells)
    labelled = label_regions(cells_df, "area", tile_cells=4).collect()

    assert {
        row[:3]: tuple(row.region) for row in labelled
    } == brute_force.label_connected_regions(cells)


def test_locate_points_picks_containing_shape_with_lowest_label(spark, as_on_a_cluster):
    rng = random.Random(4)

    def make_star_ring(x, y, min_radius, max_radius):
        polar_coords = [
            (math.tau * n / 17, rng.uniform(min_radius, max_radius)) for n in range(17)
        ]
        ring = [
            [x + radius * math.cos(angle), y + radius * math.sin(angle)]
            for angle, radius in polar_coords
        ]
        return ring + ring[:1]

    centres = [(rng.uniform(-5, 5), rng.uniform(-5, 5)) for _ in range(8)]
    # Each multipolygon has a hole with a second polygon inside it.
    shapes = [
        [
            [make_star_ring(*c, 2, 4), make_star_ring(*c, 1, 1.8)],
            [make_star_ring(*c, 0.3, 0.9)],
        ]
        for c in centres
    ]
    points = [(rng.uniform(-10, 10), rng.uniform(-10, 10)) for _ in range(1500)]

    def find_first_containing_shape(point):
        for shape_id, shape in enumerate(shapes):
            for rings in shape:
                in_exterior, *in_holes = (
                    brute_force.ring_contains_point(ring, point) for ring in rings
                )
                if in_exterior and not any(in_holes):
                    return shape_id

    unmatched_rows = [
        ("elsewhere", *centres[0]),
        ("a", None, 1.0),
        ("a", math.inf, 1e300),
    ]
    point_rows = [("a", *point) for point in points] + unmatched_rows
    shape_rows = [("a", *indexed_shape) for indexed_shape in enumerate(shapes)]
    located_df = locate_points(
        table(spark, "area string, longitude double, latitude double", point_rows),
        table(
            spark, f"area string, shape int, geometry {MULTIPOLYGON_TYPE}", shape_rows
        ),
        region="area",
        label="shape",
    )

    expected_labels = {
        ("a", *point): find_first_containing_shape(point) for point in points
    } | dict.fromkeys(unmatched_rows)
    assert Counter(map(tuple, located_df.collect())) == Counter(
        (*k, v) for k, v in expected_labels.items()
    )


def test_simplify_shapes_drops_collinear_point_and_keeps_at_least_four_vertices(spark):
    ring = [[0.0, 0.0], [0.5, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]
    degenerate_ring = [[2.0, 2.0]] * 7
    shapes_df = table(
        spark,
        f"id int, geometry {MULTIPOLYGON_TYPE}",
        [(1, [[ring], [degenerate_ring]]), (2, None)],
    )

    assert collect_sorted_tuples(simplify_shapes(shapes_df, "id", 0.01)) == [
        (1, [[ring[:1] + ring[2:]], [degenerate_ring[:4]]])
    ]
    assert len(simplify_shapes(shapes_df, "id", 1e9).first().geometry[0][0]) == 4


def extract_rings(vertices_df):
    rings = defaultdict(list)
    for row in sorted(vertices_df.collect()):
        rings[row[:4]].append(row)
    return rings


def test_simplified_rings_stay_within_tolerance(spark, data_dir, expected):
    simplified_df = maps.simplify_boundaries(spark, data_dir)
    vertices = expected.relation("reproject_boundaries").select(range(6))
    assert_same_rows(
        simplified_df.filter("tolerance_m = 50").select(vertices.column_names), vertices
    )

    retained_counts = Counter()
    reference_counts = Counter()
    for (tolerance, *_), ring in extract_rings(simplified_df).items():
        retained_indices = [index for index, vertex in enumerate(ring) if vertex.kept]
        if len(ring) <= 4 or any(abs(vertex.latitude) >= 90 for vertex in ring):
            assert len(retained_indices) == len(ring)
            continue
        line = [
            brute_force.mercator(vertex.longitude, vertex.latitude) for vertex in ring
        ]
        assert (
            len(retained_indices) >= 4
            and retained_indices[0] == 0
            and retained_indices[-1] == len(ring) - 1
        )
        for start, end in pairwise(retained_indices):
            for point in line[start + 1 : end]:
                error = brute_force.distance_to_segment(point, line[start], line[end])
                assert error <= tolerance + 1e-6
        retained_counts[tolerance] += len(retained_indices)
        reference_counts[tolerance] += max(
            4, brute_force.count_simplified_vertices(line, tolerance)
        )

    assert set(retained_counts) == {0.01, 50.0}
    assert all(
        retained_counts[tolerance] <= 1.01 * reference_counts[tolerance]
        for tolerance in retained_counts
    )


def test_price_hotspots_returns_prices_and_simplified_geometries(
    spark, data_dir, expected
):
    hotspots = maps.price_hotspots(spark, data_dir).toArrow()
    assert_same_rows(
        hotspots.drop_columns("geometry"), expected.relation("hotspot_prices")
    )

    geojson_rings = {
        (0.01, row["neighbourhood_id"], polygon_no, ring_no): ring
        for row in hotspots.to_pylist()
        if row["geometry"]
        for polygon_no, polygon in enumerate(
            json.loads(row["geometry"])["coordinates"], 1
        )
        for ring_no, ring in enumerate(polygon, 1)
    }
    retained_df = maps.simplify_boundaries(spark, data_dir).filter(
        "kept AND tolerance_m < 1"
    )
    assert geojson_rings == {
        key: [[vertex.longitude, vertex.latitude] for vertex in ring]
        for key, ring in extract_rings(retained_df).items()
    }


def test_radius_marker_clusters_matches_brute_force(spark, data_dir, expected):
    listings_by_id = {
        row["id"]: row
        for row in expected.relation("gold_listings_aggregated").to_pylist()
        if None not in (row["latitude"], row["longitude"]) and abs(row["latitude"]) < 90
    }
    points = [
        (
            row["city_name"],
            listing_id,
            *brute_force.mercator(row["longitude"], row["latitude"]),
        )
        for listing_id, row in listings_by_id.items()
    ]
    leaders = brute_force.leader_of_each(points, pixels_to_metres(80, 12))
    members_by_leader = defaultdict(list)
    for listing_id, leader_id in leaders.items():
        members_by_leader[leader_id].append(listings_by_id[listing_id])

    clusters = maps.radius_marker_clusters(spark, data_dir).collect()

    assert sorted((row.id, row.leader_id) for row in clusters) == sorted(
        leaders.items()
    )
    for row in clusters:
        cluster = members_by_leader[row.leader_id]
        centroid = [
            fmean(member[axis] for member in cluster)
            for axis in ("latitude", "longitude")
        ]
        assert row[3:] == pytest.approx([len(cluster), *centroid])
