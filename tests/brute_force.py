"""Brute-force reference implementations for testing the distributed spatial jobs."""

import math
from collections import defaultdict
from itertools import product


def mercator(longitude: float, latitude: float) -> tuple[float, float]:
    y = math.log(math.tan(math.pi / 4 + math.radians(latitude) / 2))
    return 6378137 * math.radians(longitude), 6378137 * y


def leader_of_each(
    points: list[tuple[str, int, float, float]], radius: float
) -> dict[int, int]:
    """Greedily assign each ``(region, id, x, y)`` point a cluster leader in descending ID order."""
    leaders, assignments = defaultdict(list), {}
    for region, point_id, *coords in sorted(points, reverse=True):
        candidates = [
            (math.dist(coords, xy), -leader_id) for leader_id, xy in leaders[region]
        ]
        distance, negated_id = min(candidates, default=(math.inf, 0))
        if distance >= radius:
            leaders[region].append((point_id, coords))
        assignments[point_id] = point_id if distance >= radius else -negated_id
    return assignments


def label_connected_regions(
    cells: set[tuple[str, int, int]],
) -> dict[tuple, tuple[int, int]]:
    """Flood-fill ``(area, x, y)`` cells, labelling each component with its smallest ``(x, y)``."""
    labels = {}
    for seed in sorted(cells):
        stack = [seed]
        while stack:
            cell = area, x, y = stack.pop()
            if cell in cells and cell not in labels:
                labels[cell] = seed[1:]
                stack += [
                    (area, x + dx, y + dy) for dx, dy in product((-1, 0, 1), repeat=2)
                ]
    return labels


def distance_to_segment(point, start, end) -> float:
    dx, dy = end[0] - start[0], end[1] - start[1]
    t = ((point[0] - start[0]) * dx + (point[1] - start[1]) * dy) / (
        dx * dx + dy * dy or 1
    )
    t = min(1, max(0, t))
    return math.dist(point, (start[0] + t * dx, start[1] + t * dy))


def count_simplified_vertices(line: list, tolerance: float) -> int:
    """Count the vertices retained by recursive Douglas-Peucker simplification."""
    distances = [distance_to_segment(point, line[0], line[-1]) for point in line[1:-1]]
    if not distances or max(distances) <= tolerance:
        return min(len(line), 2)
    split = distances.index(max(distances)) + 1
    return (
        sum(
            count_simplified_vertices(part, tolerance)
            for part in (line[: split + 1], line[split:])
        )
        - 1
    )


def ring_contains_point(ring: list, point) -> bool:
    """Check whether a closed ring contains ``point`` using the winding number."""
    angles = [math.atan2(y - point[1], x - point[0]) for x, y in ring]
    winding_angle = sum(
        math.remainder(b - a, math.tau) for a, b in zip(angles, angles[1:])
    )
    return abs(winding_angle) > math.pi
