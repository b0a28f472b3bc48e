"""Douglas-Peucker simplification that preserves geometry validity."""

from collections.abc import Iterator

import numpy as np

from claimbook.kernels.encoding import POLYGON, Shape
from claimbook.kernels.rings import Rings
from claimbook.kernels.segments import run_starts, expand_ranges
from claimbook.kernels.validity import are_valid

# Tolerance multipliers, tried in order until the simplified shape is valid.
TOLERANCE_BACKOFF_FACTORS = (1, 0.8, 0.6, 0.4, 0.2, 0.05, 0.01)


def simplify_shapes(
    shapes: list[Shape | None], tolerances: np.ndarray
) -> list[Shape | None]:
    """Simplify valid polygons and multipolygons, reducing the tolerance as needed to keep them valid."""
    rings = Rings.of(shapes)
    row = rings.row[rings.ring]
    keep_mask = np.ones(len(row), bool)
    pending_idx = np.arange(len(row))
    for factor in TOLERANCE_BACKOFF_FACTORS:
        is_retained = mark_retained_vertices(
            rings.keep(pending_idx), factor * tolerances[rings.row]
        )
        is_valid = are_valid(rings.keep(pending_idx[is_retained]))[row[pending_idx]]
        keep_mask[pending_idx[is_valid]] = is_retained[is_valid]
        pending_idx = pending_idx[~is_valid]
    rings = rings.keep(keep_mask)
    xy = np.column_stack([rings.points.real, rings.points.imag])
    ring_iter = iter(np.split(xy, rings.ends()[0][1:]))
    return [shape and _with_rings(shape, ring_iter) for shape in shapes]


def _with_rings(shape: Shape, ring_iter: Iterator[np.ndarray]) -> Shape:
    if shape.kind == POLYGON:
        return Shape(
            POLYGON,
            0,
            [next(ring_iter) if len(ring) else ring[:, :2] for ring in shape.parts],
        )
    return Shape(
        shape.kind, 0, [_with_rings(polygon, ring_iter) for polygon in shape.parts]
    )


def mark_retained_vertices(rings: Rings, tolerance: np.ndarray) -> np.ndarray:
    """Return a mask of the vertices to keep, splitting each unfinished ring section once per pass."""
    points, (start, end) = rings.points, rings.ends()
    is_retained = np.zeros(len(points), bool)
    is_retained[start] = is_retained[end] = True
    retained_counts = np.full(len(rings.row), 2)
    while (has_interior := end - start > 1).any():
        start = start[has_interior]
        end = end[has_interior]
        section, vertex = expand_ranges(start + 1, end)
        chord = (points[end] - points[start])[section]
        offset = points[vertex] - points[start][section]
        projection = (offset / np.where(chord == 0, 1, chord)).real.clip(0, 1)
        distance = abs(offset - projection * chord)
        max_distance = np.maximum.reduceat(
            distance, np.flatnonzero(run_starts(section))
        )
        farthest_idx = np.flatnonzero(~(distance < max_distance[section]))
        farthest_idx = farthest_idx[run_starts(section[farthest_idx])]
        ring = rings.ring[start]
        should_split = (max_distance > tolerance[ring]) | (
            retained_counts[ring] < 4
        ) & (max_distance > 0)
        split_idx = vertex[farthest_idx[should_split]]
        is_retained[split_idx] = True
        np.add.at(retained_counts, ring[should_split], 1)
        start = np.r_[start[should_split], split_idx]
        end = np.r_[split_idx, end[should_split]]
    return is_retained
