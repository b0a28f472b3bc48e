"""Polygon validation against the OGC Simple Features rules, in 2D and with zero tolerance."""

from collections.abc import Iterator

import numpy as np

from claimbook.kernels.encoding import LINE, POLYGONAL, Shape
from claimbook.kernels.graph import least_connected
from claimbook.kernels.rings import Rings
from claimbook.kernels.segments import (
    find_intersections,
    next_in_loop,
    find_enclosing_loops,
    orientation,
)

# Validation failures in priority order. Only the first one that applies is reported.
INVALID_REASONS = (
    "Invalid coordinate",
    "Ring is not closed",
    "Too few points",
    "Self-intersection",
    "Hole lies outside shell",
    "Holes are nested",
    "Nested shells",
    "Interior is disconnected",
)
(
    NOT_FINITE,
    OPEN,
    TOO_FEW,
    CROSSING,
    STRAY_HOLE,
    NESTED_HOLE,
    NESTED_SHELL,
    SPLIT,
    VALID,
) = range(9)

Violations = Iterator[tuple[int, np.ndarray]]


def invalid_reasons(shapes: list[Shape | None]) -> list[str | None]:
    """Return the reason each shape is invalid, or None if it is valid or null."""
    line_codes = np.array([_line_violation(shape) for shape in shapes], np.int64)
    codes = np.minimum(line_codes, _first_violations(Rings.of(shapes)))
    return np.array([*INVALID_REASONS, None], object)[codes].tolist()


def are_valid(rings: Rings) -> np.ndarray:
    """Return a boolean mask of the rows whose rings form a valid shape."""
    return _first_violations(rings) == VALID


def _first_violations(rings: Rings) -> np.ndarray:
    codes = np.full(rings.row_count, VALID)
    for check in (_vertex_violations, _topology_violations):
        for code, invalid_rings in check(rings.of_rows(codes == VALID)):
            np.minimum.at(codes, rings.row[invalid_rings], code)
    return codes


def _line_violation(shape: Shape | None) -> int:
    if shape is None or shape.kind in POLYGONAL:
        return VALID
    lines = [line.parts[0][:, :2] for line in shape.members(LINE)]
    if not all(np.isfinite(line).all() for line in lines):
        return NOT_FINITE
    return (
        TOO_FEW
        if any(len(line) and (line == line[0]).all() for line in lines)
        else VALID
    )


def _vertex_violations(rings: Rings) -> Violations:
    first, last = rings.ends()
    yield NOT_FINITE, rings.ring[~np.isfinite(rings.points)]
    yield OPEN, rings.ring[first[rings.points[first] != rings.points[last]]]
    yield TOO_FEW, np.bincount(rings.corners().ring, minlength=len(rings.row)) < 3


def _topology_violations(closed: Rings) -> Violations:
    rings = closed.corners()
    ring = rings.ring
    next_idx = next_in_loop(rings.ring)
    a = rings.points
    b = rings.points[next_idx]
    prev_points = np.empty_like(rings.points)
    prev_points[next_idx] = a
    crossing, seg, other_seg, point = find_intersections(rings.row[ring], a, b)
    yield CROSSING, ring[crossing[0]]

    # Check each touch point only on its outgoing segments, to exclude adjacent segments of a ring.
    is_outgoing = (point != b[seg]) & (point != b[other_seg])
    seg, other_seg, point = seg[is_outgoing], other_seg[is_outgoing], point[is_outgoing]
    seg, other_seg, point = (
        np.r_[seg, other_seg],
        np.r_[other_seg, seg],
        np.r_[point, point],
    )
    adjacent = np.where(point == a[seg], prev_points[seg], a[seg]), b[seg]
    other_adjacent = (
        np.where(point == a[other_seg], prev_points[other_seg], a[other_seg]),
        b[other_seg],
    )
    entry_side, exit_side = (
        _side_of_corner(point, *adjacent, vertex) for vertex in other_adjacent
    )
    yield CROSSING, ring[
        seg[(ring[seg] == ring[other_seg]) | (entry_side * exit_side != 1)]
    ]

    # Non-crossing rings lie entirely inside or outside each other. Determine containment from a
    # touch point if there is one, otherwise by testing a single vertex.
    first = rings.ends()[0]
    ring_count = len(rings.row)
    probe, outer = find_enclosing_loops(
        rings.row[ring[first]], a[first], rings.row[ring], a, b, ring
    )
    inner = ring[first[probe]]
    touching = ring[other_seg] * ring_count + ring[seg]
    strictly_nested = np.setdiff1d(
        (inner * ring_count + outer)[inner != outer], touching
    )
    from_inside = (exit_side > 0) == closed.counter_clockwise()[ring[seg]]
    yield from _nesting_violations(
        rings,
        *np.divmod(np.union1d(strictly_nested, touching[from_inside]), ring_count)
    )

    same_polygon = rings.polygon[ring[seg]] == rings.polygon[ring[other_seg]]
    yield SPLIT, _find_ring_touch_cycles(
        rings, ring[seg[same_polygon]], point[same_polygon]
    )


def _side_of_corner(
    corner: np.ndarray,
    prev_point: np.ndarray,
    next_point: np.ndarray,
    target: np.ndarray,
) -> np.ndarray:
    """Return 1 if ``corner`` -> ``target`` points left of the ring, -1 if right, 0 if along it."""
    first = orientation(prev_point, corner, target)
    second = orientation(corner, next_point, target)
    along_edge = (first == 0) & ((prev_point < corner) == (target < corner))
    along_edge |= (second == 0) & ((next_point < corner) == (target < corner))
    is_convex = orientation(prev_point, corner, next_point) > 0
    is_left = np.where(
        is_convex, (first > 0) & (second > 0), (first > 0) | (second > 0)
    )
    return np.where(along_edge, 0, np.where(is_left, 1, -1))


def _nesting_violations(
    rings: Rings, inner: np.ndarray, outer: np.ndarray
) -> Violations:
    shell = rings.is_shell
    same_polygon = rings.polygon[inner] == rings.polygon[outer]
    yield STRAY_HOLE, np.setdiff1d(
        np.flatnonzero(~shell), inner[same_polygon & shell[outer]]
    )
    yield NESTED_HOLE, inner[same_polygon & ~shell[inner] & ~shell[outer]]
    net_enclosing_shells = np.bincount(inner, np.where(shell[outer], 1, -1), len(shell))
    yield NESTED_SHELL, shell & (net_enclosing_shells > 0)


def _find_ring_touch_cycles(
    rings: Rings, ring: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Return the rings in cyclic components of the graph linking rings to their touch points.

    The graph must be a forest, because a cycle disconnects the polygon's interior.
    """
    touches = np.unique(
        np.c_[ring, rings.polygon[ring], point.real, point.imag], axis=0
    )
    ring = touches[:, 0].astype(np.int64)
    touch_points, point_idx = np.unique(touches[:, 1:], axis=0, return_inverse=True)
    root = least_connected(
        len(rings.row) + len(touch_points), ring, len(rings.row) + point_idx
    )
    return ring[np.bincount(root[ring])[root[ring]] >= np.bincount(root)[root[ring]]]
