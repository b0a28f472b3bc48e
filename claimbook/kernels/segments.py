"""Exact geometric predicates on arrays of line segments with endpoints ``a`` and ``b``."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# A floating-point determinant this close to zero, relative to its terms, may have the wrong sign.
ROUNDING_MARGIN = 4 * np.finfo(float).eps

# Limits the candidate pairs held in memory, since in a spiky shape nearly all edges are close together.
PAIRS_PER_BATCH = 200_000


def as_points(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Pack two arrays into complex values that sort by ``x``, then ``y``."""
    return (np.column_stack([x, y]) + 0.0).view(complex).ravel()


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values across all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def next_in_loop(loop_ids: np.ndarray) -> np.ndarray:
    """Return the next index within each run of equal values, wrapping from last to first."""
    is_start = run_starts(loop_ids)
    next_idx = np.arange(1, len(loop_ids) + 1)
    next_idx[np.roll(is_start, -1)] = np.flatnonzero(is_start)
    return next_idx


def expand_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays pairing each ``i`` with every value in ``range(start[i], stop[i])``."""
    lengths = stop - start
    range_idx = np.arange(len(lengths)).repeat(lengths)
    return range_idx, np.arange(len(range_idx)) + (stop - lengths.cumsum())[range_idx]


def to_common_denominator(*points: complex) -> tuple[list[int], int]:
    """Return the points' ordinates as exact integer numerators and their common denominator."""
    ratios = [
        value.as_integer_ratio()
        for point in points
        for value in (point.real, point.imag)
    ]
    scale = max(denominator for _, denominator in ratios)
    return [
        numerator * (scale // denominator) for numerator, denominator in ratios
    ], scale


def orientation(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return 1 if ``c`` is left of the line from ``a`` to ``b``, -1 if right, 0 if exactly collinear."""
    with np.errstate(all="ignore"):
        u, v = b - a, c - a
        det_left = u.real * v.imag
        det_right = u.imag * v.real
        is_reliable = (
            abs(det_left - det_right)
            > ROUNDING_MARGIN * (abs(det_left) + abs(det_right)) + np.finfo(float).tiny
        )
    sign = (det_left > det_right).astype(np.int8) - (det_left < det_right)
    is_trivially_collinear = (b == c) | ((u.real == 0) | (v.imag == 0)) & (
        (u.imag == 0) | (v.real == 0)
    )
    for i in np.flatnonzero(~is_reliable & ~is_trivially_collinear):
        (ax, ay, bx, by, cx, cy), _ = to_common_denominator(a[i], b[i], c[i])
        exact_det = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
        sign[i] = (exact_det > 0) - (exact_det < 0)
    return sign


def find_candidate_pairs(
    group: np.ndarray, a: np.ndarray, b: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield same-group segment pairs whose bounding boxes intersect, as batches of shape (2, n).

    Uses a sweep line along X within bands of Y.
    """
    xmin = np.minimum(a.real, b.real)
    xmax = np.maximum(a.real, b.real)
    ymin = np.minimum(a.imag, b.imag)
    ymax = np.maximum(a.imag, b.imag)
    band_height = 8 * (np.bincount(group, ymax - ymin) / np.bincount(group).clip(1))
    band_height = np.maximum(
        band_height, np.bincount(group, abs(ymin) + abs(ymax)) * 1e-15 + 1e-300
    )[group]
    first_band, last_band = (
        np.floor(y / band_height).astype(np.int64) for y in (ymin, ymax)
    )
    segment, band = expand_ranges(first_band, last_band + 1)
    order = np.lexsort((xmin[segment], band, group[segment]))
    segment, band = segment[order], band[order]
    bucket = run_starts(group[segment], band).cumsum()
    sweep_end = as_points(bucket, xmin[segment]).searchsorted(
        as_points(bucket, xmax[segment]), "right"
    )
    position = np.arange(len(segment))
    batch_ids = (sweep_end - position).cumsum() // PAIRS_PER_BATCH
    for batch in np.split(position, np.flatnonzero(np.diff(batch_ids)) + 1):
        range_idx, candidate_idx = expand_ranges(batch + 1, sweep_end[batch])
        i = segment[batch[range_idx]]
        j = segment[candidate_idx]
        is_first_shared_band = band[candidate_idx] == np.maximum(
            first_band[i], first_band[j]
        )
        keep_mask = is_first_shared_band & (ymin[i] <= ymax[j]) & (ymin[j] <= ymax[i])
        yield np.array([i[keep_mask], j[keep_mask]])


class Intersections(NamedTuple):
    """Proper crossings and endpoint touches between the segments of each group."""

    crossing: (
        np.ndarray
    )  # shape (2, n): segment pairs whose interiors cross at a single point
    host: np.ndarray  # per touch: the segment containing another segment's endpoint
    guest: np.ndarray  # per touch: the segment that the endpoint belongs to
    point: np.ndarray  # per touch: the endpoint


def find_intersections(
    group: np.ndarray, a: np.ndarray, b: np.ndarray
) -> Intersections:
    """Find all crossings and touches among the segments of each group."""
    batches = (
        _intersect_pairs(a, b, *pairs) for pairs in find_candidate_pairs(group, a, b)
    )
    return Intersections(*map(np.hstack, zip(*batches)))


def _intersect_pairs(
    a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray
) -> Intersections:
    host, guest = np.concatenate([i, i, j, j]), np.concatenate([j, j, i, i])
    point = np.concatenate([a[j], b[j], a[i], b[i]])
    side = orientation(a[host], b[host], point)
    pair_sides = side.reshape(4, -1)
    crosses = (pair_sides[0] * pair_sides[1] < 0) & (pair_sides[2] * pair_sides[3] < 0)
    host, guest, point = (column[side == 0] for column in (host, guest, point))
    on_segment = (np.minimum(a[host], b[host]) <= point) & (
        point <= np.maximum(a[host], b[host])
    )
    return Intersections(
        np.array([i[crosses], j[crosses]]),
        host[on_segment],
        guest[on_segment],
        point[on_segment],
    )


def find_enclosing_loops(
    point_group: np.ndarray,
    points: np.ndarray,
    segment_group: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    loop_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each point with the closed loops in its group that contain it, using even-odd ray casting."""
    sort_keys = as_points(point_group, points.real)
    order = sort_keys.argsort()
    left, right = np.minimum(a, b), np.maximum(a, b)
    segment, sorted_idx = expand_ranges(
        *(
            sort_keys[order].searchsorted(as_points(segment_group, p.real))
            for p in (left, right)
        )
    )
    is_below = orientation(left[segment], right[segment], points[order[sorted_idx]]) > 0
    loop_count = loop_ids.max(initial=0) + 1
    pair_keys, crossing_counts = np.unique(
        (order[sorted_idx] * loop_count + loop_ids[segment])[is_below],
        return_counts=True,
    )
    return np.divmod(pair_keys[crossing_counts % 2 == 1], loop_count)
