"""Noding: split ring edges so that they intersect only at their endpoints."""

from typing import NamedTuple

import numpy as np

from claimbook.kernels.rings import Rings
from claimbook.kernels.segments import (
    as_points,
    find_intersections,
    next_in_loop,
    find_candidate_pairs,
    run_starts,
    orientation,
    to_common_denominator,
)


class Edges(NamedTuple):
    """The edges of a batch of shapes, each with its shape's row index in the batch."""

    row: np.ndarray
    a: np.ndarray
    b: np.ndarray
    winding: (
        np.ndarray
    )  # number of ring traversals from a to b, minus those from b to a

    def take(self, indexer: np.ndarray) -> "Edges":
        return Edges(*(column[indexer] for column in self))

    def of_rows(self, rows: np.ndarray, invert: bool = False) -> "Edges":
        return self.take(np.isin(self.row, rows, invert=invert))


def node_edges(rings: Rings, grid_size: float = 0.0) -> Edges:
    """Return the rings' noded, deduplicated edges, snapped to a grid if ``grid_size`` is set.

    Without a grid, input vertices are preserved exactly. However, rounding an intersection point
    shifts its edges slightly. In the rare case that this creates new intersections, the whole shape
    is snap-rounded to the finest grid that its coordinates allow.
    """
    end_points = rings.points[next_in_loop(rings.ring)]
    edges = Edges(
        rings.row[rings.ring], rings.points, end_points, np.ones_like(rings.ring)
    )
    if grid_size:
        return _snap_round(edges, np.full(rings.row_count, grid_size))
    edges = _deduplicate_edges(edges)
    split_idx, split_points = _find_intersections(edges)
    noded = _split_edges(edges, split_idx, split_points)
    changed = noded.of_rows(edges.row[split_idx])
    rows_to_snap = changed.row[_find_intersections(changed)[0]]
    snapped = _snap_round(
        edges.of_rows(rows_to_snap), 4 * np.spacing(abs(rings.bounds()).max(axis=0))
    )
    return Edges(
        *map(np.concatenate, zip(noded.of_rows(rows_to_snap, invert=True), snapped))
    )


def _find_intersections(
    edges: Edges, grid_sizes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edge index and point of every intersection in an edge's interior."""
    (i, j), host, _, point = find_intersections(edges.row, edges.a, edges.b)
    is_interior = (point != edges.a[host]) & (point != edges.b[host])
    cell_sizes = np.zeros(len(i)) if grid_sizes is None else grid_sizes[edges.row[i]]
    pairs = np.column_stack(
        [edges.a[i], edges.b[i], edges.a[j], edges.b[j], cell_sizes]
    ).tolist()
    crossings = np.array([_crossing_point(*pair) for pair in pairs], complex) + 0.0
    return (
        np.r_[host[is_interior], i, j],
        np.r_[point[is_interior], crossings, crossings],
    )


def _crossing_point(
    a: complex, b: complex, c: complex, d: complex, grid_size: complex
) -> complex:
    """Intersect two segments, rounding only once so all segments through a point give the same result."""
    (ax, ay, bx, by, cx, cy, dx, dy, cell_size, _), scale = to_common_denominator(
        a, b, c, d, grid_size
    )
    denominator = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
    t_numerator = (cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)
    xy_numerators = (
        ax * denominator + (bx - ax) * t_numerator,
        ay * denominator + (by - ay) * t_numerator,
    )
    if cell_size:
        return (
            complex(
                *(
                    (2 * value + denominator * cell_size)
                    // (2 * denominator * cell_size)
                    for value in xy_numerators
                )
            )
            * grid_size
        )
    return complex(*(value / (denominator * scale) for value in xy_numerators))


def _snap_round(edges: Edges, grid_sizes: np.ndarray) -> Edges:
    """Snap each edge to the centre of every hot pixel (cell with a vertex or crossing) it intersects.

    This leaves no crossings (Hobby, "Practical segment intersection with finite precision output").
    """
    cell_size = grid_sizes[edges.row]
    a, b = (
        as_points(np.rint(p.real / cell_size), np.rint(p.imag / cell_size)) * cell_size
        for p in edges[1:3]
    )
    row, a, b, _ = edges = _deduplicate_edges(edges._replace(a=a, b=b))
    split_idx, split_points = _find_intersections(edges, grid_sizes)
    pixel_row, centre = np.r_[row, row, row[split_idx]], np.r_[a, b, split_points]
    order = np.lexsort((centre, pixel_row))
    hot_pixels = order[run_starts(pixel_row[order], centre[order])]
    batches = find_candidate_pairs(
        np.r_[row, pixel_row[hot_pixels]],
        np.r_[a, centre[hot_pixels]],
        np.r_[b, centre[hot_pixels]],
    )
    edge, pixel = np.sort(np.hstack(list(batches)), axis=0)
    is_edge_pixel_pair = (edge < len(row)) & (pixel >= len(row))
    edge, centre = (
        edge[is_edge_pixel_pair],
        centre[hot_pixels[pixel[is_edge_pixel_pair] - len(row)]],
    )
    # An edge hits a pixel if it passes between two opposite corners; only the lower left is inclusive.
    is_descending = a[edge].imag > b[edge].imag
    left_corner_offset = (
        grid_sizes[row[edge]] / 2 * np.where(is_descending, 1 + 1j, -1 + 1j)
    )
    left, right = (
        orientation(a[edge], b[edge], centre + sign * left_corner_offset)
        for sign in (1, -1)
    )
    intersects = (left > 0) & ((right < 0) | (right == 0) & is_descending)
    return _split_edges(edges, edge[intersects], centre[intersects])


def _deduplicate_edges(edges: Edges) -> Edges:
    """Drop zero-length edges, orient the rest so ``a < b``, and merge duplicates, summing windings."""
    row, a, b, winding = edges.take(edges.a != edges.b)
    edges = Edges(
        row, np.minimum(a, b), np.maximum(a, b), np.where(a < b, winding, -winding)
    )
    edges = edges.take(np.lexsort((edges.b, edges.a, edges.row)))
    group_starts = np.flatnonzero(run_starts(edges.row, edges.a, edges.b))
    return edges.take(group_starts)._replace(
        winding=np.add.reduceat(edges.winding, group_starts)
    )


def _split_edges(
    edges: Edges, split_idx: np.ndarray, split_points: np.ndarray
) -> Edges:
    """Split each edge in ``split_idx`` at its corresponding point and deduplicate the result."""
    all_idx = np.arange(len(edges.row))
    edge = np.r_[all_idx, all_idx, split_idx]
    point = np.r_[edges.a, edges.b, split_points]
    is_ascending = (edges.a.imag <= edges.b.imag)[edge]
    order = np.lexsort(
        (np.where(is_ascending, point.imag, -point.imag), point.real, edge)
    )
    edge, point = edge[order], point[order]
    sub_edges = Edges(
        edges.row[edge[1:]], point[:-1], point[1:], edges.winding[edge[1:]]
    )
    return _deduplicate_edges(sub_edges.take(edge[1:] == edge[:-1]))
