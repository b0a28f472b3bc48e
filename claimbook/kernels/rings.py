"""The polygon rings of a batch of shapes, stored as flat arrays.

Points are represented as complex numbers ``x + yj``, which NumPy compares and sorts by X, then Y.
"""

from typing import NamedTuple

import numpy as np

from claimbook.kernels.encoding import POLYGON, Shape
from claimbook.kernels.segments import as_points, next_in_loop, run_starts, orientation


class Rings(NamedTuple):
    """Ring vertices in stored order. Empty rings and polygons are omitted."""

    points: np.ndarray
    ring: np.ndarray  # per vertex: ring index
    polygon: np.ndarray  # per ring: polygon index, unique across the batch
    is_shell: np.ndarray  # per ring
    row: np.ndarray  # per ring: row index of its shape in the batch
    row_count: int

    @classmethod
    def of(cls, shapes: list[Shape | None]) -> "Rings":
        polygons = [
            (row, polygon)
            for row, shape in enumerate(shapes)
            if shape
            for polygon in shape.members(POLYGON)
        ]
        arrays, ring_metadata = [np.empty((0, 2))], []
        for polygon_idx, (row, polygon) in enumerate(polygons):
            for ring_idx, vertices in enumerate(polygon.parts):
                if len(vertices):
                    arrays.append(vertices[:, :2])
                    ring_metadata.append((len(vertices), polygon_idx, ring_idx, row))
        ring_sizes, polygon, ring_idx, row = (
            np.array(ring_metadata, np.int64).reshape(-1, 4).T
        )
        points = as_points(*np.concatenate(arrays).T)
        return cls(
            points,
            np.arange(len(ring_sizes)).repeat(ring_sizes),
            polygon,
            ring_idx == 0,
            row,
            len(shapes),
        )

    def keep(self, indexer: np.ndarray) -> "Rings":
        return self._replace(points=self.points[indexer], ring=self.ring[indexer])

    def of_rows(self, row_mask: np.ndarray) -> "Rings":
        """Filter to the vertices of rows selected by ``row_mask``, preserving ring and row indices."""
        return self.keep(row_mask[self.row[self.ring]])

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each ring's first and last vertex."""
        is_start = run_starts(self.ring)
        return np.flatnonzero(is_start), np.flatnonzero(np.roll(is_start, -1))

    def corners(self) -> "Rings":
        """Return the rings without closing vertices or consecutive duplicates."""
        return self.keep(self.points != self.points[next_in_loop(self.ring)])

    def counter_clockwise(self) -> np.ndarray:
        """Test each simple ring for CCW orientation at its minimum vertex; exact even for slivers."""
        corners = self.corners()
        points = corners.points
        next_idx = next_in_loop(corners.ring)
        first, last = corners.ends()
        min_point = np.minimum.reduceat(points, first).repeat(last - first + 1)
        before_min = np.flatnonzero(points[next_idx] == min_point)
        after_min = next_idx[next_idx[before_min]]
        is_ccw = np.zeros(len(self.row), bool)
        is_ccw[corners.ring[before_min]] = (
            orientation(points[before_min], min_point[before_min], points[after_min])
            > 0
        )
        return is_ccw

    def oriented(self) -> "Rings":
        """Orient valid rings with the interior on the left: shells counter-clockwise, holes clockwise."""
        first, last = self.ends()
        vertex_idx = np.arange(len(self.points))
        needs_reversal = (self.counter_clockwise() != self.is_shell)[self.ring]
        reversed_idx = (first + last).repeat(last - first + 1) - vertex_idx
        return self._replace(
            points=self.points[np.where(needs_reversal, reversed_idx, vertex_idx)]
        )

    def areas(self) -> np.ndarray:
        """Compute the area of each valid shape using the shoelace formula."""
        local_points = self.points - self.points[self.ends()[0]][self.ring]
        triangle_areas = (
            local_points.conj() * local_points[next_in_loop(self.ring)]
        ).imag / 2
        ring_areas = np.abs(np.bincount(self.ring, triangle_areas, len(self.row)))
        return np.bincount(
            self.row, np.where(self.is_shell, ring_areas, -ring_areas), self.row_count
        )

    def bounds(self) -> np.ndarray:
        """Return bounding boxes as xmin, ymin, xmax and ymax arrays, with NaN for empty shapes."""
        row = self.row[self.ring]
        first = np.flatnonzero(run_starts(row))
        bounds = np.full((4, self.row_count), np.nan)
        bounds[:, row[first]] = [
            ufunc.reduceat(ordinates, first)
            for ufunc in (np.minimum, np.maximum)
            for ordinates in (self.points.real, self.points.imag)
        ]
        return bounds

    def clipped(self, boxes: np.ndarray) -> "Rings":
        """Clip each shape's rings to its box (Sutherland-Hodgman); edges may overlap along its sides."""
        rings = self
        for side, limits in enumerate(boxes):
            axis = side % 2
            next_idx = next_in_loop(rings.ring)
            xy = np.column_stack([rings.points.real, rings.points.imag])
            limit = limits[rings.row[rings.ring]]
            signed_distance = xy[:, axis] - limit if side < 2 else limit - xy[:, axis]
            crosses = np.sign(signed_distance) * np.sign(signed_distance[next_idx]) < 0
            # Interpolate from the inside endpoint so rings sharing an edge get the same intersection.
            inside_idx = np.where(signed_distance > 0, np.arange(len(xy)), next_idx)[
                crosses
            ]
            outside_idx = np.where(signed_distance > 0, next_idx, np.arange(len(xy)))[
                crosses
            ]
            fraction = signed_distance[inside_idx] / (
                signed_distance[inside_idx] - signed_distance[outside_idx]
            )
            intersections = xy.copy()
            intersections[crosses] = xy[inside_idx] + fraction[:, None] * (
                xy[outside_idx] - xy[inside_idx]
            )
            intersections[:, axis] = limit
            keep_mask = np.column_stack([signed_distance >= 0, crosses])
            points = as_points(*np.stack([xy, intersections], axis=1)[keep_mask].T)
            rings = rings._replace(
                points=points, ring=rings.ring.repeat(keep_mask.sum(axis=1))
            )
        return rings
