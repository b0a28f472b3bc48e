"""Reference geometry operations backed by the JTS library that ships with Spark."""

import math
from collections import Counter
from itertools import combinations, groupby, pairwise, permutations

from tests.support import shapes


class Jts:
    def __init__(self, spark):
        self._java = spark._jvm
        jts = spark._jvm.org.locationtech.jts
        self._reader = jts.io.WKBReader()
        self._writer = jts.io.WKBWriter(2, 2)
        self._text_reader = jts.io.WKTReader()
        self._overlay = jts.operation.overlayng.OverlayNGRobust
        self._polygonizer = jts.operation.polygonize.Polygonizer
        self._surfaces = {}

    def read(self, wkb):
        return self._reader.read(wkb)

    def line(self, vertices):
        return self._text_reader.read(
            f"LINESTRING({','.join(f'{x!r} {y!r}' for x, y in vertices)})"
        )

    def plain(self, geometry):
        return shapes.read(bytes(self._writer.write(geometry)))

    def bounds(self, geometry):
        xs, ys = zip(
            *(v for ring in shapes.get_2d_rings(self.plain(geometry)) for v in ring)
        )
        return min(xs), min(ys), max(xs), max(ys)

    def union(self, geometries):
        collection = self._java.java.util.ArrayList()
        for geometry in geometries:
            collection.add(geometry)
        return self._overlay.union(collection)

    def shared_area(self, left, right):
        return self._overlay.overlay(left, right, 1).getArea()

    def reason(self, shape):
        """Check each validity rule in order and return the first failure, or None if valid."""
        rings = shapes.get_2d_rings(shape)
        if not all(
            math.isfinite(value)
            for ring in rings
            for vertex in ring
            for value in vertex
        ):
            return "Invalid coordinate"
        if any(ring[0] != ring[-1] for ring in rings):
            return "Ring is not closed"
        if any(len(list(groupby(ring))) < 4 for ring in rings):
            return "Too few points"
        if self.read(shapes.to_canonical_wkb(shape, flat=True)).isValid():
            return None
        parts = [
            [self.read(shapes.polygon([v[:2] for v in ring])) for ring in polygon]
            for polygon in shape.polygons
        ]
        ring_polygons = [ring_polygon for part in parts for ring_polygon in part]
        if not all(ring_polygon.isValid() for ring_polygon in ring_polygons) or any(
            a.overlaps(b) or a.relate(b, "****1****")
            for a, b in combinations(ring_polygons, 2)
        ):
            return "Self-intersection"
        if any(not shell.covers(hole) for shell, *holes in parts for hole in holes):
            return "Hole lies outside shell"
        if any(a.covers(b) for _, *holes in parts for a, b in permutations(holes, 2)):
            return "Holes are nested"
        for (shell, *holes), (inner, *_) in permutations(parts, 2):
            if shell.covers(inner) and not any(hole.covers(inner) for hole in holes):
                return "Nested shells"
        return "Interior is disconnected"

    def repair(self, shape):
        """Return the repaired surface (or None) and whether any linework is left over.

        Polygonizes the linework and keeps alternating layers of faces, from the outside in.
        """
        rings = [
            [v for v in r if all(map(math.isfinite, v))]
            for r in shapes.get_2d_rings(shape)
        ]
        segments = {
            tuple(sorted(e)) for r in rings for e in pairwise(r + r[:1]) if e[0] != e[1]
        }
        if not segments:
            return None, False
        linework = self.union(map(self.line, segments))
        polygonizer = self._polygonizer()
        polygonizer.add(linework)
        faces = [
            (
                face,
                [
                    frozenset(e)
                    for r in shapes.get_2d_rings(self.plain(face))
                    for e in pairwise(r)
                ],
            )
            for face in polygonizer.getPolygons().toArray()
        ]
        filled_faces, is_odd_depth = [], True
        while faces:
            edge_counts = Counter(edge for _, edges in faces for edge in edges)
            outer_mask = [
                any(edge_counts[edge] == 1 for edge in edges) for _, edges in faces
            ]
            filled_faces += [
                face
                for (face, _), is_outer in zip(faces, outer_mask)
                if is_outer and is_odd_depth
            ]
            faces, is_odd_depth = [
                face for face, is_outer in zip(faces, outer_mask) if not is_outer
            ], not is_odd_depth
        if not filled_faces:
            return None, True
        surface = self.union(filled_faces)
        return surface, not math.isclose(linework.getLength(), surface.getLength())

    def surface(self, shape):
        """Return the shape's 2D polygonal geometry, repaired if invalid, or None if it has none."""
        if shape is None or not shapes.get_2d_rings(shape):
            return None
        wkb = shapes.to_canonical_wkb(shape, flat=True)
        if wkb not in self._surfaces:
            self._surfaces[wkb] = (
                self.repair(shape)[0] if self.reason(shape) else self.read(wkb)
            )
        return self._surfaces[wkb]
