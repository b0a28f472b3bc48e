"""Surfaces as nested arrays of edges, which built-in expressions can work on.

An *edge* is a struct ``(x1, y1, x2, y2)`` with the surface on its left. A *box* is any struct with
the four bounds. A *run* is a box with a few consecutive ``edges``, and a *surface* is a box with
all its ``runs``.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

EDGES_PER_RUN = 16


def split_edge_runs(polygons: Column | str) -> Column:
    """Cut oriented polygons, as nested arrays of points, into runs."""

    def stretches(ring: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(ring) - 1, F.lit(EDGES_PER_RUN))
        return F.transform(
            starts, lambda start: F.slice(ring, start, EDGES_PER_RUN + 1)
        )

    def run(points: Column) -> Column:
        def edge(end: Column, before: Column) -> Column:
            return _named_struct(
                x1=points[before].x, y1=points[before].y, x2=end.x, y2=end.y
            )

        return _named_struct(
            min_x=F.array_min(points.x),
            min_y=F.array_min(points.y),
            max_x=F.array_max(points.x),
            max_y=F.array_max(points.y),
            edges=F.transform(F.slice(points, 2, EDGES_PER_RUN), edge),
        )

    return F.transform(F.flatten(F.transform(F.flatten(polygons), stretches)), run)


def area_and_centroid(surface: Column) -> Column:
    """A struct of the ``area``, ``centroid_x`` and ``centroid_y`` of a surface.

    Every edge adds the signed triangle between it and the least corner of the bounds.
    """

    def add(sums: Column, edge: Column) -> Column:
        x1 = edge.x1 - surface.min_x
        y1 = edge.y1 - surface.min_y
        x2 = edge.x2 - surface.min_x
        y2 = edge.y2 - surface.min_y
        area = (x1 * y2 - x2 * y1) / 2
        return _named_struct(
            area=sums.area + area,
            x=sums.x + area * (x1 + x2) / 3,
            y=sums.y + area * (y1 + y2) / 3,
        )

    def finish(sums: Column) -> Column:
        return _named_struct(
            area=sums.area,
            centroid_x=surface.min_x + F.zeroifnull(F.try_divide(sums.x, sums.area)),
            centroid_y=surface.min_y + F.zeroifnull(F.try_divide(sums.y, sums.area)),
        )

    zero = F.lit(0.0)
    return F.aggregate(
        F.flatten(surface.runs.edges),
        _named_struct(area=zero, x=zero, y=zero),
        add,
        finish,
    )


def boxes_within_distance(
    a: Column, b: Column, reach: float = 0.0, axes: str = "xy"
) -> Column:
    """Whether two boxes come within ``reach`` of each other along each of ``axes``."""
    return reduce(
        and_,
        (
            one[f"min_{axis}"] - reach <= other[f"max_{axis}"]
            for axis in axes
            for one, other in ((a, b), (b, a))
        ),
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
