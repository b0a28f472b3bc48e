"""Geometries as nested lists, with a WKB reader and writer independent of the library."""

import json
import math
import re
import struct
from typing import NamedTuple


class PlainShape(NamedTuple):
    """``polygons`` is a list of polygons, each a list of rings, each a list of vertex tuples."""

    polygons: list
    multi: bool = False
    extra: str = ""


def box(x, y, width, height=None):
    height = height or width
    return [(x, y), (x + width, y), (x + width, y + height), (x, y + height), (x, y)]


def polygon(*rings):
    """Return the canonical WKB of a single 2D polygon."""
    return write(PlainShape([list(rings)]))


def parse_text(text):
    match = re.fullmatch(
        r"\s*(MULTI)?POLYGON\s*(ZM|Z|M|)\s*(EMPTY|\(.*\))\s*", (text or "").upper()
    )
    if not match:
        return None
    vertices = re.sub(r"[^(),]*\d[^(),]*", lambda m: json.dumps(m[0]), match[3])
    try:
        nested = json.loads(
            vertices.replace("(", "[").replace(")", "]").replace("EMPTY", "[]")
        )
    except ValueError:
        return None
    polygons = [
        [[tuple(map(float, vertex.split())) for vertex in ring] for ring in rings]
        for rings in (nested if match[1] else [nested])
    ]
    return PlainShape(polygons, bool(match[1]), match[2])


def to_wkt(shape):
    def format_list(items):
        return f"({','.join(items)})" if items else "EMPTY"

    bodies = [
        format_list(
            [
                format_list([" ".join(map(repr, vertex)) for vertex in ring])
                for ring in rings
            ]
        )
        for rings in shape.polygons
    ]
    geom_type, body = (
        ("MULTIPOLYGON", format_list(bodies)) if shape.multi else ("POLYGON", bodies[0])
    )
    return f"{geom_type} {shape.extra} {body}"


def wkt_to_wkb(text):
    return write(parse_text(text))


def write(shape, order="<", srid=None):
    """Serialize a geometry as ISO WKB, or as EWKB if an ``srid`` is given."""

    def pack_header(geom_type, count, header_srid):
        has_z = "Z" in shape.extra
        has_m = "M" in shape.extra
        flags = has_z << 31 | has_m << 30 | bool(header_srid) << 29
        type_code = (
            geom_type | flags if srid else geom_type + 1000 * has_z + 2000 * has_m
        )
        fields = [type_code, *([header_srid] if header_srid else []), count]
        return struct.pack(f"{order}B{len(fields)}I", order == "<", *fields)

    blob = pack_header(6, len(shape.polygons), srid) if shape.multi else b""
    for rings in shape.polygons:
        blob += pack_header(3, len(rings), None if shape.multi else srid)
        for ring in rings:
            values = [value for vertex in ring for value in vertex]
            blob += struct.pack(f"{order}I{len(values)}d", len(ring), *values)
    return blob


def read(blob):
    """Parse a polygon or multipolygon in any WKB dialect; return None unless all bytes parse."""
    offset = 0

    def unpack_next(fmt):
        nonlocal offset
        offset += struct.calcsize(fmt)
        return struct.unpack(fmt, blob[offset - struct.calcsize(fmt) : offset])

    def read_geometry(allowed_types):
        order = "><"[unpack_next("B")[0]]
        (code,) = unpack_next(f"{order}I")
        dim_code, geom_type = divmod(code & 0xFFFFFFF, 1000)
        extra_dims = (
            ["", "Z", "M", "ZM"][dim_code] + "Z" * (code >> 31) + "M" * (code >> 30 & 1)
        )
        count = unpack_next(f"{order}{1 + (code >> 29 & 1)}I")[-1]
        if allowed_types.index(geom_type):
            return PlainShape(
                [read_geometry([3]).polygons[0] for _ in range(count)], True, extra_dims
            )
        vertex_fmt = f"{order}{2 + len(extra_dims)}d"
        return PlainShape(
            [
                [
                    [unpack_next(vertex_fmt) for _ in range(*unpack_next(f"{order}I"))]
                    for _ in range(count)
                ]
            ],
            False,
            extra_dims,
        )

    try:
        parsed = read_geometry([3, 6])
    except (IndexError, TypeError, ValueError, struct.error):
        return None
    return parsed if offset == len(blob) else None


def map_vertices(shape, transform):
    return shape._replace(
        polygons=[[list(map(transform, r)) for r in rings] for rings in shape.polygons]
    )


def to_canonical_wkb(shape, flat=False):
    if shape is None:
        return None
    if flat:
        shape = map_vertices(shape, lambda vertex: vertex[:2])._replace(extra="")
    return write(
        map_vertices(
            shape, lambda v: [math.nan if math.isnan(x) else x + 0.0 for x in v]
        )
    )


def get_2d_rings(shape):
    return [
        [vertex[:2] for vertex in ring]
        for rings in shape.polygons
        for ring in rings
        if ring
    ]


def random_shape(rng, size=6):
    """Generate a random geometry on a small grid, so edges often cross, touch or coincide."""

    def random_ring():
        if rng.random() < 0.5:
            x, y = rng.randrange(size), rng.randrange(size)
            vertices = box(x, y, rng.randint(1, size - x), rng.randint(1, size - y))[
                :-1
            ]
        else:
            count = rng.choice([3, 3, 3, 4, 5, 7])
            vertices = [
                (rng.randint(0, size), rng.randint(0, size)) for _ in range(count)
            ]
        vertices = vertices[:: rng.choice([1, -1])]
        return [*vertices, vertices[0]]

    def random_polygon():
        shell = box(0, 0, size) if rng.random() < 0.3 else random_ring()
        return [shell, *(random_ring() for _ in range(rng.choice([0, 0, 1, 1, 2, 3])))]

    polygons = [random_polygon() for _ in range(rng.choice([1, 1, 1, 2, 2, 3]))]
    return PlainShape(polygons, len(polygons) > 1 or rng.random() < 0.3)


# (WKT, invalidity reason, repaired area, repaired polygon count, whether repair leaves lines)
KNOWN_SHAPES = {
    "square": ("POLYGON((0 0,2 0,2 2,0 2,0 0))", None, 4, 1, False),
    "rotated": ("POLYGON((2 0,2 2,0 2,0 0,2 0))", None, 4, 1, False),
    "repeated": ("POLYGON((0 0,2 0,2 0,2 2,0 2,0 0))", None, 4, 1, False),
    "donut": (
        "POLYGON((0 0,4 0,4 4,0 4,0 0),(1 1,2 1,2 2,1 2,1 1))",
        None,
        15,
        1,
        False,
    ),
    "touching_hole": (
        "POLYGON((0 0,4 0,4 4,0 4,0 0),(2 0,3 1,1 1,2 0))",
        None,
        15,
        1,
        False,
    ),
    "island": (
        "MULTIPOLYGON(((0 0,6 0,6 6,0 6,0 0),(1 1,5 1,5 5,1 5,1 1)),((2 2,3 2,3 3,2 3,2 2)))",
        None,
        21,
        2,
        False,
    ),
    "empty": ("POLYGON EMPTY", None, 0, 0, False),
    "partly_empty": ("MULTIPOLYGON(EMPTY,((0 0,2 0,2 2,0 2,0 0)))", None, 4, 1, False),
    "square_z": ("POLYGON Z ((0 0 5,2 0 5,2 2 5,0 2 5,0 0 5))", None, 4, 1, False),
    "square_m": ("POLYGON M ((0 0 7,2 0 7,2 2 7,0 2 7,0 0 8))", None, 4, 1, False),
    "square_zm": (
        "POLYGON ZM ((0 0 5 7,2 0 5 7,2 2 5 7,0 2 5 7,0 0 5 7))",
        None,
        4,
        1,
        False,
    ),
    "open": ("POLYGON((0 0,2 0,2 2,0 2))", "Ring is not closed", 4, 1, False),
    "infinite": (
        "POLYGON((0 0,2 0,1e999 1,2 2,0 2,0 0))",
        "Invalid coordinate",
        4,
        1,
        False,
    ),
    "too_few": ("POLYGON((0 0,1 1,1 1,0 0))", "Too few points", 0, 0, True),
    "dot": ("POLYGON((1 1,1 1,1 1,1 1))", "Too few points", 0, 0, False),
    "bowtie": ("POLYGON((0 0,2 2,2 0,0 2,0 0))", "Self-intersection", 2, 2, False),
    "bowtie_z": (
        "POLYGON Z ((0 0 5,2 2 5,2 0 5,0 2 5,0 0 5))",
        "Self-intersection",
        2,
        2,
        False,
    ),
    "overlap": (
        "MULTIPOLYGON(((0 0,2 0,2 2,0 2,0 0)),((1 1,3 1,3 3,1 3,1 1)))",
        "Self-intersection",
        6,
        2,
        False,
    ),
    "side_by_side": (
        "MULTIPOLYGON(((0 0,2 0,2 2,0 2,0 0)),((2 0,4 0,4 2,2 2,2 0)))",
        "Self-intersection",
        8,
        1,
        True,
    ),
    "twice": (
        "MULTIPOLYGON(((0 0,2 0,2 2,0 2,0 0)),((0 0,2 0,2 2,0 2,0 0)))",
        "Self-intersection",
        4,
        1,
        False,
    ),
    "spike": (
        "POLYGON((0 0,2 0,2 2,3 3,2 2,0 2,0 0))",
        "Self-intersection",
        4,
        1,
        True,
    ),
    "flat": ("POLYGON((0 0,1 0,2 0,0 0))", "Self-intersection", 0, 0, True),
    "self_touch": (
        "POLYGON((0 0,2 0,1 1,3 1,2 0,4 0,4 4,0 4,0 0))",
        "Self-intersection",
        15,
        1,
        False,
    ),
    "hole_outside": (
        "POLYGON((0 0,2 0,2 2,0 2,0 0),(3 3,4 3,4 4,3 4,3 3))",
        "Hole lies outside shell",
        5,
        2,
        False,
    ),
    "nested_holes": (
        "POLYGON((0 0,6 0,6 6,0 6,0 0),(1 1,5 1,5 5,1 5,1 1),(2 2,3 2,3 3,2 3,2 2))",
        "Holes are nested",
        21,
        2,
        False,
    ),
    "nested_shells": (
        "MULTIPOLYGON(((0 0,4 0,4 4,0 4,0 0)),((1 1,2 1,2 2,1 2,1 1)))",
        "Nested shells",
        15,
        1,
        False,
    ),
    "split": (
        "POLYGON((0 0,4 0,4 4,0 4,0 0),(0 2,2 1,4 2,2 3,0 2))",
        "Interior is disconnected",
        12,
        2,
        False,
    ),
}


def known(name):
    return name and wkt_to_wkb(KNOWN_SHAPES[name][0])
