"""Parse shapes from WKB, EWKB and WKT, and serialize them as little-endian ISO WKB."""

import re
import struct
from typing import NamedTuple

import numpy as np

# WKB type codes. Lines and collections are only produced by geometry repair.
LINE = 2
POLYGON = 3
MULTILINE = 5
MULTIPOLYGON = 6
COLLECTION = 7
POLYGONAL = (POLYGON, MULTIPOLYGON)
ANY_KIND = (LINE, POLYGON, MULTILINE, MULTIPOLYGON, COLLECTION)
MEMBER_KINDS = {
    MULTILINE: (LINE,),
    MULTIPOLYGON: (POLYGON,),
    COLLECTION: (LINE, POLYGON, MULTILINE, MULTIPOLYGON),
}

# Coordinate layouts and their ordinates per vertex, indexed by the ISO type code's thousands digit.
LAYOUTS = ("", "Z", "M", "ZM")
ORDINATES = (2, 3, 3, 4)

# Flags in an EWKB type code.
EWKB_Z = 0x80000000
EWKB_M = 0x40000000
EWKB_SRID = 0x20000000

_WKT = re.compile(r"\s*(MULTI)?POLYGON\s*(ZM|Z|M|)\s*(\bEMPTY|\(.*\))\s*", re.DOTALL)
_WKT_RING = re.compile(r"\(((?:(?!EMPTY)[^()])*)\)")
_WKT_POLYGON = re.compile(r"EMPTY|\(r(?:,r)*\)")


class Shape(NamedTuple):
    """A decoded geometry. ``parts`` holds vertex arrays for a line or polygon, otherwise child shapes."""

    kind: int
    layout: int
    parts: list

    def members(self, kind: int) -> list["Shape"]:
        """Flatten this shape into its individual lines or polygons of type ``kind``, in order."""
        if self.kind in MEMBER_KINDS:
            return [member for part in self.parts for member in part.members(kind)]
        return [self] if self.kind == kind else []


def from_wkb(blob: bytes | None, kinds: tuple[int, ...] = ANY_KIND) -> Shape | None:
    """Parse WKB or EWKB; return None unless it is exactly one shape with a type in ``kinds``."""
    if blob is None:
        return None
    try:
        shape, end = _read_shape(blob, 0, kinds)
    except (IndexError, ValueError, struct.error):
        return None
    return shape if end == len(blob) else None


def _read_shape(blob: bytes, offset: int, kinds: tuple[int, ...]) -> tuple[Shape, int]:
    uint_format, float_dtype = ((">I", ">f8"), ("<I", "<f8"))[blob[offset]]
    (type_code,) = struct.unpack_from(uint_format, blob, offset + 1)
    layout, kind = divmod(type_code & ~(EWKB_Z | EWKB_M | EWKB_SRID), 1000)
    if kind not in kinds:
        raise ValueError(f"unexpected shape type {kind}")
    layout |= bool(type_code & EWKB_Z) | bool(type_code & EWKB_M) << 1
    dims = ORDINATES[layout]
    offset += 9 if type_code & EWKB_SRID else 5
    part_count = 1
    if kind != LINE:
        (part_count,) = struct.unpack_from(uint_format, blob, offset)
        offset += 4
    parts = []
    for _ in range(part_count):
        if kind in MEMBER_KINDS:
            part, offset = _read_shape(blob, offset, MEMBER_KINDS[kind])
            if part.layout != layout:
                raise ValueError("members differ in their dimensions")
        else:
            (vertex_count,) = struct.unpack_from(uint_format, blob, offset)
            part = np.frombuffer(
                blob, float_dtype, vertex_count * dims, offset + 4
            ).reshape(vertex_count, dims)
            offset += 4 + part.nbytes
        parts.append(part)
    return Shape(kind, layout, parts), offset


def from_wkt(text: str | None) -> Shape | None:
    """Parse WKT; return None unless it is exactly one POLYGON or MULTIPOLYGON."""
    has_valid_chars = text is not None and text.isascii() and "_" not in text
    match = _WKT.fullmatch(text.upper()) if has_valid_chars else None
    if not match:
        return None
    multi = match[1]
    layout = LAYOUTS.index(match[2])
    tokens = _WKT_RING.split(match[3])
    # Replace each ring with the placeholder "r", leaving only the nesting to validate.
    structure = "".join("r".join(tokens[::2]).split())
    polygon_tokens = (
        _WKT_POLYGON.findall(structure) if structure != "EMPTY" or not multi else []
    )
    expected = f"({','.join(polygon_tokens)})" if multi else "".join(polygon_tokens[:1])
    if structure not in (expected, "EMPTY"):
        return None
    try:
        rings = [
            np.array([v.split() for v in ring.split(",")], float)
            for ring in tokens[1::2]
        ]
    except ValueError:
        return None
    if any(ring.shape[1] != ORDINATES[layout] for ring in rings):
        return None
    ring_iter = iter(rings)
    polygons = [
        Shape(
            POLYGON, layout, [next(ring_iter) for _ in range(polygon_token.count("r"))]
        )
        for polygon_token in polygon_tokens
    ]
    return Shape(MULTIPOLYGON, layout, polygons) if multi else polygons[0]


def to_wkb(shape: Shape | None, flat: bool = False) -> bytes | None:
    """Serialize to canonical WKB, normalizing negative zeros and NaNs; ``flat`` drops Z and M."""
    if shape is None:
        return None
    chunks = [struct.pack("<BI", 1, shape.kind + (0 if flat else 1000 * shape.layout))]
    if shape.kind != LINE:
        chunks.append(struct.pack("<I", len(shape.parts)))
    for part in shape.parts:
        if shape.kind in MEMBER_KINDS:
            chunks.append(to_wkb(part, flat))
        else:
            ordinates = (part[:, :2] if flat else part) + 0.0
            ordinates[np.isnan(ordinates)] = np.nan
            chunks += [
                struct.pack("<I", len(part)),
                ordinates.astype("<f8", copy=False).tobytes(),
            ]
    return b"".join(chunks)
