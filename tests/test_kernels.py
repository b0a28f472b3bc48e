"""Tests for the geometry kernels, using hand-computed cases and JTS as a reference."""

import math
import struct
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimbook.functions.shapes import (
    SLICE_BYTES,
    canonical,
    apply_in_slices,
    is_plain_polygon,
)
from claimbook.kernels import thinning
from claimbook.kernels.encoding import (
    LINE,
    POLYGON,
    POLYGONAL,
    from_wkb,
    from_wkt,
    to_wkb,
)
from claimbook.kernels.graph import least_connected
from claimbook.kernels.rings import Rings
from claimbook.kernels.validity import INVALID_REASONS, invalid_reasons
from tests.support import plain, shapes
from tests.support.tables import collect_tuples

SQUARE = shapes.known("square")
ANY_FLOAT = st.floats()
# Repair needs the difference of any two finite ordinates to be finite too.
NON_OVERFLOWING_FLOATS = st.floats(-1e300, 1e300) | st.sampled_from(
    [math.nan, math.inf, -math.inf]
)


def decode(plain_shapes):
    return [from_wkb(shapes.write(shape)) for shape in plain_shapes]


def summarize_shapes(batch):
    areas = Rings.of(batch).areas()
    return [
        (a, len(s.members(POLYGON)), bool(s.members(LINE)))
        for a, s in zip(areas, batch)
    ]


def rotate_and_translate(shape, rng):
    """Rotate a grid shape and move it far from the origin, so exact touches become inexact."""
    angle = rng.choice([0.3, 1.0])
    rotation = complex(math.cos(angle), math.sin(angle)) * 97.3
    offset = complex(4e6 + 0.1, -3e6 + 0.7)
    return shapes.map_vertices(
        shape, lambda v: ((p := complex(*v) * rotation + offset).real, p.imag)
    )


@st.composite
def any_shapes(draw, ordinates=ANY_FLOAT):
    extra_dims = draw(st.sampled_from(["", "Z", "M", "ZM"]))
    is_multi = draw(st.booleans())
    rings = st.lists(
        st.lists(
            st.tuples(*[ordinates] * (2 + len(extra_dims))), min_size=1, max_size=5
        ),
        max_size=3,
    )
    return shapes.PlainShape(
        draw(st.lists(rings, max_size=3)) if is_multi else [draw(rings)],
        is_multi,
        extra_dims,
    )


@given(any_shapes(), st.sampled_from("<>"), st.sampled_from([None, 4674]))
def test_wkb_dialects_and_wkt_produce_same_canonical_wkb(shape, byte_order, srid):
    expected = shapes.to_canonical_wkb(shape)
    decoded = from_wkb(shapes.write(shape, byte_order, srid))
    assert to_wkb(decoded) == expected
    assert to_wkb(from_wkb(expected)) == expected
    assert to_wkb(from_wkt(shapes.to_wkt(shape))) == expected
    assert to_wkb(decoded, flat=True) == shapes.to_canonical_wkb(shape, flat=True)


@given(any_shapes(), st.data())
def test_from_wkb_rejects_truncated_or_padded_input(shape, data):
    blob = shapes.write(shape)
    assert from_wkb(blob[: data.draw(st.integers(0, len(blob) - 1))]) is None
    assert from_wkb(blob + b"\x00") is None


@given(st.integers(0, len(SQUARE)), st.binary(max_size=12))
def test_corrupt_wkb_does_not_raise(position, noise):
    invalid_reasons(
        [from_wkb(SQUARE[:position] + noise + SQUARE[position + len(noise) :])]
    )


@pytest.mark.parametrize(
    "blob",
    [
        struct.pack("<BI2d", 1, 1, 0, 0),
        struct.pack("<BII4d", 1, 2, 2, 0, 0, 1, 1),
        struct.pack("<BII", 1, 7, 1) + SQUARE,
        struct.pack("<BII", 1, 1006, 1) + SQUARE,
        struct.pack("<BII", 1, 4003, 0),
        struct.pack("<BIII", 1, 3, 2**32 - 1, 2**32 - 1),
        b"\x02" + SQUARE[1:],
    ],
    ids=[
        "point",
        "line",
        "collection",
        "mixed dimensions",
        "no such layout",
        "huge counts",
        "no such order",
    ],
)
def test_from_wkb_rejects_non_polygonal_or_malformed_input(blob):
    assert from_wkb(blob, POLYGONAL) is None


@pytest.mark.parametrize(
    "text",
    [
        "",
        "POINT (1 2)",
        "POLYGON",
        "POLYGON ()",
        "POLYGON (())",
        "POLYGON (EMPTY",
        "POLYGONEMPTY",
        "POLYGON (0 0,1 1,0 1,0 0)",
        "POLYGON ((0 0,1 1,0 1,0 0)",
        "POLYGON ((0 0,1 1,0 1,0 0)) x",
        "POLYGON ((0 0,1 1,0 1,0 0))((0 0,1 1))",
        "POLYGON ((0 0,1 1,0 1,0 0),)",
        "POLYGON ((0 0,1 1 1,0 1,0 0))",
        "POLYGON ((0 0,1_0 1,0 1,0 0))",
        "POLYGON ((0 0,one 1,0 1,0 0))",
        "POLYGON Z ((0 0,1 1,0 1,0 0))",
        "POLYGON (((0 0,1 1,0 1,0 0)))",
        "MULTIPOLYGON ((0 0,1 1,0 1,0 0))",
        "MULTIPOLYGON ()",
    ],
)
def test_from_wkt_rejects_malformed_input(text):
    assert from_wkt(text) is None


def test_from_wkt_ignores_case_and_whitespace():
    assert to_wkb(from_wkt(" polygon\n( (0  0 , 2e0 0,+2 2.,\t0 2,-0 .0) ) ")) == SQUARE


def test_validation_distinguishes_touching_from_crossing_exactly():
    def polygon_with_hole_at(y):
        return from_wkb(
            shapes.polygon(
                [(0, 0), (9, 3), (0, 9), (0, 0)], [(3, y), (3, 3), (2, 3), (3, y)]
            )
        )

    heights = [math.nextafter(1, 2), 1, math.nextafter(1, 0)]
    assert invalid_reasons([polygon_with_hole_at(y) for y in heights]) == [
        None,
        None,
        "Self-intersection",
    ]


def test_invalid_reasons_match_jts_on_random_shapes(jts):
    rng = Random(1)
    random_shapes = [
        shapes.random_shape(rng, size) for size in (4, 6, 12) for _ in range(15_000)
    ]
    by_reason = plain.group_by(
        zip(random_shapes, invalid_reasons(decode(random_shapes))), lambda pair: pair[1]
    )
    assert set(by_reason) == {None, *INVALID_REASONS[2:]}
    for reason, pairs in by_reason.items():
        for shape, _ in rng.sample(pairs, min(len(pairs), 250)):
            assert jts.reason(shape) == reason, shapes.to_wkt(shape)


def test_large_star_polygon_is_validated_in_blocks():
    vertices = np.exp(2j * np.pi * np.arange(3_000) / 3_000) * np.tile(
        [50_000, 100], 1_500
    )
    star = [(vertex.real, vertex.imag) for vertex in [*vertices, vertices[0]]]
    self_intersecting = [*star[:1_000], star[1_004], *star[1_001:]]
    batch = [from_wkb(shapes.polygon(ring)) for ring in (star, self_intersecting)]
    assert invalid_reasons(batch) == [None, "Self-intersection"]


def test_simplification_keeps_holes_inside_shell():
    shell = [(0, 0), (25, -2.001), (50, -4), (100, 0), (100, 100), (0, 100), (0, 0)]
    shape = from_wkb(shapes.polygon(shell, shapes.box(49, -2, 1)))
    (simplified,) = thinning.simplify_shapes([shape], np.array([5.0]))
    assert invalid_reasons([simplified]) == [None]
    assert simplified.parts[0].tolist() == [
        list(vertex) for vertex in shell if vertex[0] != 25
    ]


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_least_connected(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    expected = plain.components(range(30), edges)
    assert least_connected(30, left, right).tolist() == [
        expected[node][0] for node in range(30)
    ]


SINGLE_RING_POLYGONS = st.lists(st.tuples(ANY_FLOAT, ANY_FLOAT), max_size=6).map(
    shapes.polygon
)
ANY_BYTES = st.one_of(
    SINGLE_RING_POLYGONS,
    st.builds(
        lambda blob, tail: blob + tail,
        SINGLE_RING_POLYGONS,
        st.binary(min_size=1, max_size=17),
    ),
    st.builds(lambda blob, size: blob[:size], SINGLE_RING_POLYGONS, st.integers(0, 45)),
    st.builds(
        shapes.write, any_shapes(), st.sampled_from("<>"), st.sampled_from([None, 4674])
    ),
)


@settings(max_examples=8)
@given(st.lists(ANY_BYTES, min_size=20, max_size=60))
def test_fast_path_matches_full_decoding(spark, blobs):
    suffixes = [
        struct.pack("<d", value) for value in (-0.0, math.nan, -math.nan, math.inf)
    ]
    blobs = [
        *blobs,
        *(SQUARE[:-8] + suffix for suffix in [*suffixes, b"\xff" * 8]),
        b"",
        None,
    ]
    df = spark.createDataFrame([(blob,) for blob in blobs], "shape binary")
    actual = collect_tuples(df.select(canonical("shape"), is_plain_polygon(df.shape)))
    for blob, (result, is_plain) in zip(blobs, actual, strict=True):
        assert result == to_wkb(from_wkb(blob, POLYGONAL)) and (
            result == blob or not is_plain
        )


def test_plain_polygons_of_any_size_use_fast_path(spark):
    large_polygon = shapes.polygon(
        [(1e3 * math.cos(n), -1e3 * n - 1) for n in range(200_000)]
    )
    df = spark.createDataFrame([(SQUARE,), (large_polygon,)], "shape binary")
    assert collect_tuples(df.select(is_plain_polygon(df.shape))) == [(True,)] * 2


@pytest.mark.parametrize(
    "wrapped", [lambda x: x, lambda x: x and [x], lambda x: [{"shape": x}]]
)
def test_slice_size_is_bounded_for_consecutive_large_values(wrapped):
    large_value, slice_sizes = bytes(100_000), []
    batch = pa.array(
        [wrapped(x) for x in [None] * 5_000 + [large_value] * 100 + [b"small"] * 5_000]
    )[3:]

    def record_slice_size(values, indices):
        slice_sizes.append(values.nbytes)
        return indices

    indices = pa.array(range(len(batch)))
    assert apply_in_slices(record_slice_size)(batch, indices) == indices
    assert max(slice_sizes) <= SLICE_BYTES + 2 * len(large_value)
