"""Column functions for WKB shapes. Nulls propagate, and malformed input never fails a job."""

from collections.abc import Callable
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from claimbook.kernels import faces, thinning
from claimbook.kernels.encoding import (
    COLLECTION,
    LINE,
    MULTIPOLYGON,
    ORDINATES,
    POLYGON,
    POLYGONAL,
    Shape,
    from_wkb,
    from_wkt,
    to_wkb,
)
from claimbook.kernels.rings import Rings
from claimbook.kernels.validity import invalid_reasons
from claimbook.schemas import BOUNDS

# Target input size per slice. Processing shapes takes about 50 times their size in memory.
SLICE_BYTES = 512 << 10

# Arrow batch limit for steps that write shapes: a Python worker holds several copies of its batch.
BATCH_BYTES = 4 << 20
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}

# Matches WKB decoded as one character per byte: a little-endian single-ring polygon header,
# followed by doubles that are not -0.0, NaN or infinite.
_PLAIN_POLYGON = r"(?s)\A\x01\x03\x00{3}\x01\x00{3}.{4}(?:(?!\x00{7}\x80|.{6}[\xF0-\xFF][\x7F\xFF]).{8})*+\z"

_RINGS_TYPE = pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
_BOUNDS_FIELDS = dict.fromkeys(BOUNDS, pa.float64())
_PIECE_TYPE = pa.struct({"shape": pa.binary(), **_BOUNDS_FIELDS})
_SIMPLIFIED_TYPE = pa.struct(
    {"shape": pa.binary(), "vertices_before": pa.int32(), "vertices_after": pa.int32()}
)
_REPAIRED_TYPE = pa.struct(
    {
        "reason": pa.string(),
        "replacement": pa.binary(),
        "area": pa.float64(),
        "polygon_count": pa.int32(),
        "has_lines": pa.bool_(),
        **_BOUNDS_FIELDS,
    }
)


def apply_in_slices(func: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Wrap a function of Arrow arrays so that it processes large batches one slice at a time."""

    @wraps(func)
    def wrapper(*columns: pa.Array) -> pa.Array:
        split_indices = []
        if columns[0].nbytes > SLICE_BYTES:
            sizes = _row_bytes(columns[0])
            split_indices = (
                np.flatnonzero(np.diff((sizes.cumsum() - sizes) // SLICE_BYTES)) + 1
            )
        bounds = pairwise([0, *split_indices, len(columns[0])])
        slices = ([column[start:stop] for column in columns] for start, stop in bounds)
        return pa.concat_arrays([func(*args) for args in slices])

    return wrapper


def _row_bytes(values: pa.Array) -> np.ndarray:
    """Estimate each value's size. An average would hide skew, as large shapes often cluster."""
    dtype = values.type
    overhead = np.full(len(values), 8)
    if pa.types.is_struct(dtype):
        return sum(map(_row_bytes, values.flatten()), overhead)
    if pa.types.is_nested(dtype):
        cumulative_bytes = np.r_[0, _row_bytes(values.values).cumsum()]
        return overhead + np.diff(cumulative_bytes[values.offsets.to_numpy()])
    if dtype in (pa.binary(), pa.string(), pa.large_binary(), pa.large_string()):
        return overhead + pc.binary_length(values).fill_null(0).to_numpy()
    return overhead


def arrow_function(
    return_type: pa.DataType,
) -> Callable[[Callable], Callable[..., Column]]:
    """Return a decorator that turns a function of Arrow arrays into an Arrow UDF.

    The UDF is marked nondeterministic only so that Spark evaluates it once, instead of
    re-evaluating it for every filter on its result.
    """
    return lambda func: F.arrow_udf(
        apply_in_slices(func), from_arrow_type(return_type)
    ).asNondeterministic()


def decoded(blobs: pa.Array) -> list[Shape | None]:
    """Decode a batch of WKB values, returning None for null or malformed ones."""
    return [from_wkb(blob) for blob in blobs.to_pylist()]


def encode_shapes(shapes: list[Shape | None], flat: bool = False) -> pa.Array:
    """Encode a batch of shapes as canonical WKB."""
    return pa.array([to_wkb(shape, flat) for shape in shapes], pa.binary())


def canonical(shape: Column | str) -> Column:
    """Canonicalize a polygon or multipolygon in any WKB dialect; return null for anything else."""
    shape = F.col(shape) if isinstance(shape, str) else shape
    reencoded = _reencode_shapes(F.when(~is_plain_polygon(shape), shape))
    return F.when(reencoded.isNull(), shape).when(
        F.octet_length(reencoded) > 0, reencoded
    )


def is_plain_polygon(shape: Column) -> Column:
    """Check for the common case of a 2D single-ring polygon that is known to be canonical."""
    count_bytes = F.concat(
        *(F.substring(shape, position, 1) for position in (13, 12, 11, 10))
    )
    length_matches = F.octet_length(shape) == 13 + 16 * F.conv(
        F.hex(count_bytes), 16, 10
    ).cast("bigint")
    return F.coalesce(
        length_matches & F.decode(shape, "ISO-8859-1").rlike(_PLAIN_POLYGON),
        F.lit(False),
    )


@arrow_function(pa.binary())
def _reencode_shapes(blobs: pa.Array) -> pa.Array:
    """Return canonical WKB, empty bytes for an unreadable shape, or null if already canonical."""

    def reencode(blob: bytes) -> bytes | None:
        canonical_wkb = to_wkb(from_wkb(blob, POLYGONAL))
        return None if canonical_wkb == blob else canonical_wkb or b""

    return pa.array(
        [blob and reencode(blob) for blob in blobs.to_pylist()], pa.binary()
    )


@arrow_function(pa.binary())
def from_text(texts: pa.Array) -> pa.Array:
    """Convert a WKT polygon or multipolygon to canonical WKB; return null for any other text."""
    return encode_shapes([from_wkt(text) for text in texts.to_pylist()])


def ndims(shape: Column | str) -> Column:
    """Return the dimension count from a canonical type code: 2 for XY, 3 for Z or M, 4 for both."""
    type_code = F.conv(
        F.hex(F.concat(F.substring(shape, 3, 1), F.substring(shape, 2, 1))), 16, 10
    )
    return F.get(F.lit(list(ORDINATES)), (type_code.cast("int") / 1000).cast("int"))


@arrow_function(pa.binary())
def force_2d(blobs: pa.Array) -> pa.Array:
    """Drop the Z and M coordinates and return canonical WKB."""
    return encode_shapes(decoded(blobs), flat=True)


@arrow_function(pa.string())
def invalid_reason(blobs: pa.Array) -> pa.Array:
    """Return the OGC validity rule that the shape violates, or null if there is none."""
    return pa.array(invalid_reasons(decoded(blobs)), pa.string())


@arrow_function(_REPAIRED_TYPE)
def mend(blobs: pa.Array) -> pa.Array:
    """Validate, repair, force to 2D and measure each shape, decoding it only once.

    ``replacement`` is null for a shape that is already valid and 2D, to avoid serializing it back
    to the JVM. The measurements describe the result, and the bounds are null if it has no surface.
    """
    shapes = decoded(blobs)
    reasons = invalid_reasons(shapes)
    repaired = iter(
        faces.repair([shape for shape, reason in zip(shapes, reasons) if reason])
    )
    shapes = [
        next(repaired) if reason else shape for shape, reason in zip(shapes, reasons)
    ]
    replacements = [
        s if s and (reason or s.layout) else None for s, reason in zip(shapes, reasons)
    ]
    batch = Rings.of(shapes)
    columns = [
        pa.array(reasons, pa.string()),
        encode_shapes(replacements, flat=True),
        pa.array(batch.areas(), pa.float64()),
        pa.array(
            np.bincount(batch.row[batch.is_shell], minlength=len(shapes)), pa.int32()
        ),
        pa.array(
            [bool(shape and shape.members(LINE)) for shape in replacements], pa.bool_()
        ),
        *_bounds(batch),
    ]
    null_mask = pa.array([shape is None for shape in shapes], pa.bool_())
    return pa.StructArray.from_arrays(
        columns, fields=list(_REPAIRED_TYPE), mask=null_mask
    )


@arrow_function(_RINGS_TYPE)
def rings(blobs: pa.Array) -> pa.Array:
    """Return the rings of any shape as point arrays, exactly as stored."""
    batch = Rings.of(decoded(blobs))
    return _group_by_row(_ring_points(batch), batch.row, blobs)


@arrow_function(pa.list_(_RINGS_TYPE))
def polygons(blobs: pa.Array) -> pa.Array:
    """Return a valid shape's polygons as ring arrays: shells counter-clockwise, holes clockwise."""
    batch = Rings.of(decoded(blobs)).oriented()
    offsets = np.r_[np.flatnonzero(batch.is_shell), len(batch.row)]
    polygon_array = pa.ListArray.from_arrays(offsets, _ring_points(batch))
    return _group_by_row(polygon_array, batch.row[batch.is_shell], blobs)


@arrow_function(pa.list_(_PIECE_TYPE))
def pieces(blobs: pa.Array) -> pa.Array:
    """Split a valid shape into its non-empty polygons, each with its bounding box."""
    indexed_parts = [
        (row, polygon)
        for row, shape in enumerate(decoded(blobs))
        if shape
        for polygon in shape.members(POLYGON)
        if any(map(len, polygon.parts))
    ]
    parts = [polygon for _, polygon in indexed_parts]
    columns = [encode_shapes(parts), *_bounds(Rings.of(parts))]
    row_indices = np.array([row for row, _ in indexed_parts], np.int64)
    return _group_by_row(
        pa.StructArray.from_arrays(columns, fields=list(_PIECE_TYPE)),
        row_indices,
        blobs,
    )


@arrow_function(pa.binary())
def union(groups: pa.Array) -> pa.Array:
    """Return the geometric union of an array of valid shapes as one valid multipolygon."""
    collections = [
        g and Shape(COLLECTION, 0, list(map(from_wkb, g))) for g in groups.to_pylist()
    ]
    merged = faces.union(Rings.of(collections).oriented())
    return encode_shapes(
        [
            shape if collection else None
            for collection, shape in zip(collections, merged)
        ]
    )


@arrow_function(pa.binary())
def clip(blobs: pa.Array, boxes: pa.Array) -> pa.Array:
    """Clip a valid shape's surface to a bounding box, returning null if the result is empty."""
    bounds = [bound.to_numpy(zero_copy_only=False) for bound in boxes.flatten()]
    clipped = faces.union(Rings.of(decoded(blobs)).oriented().clipped(bounds))
    return encode_shapes([shape if shape.parts else None for shape in clipped])


@arrow_function(_SIMPLIFIED_TYPE)
def simplify(blobs: pa.Array, tolerances: pa.Array) -> pa.Array:
    """Simplify a valid polygon or multipolygon within the tolerance, preserving validity."""
    originals = [from_wkb(blob, POLYGONAL) for blob in blobs.to_pylist()]
    simplified = thinning.simplify_shapes(
        originals, tolerances.to_numpy(zero_copy_only=False)
    )
    rows = [
        old and (to_wkb(new, flat=True), _vertex_count(old), _vertex_count(new))
        for old, new in zip(originals, simplified)
    ]
    return pa.array(rows, _SIMPLIFIED_TYPE)


def collect_multipolygon(polygon: Column | str) -> Column:
    """Aggregate non-overlapping 2D polygons into one multipolygon by concatenating their WKB."""
    header = to_wkb(Shape(MULTIPOLYGON, 0, []))[:5]
    count_bytes = F.unhex(F.lpad(F.hex(F.count(polygon)), 8, "0"))
    little_endian = [F.substring(count_bytes, position, 1) for position in (4, 3, 2, 1)]
    return F.concat(F.lit(header), *little_endian, F.listagg(polygon))


def _vertex_count(shape: Shape) -> int:
    return sum(
        len(ring) for polygon in shape.members(POLYGON) for ring in polygon.parts
    )


def _bounds(batch: Rings) -> list[pa.Array]:
    return [pa.array(bound, mask=np.isnan(bound)) for bound in batch.bounds()]


def _ring_points(batch: Rings) -> pa.Array:
    coords = [pa.array(batch.points.real), pa.array(batch.points.imag)]
    points = pa.StructArray.from_arrays(coords, ["x", "y"])
    return pa.ListArray.from_arrays(np.r_[batch.ends()[0], len(points)], points)


def _group_by_row(
    values: pa.Array, row_indices: np.ndarray, inputs: pa.Array
) -> pa.Array:
    """Group ``values`` into one list per input row, with null for null inputs."""
    offsets = row_indices.searchsorted(np.arange(len(inputs) + 1))
    return pa.ListArray.from_arrays(offsets, values, mask=inputs.is_null())
