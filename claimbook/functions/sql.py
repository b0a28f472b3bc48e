"""Shape functions exposed as Spark SQL UDFs.

Each accepts WKB or EWKB, including the lines and collections that a repair can produce, and returns
null for null or unreadable input.
"""

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from claimbook.functions.shapes import decoded, from_text, apply_in_slices
from claimbook.kernels import faces
from claimbook.kernels.encoding import ORDINATES, POLYGONAL, Shape, to_wkb
from claimbook.kernels.rings import Rings
from claimbook.kernels.validity import invalid_reasons


def _repair_shapes(batch: list[Shape]) -> list[bytes]:
    reasons = invalid_reasons(batch)
    repaired = iter(
        faces.repair([shape for shape, reason in zip(batch, reasons) if reason])
    )
    return [
        to_wkb(next(repaired) if reason else shape)
        for shape, reason in zip(batch, reasons)
    ]


# Maps each SQL function name to its return type and a function over a list of decoded shapes.
SHAPE_FUNCTIONS = {
    "shape_normalize": (pa.binary(), lambda batch: map(to_wkb, batch)),
    "shape_is_polygonal": (
        pa.bool_(),
        lambda batch: (s.kind in POLYGONAL for s in batch),
    ),
    "shape_ndims": (pa.int32(), lambda batch: (ORDINATES[s.layout] for s in batch)),
    "shape_is_valid": (
        pa.bool_(),
        lambda batch: (r is None for r in invalid_reasons(batch)),
    ),
    "shape_invalid_reason": (pa.string(), invalid_reasons),
    "shape_repair": (pa.binary(), _repair_shapes),
    "shape_force_2d": (
        pa.binary(),
        lambda batch: (to_wkb(s, flat=True) for s in batch),
    ),
    "shape_area": (pa.float64(), lambda batch: Rings.of(batch).areas().tolist()),
}


def register_shape_functions(spark: SparkSession) -> None:
    """Register ``shape_from_text`` and all ``SHAPE_FUNCTIONS`` as SQL UDFs in this session."""
    spark.udf.register("shape_from_text", F.arrow_udf(from_text.func, "binary"))
    for name, (return_type, func) in SHAPE_FUNCTIONS.items():
        spark.udf.register(name, _make_shape_udf(return_type, func))


def _make_shape_udf(return_type: pa.DataType, func):
    def apply(blobs: pa.Array) -> pa.Array:
        batch = decoded(blobs)
        values = iter(func([shape for shape in batch if shape]))
        return pa.array(
            [next(values) if shape else None for shape in batch], return_type
        )

    return F.arrow_udf(apply_in_slices(apply), from_arrow_type(return_type))
