"""Column functions that encode shapes and tiles in the Mapbox Vector Tile (MVT) 2.1 format."""

import numpy as np
import pyarrow as pa

from claimbook.functions.shapes import arrow_function, decoded
from claimbook.kernels import faces, thinning
from claimbook.kernels.drawing import MOVE_TO, encode_polygon_commands
from claimbook.kernels.rings import Rings
from claimbook.kernels.segments import as_points
from claimbook.kernels.validity import are_valid

# Tile width and height in pixels. The origin is the top-left corner.
EXTENT = 4_096
CLAIM_LAYER = "claims"

# Protobuf field numbers and geometry types from the MVT specification.
TILE_LAYER = 3
LAYER_NAME = 1
LAYER_FEATURE = 2
LAYER_KEY = 3
LAYER_VALUE = 4
LAYER_EXTENT = 5
LAYER_VERSION = 15
FEATURE_TAGS = 2
FEATURE_TYPE = 3
FEATURE_GEOMETRY = 4
VALUE_STRING = 1
POINT_TYPE, POLYGON_TYPE = 1, 3


@arrow_function(pa.binary())
def draw_polygons(blobs: pa.Array, boxes: pa.Array) -> pa.Array:
    """Encode a valid shape as MVT geometry commands for the tile with the given bounds.

    Simplifies with a one-pixel tolerance and returns null if the result is empty.
    """
    min_x, _, max_x, max_y = (
        bound.to_numpy(zero_copy_only=False) for bound in boxes.flatten()
    )
    rings = Rings.of(decoded(blobs))
    row = rings.row[rings.ring]
    pixels = (rings.points - as_points(min_x, max_y)[row]).conj() * (
        EXTENT / (max_x - min_x)
    )[row]
    rings = rings._replace(points=pixels + 0.0).oriented()
    rings = rings.keep(thinning.mark_retained_vertices(rings, np.ones(len(rings.row))))
    # Most shapes stay valid after rounding. Only the invalid ones are rebuilt on the pixel grid.
    rounded = rings._replace(points=rings.points.round() + 0.0)
    is_valid = are_valid(rounded)
    valid_commands = encode_polygon_commands(rounded.of_rows(is_valid).oriented())
    rebuilt_commands = encode_polygon_commands(
        Rings.of(faces.union(rings.of_rows(~is_valid), grid=1.0))
    )
    return pa.array(
        [
            valid or rebuilt or None
            for valid, rebuilt in zip(valid_commands, rebuilt_commands)
        ],
        pa.binary(),
    )


@arrow_function(pa.binary())
def encode_tile(tiles: pa.Array) -> pa.Array:
    """Encode an array of features as a tile.

    Each feature has ``properties`` and either polygon ``commands`` or a point's pixel coordinates
    in ``dot``. Properties are written as strings so large IDs don't lose precision in browsers.
    """
    layers = (_encode_layer(features.as_py()) for features in tiles)
    return pa.array([_encode_field(TILE_LAYER, layer) for layer in layers], pa.binary())


def _encode_layer(features: list[dict]) -> bytes:
    fields = [
        (LAYER_VERSION, 2),
        (LAYER_NAME, CLAIM_LAYER.encode()),
        (LAYER_EXTENT, EXTENT),
    ]
    fields += [(LAYER_KEY, key.encode()) for key in features[0]["properties"]]
    value_indices: dict[str, int] = {}
    for feature in features:
        tags = [
            _encode_varints(
                key_idx, value_indices.setdefault(str(value), len(value_indices))
            )
            for key_idx, value in enumerate(feature["properties"].values())
            if value is not None
        ]
        geom_type = POLYGON_TYPE
        commands = feature["commands"]
        if commands is None:
            geom_type = POINT_TYPE
            commands = _encode_varints(
                MOVE_TO | 1 << 3, *(2 * n for n in feature["dot"])
            )
        header = _encode_field(FEATURE_TAGS, b"".join(tags)) + _encode_field(
            FEATURE_TYPE, geom_type
        )
        fields.append(
            (LAYER_FEATURE, header + _encode_field(FEATURE_GEOMETRY, commands))
        )
    fields += [
        (LAYER_VALUE, _encode_field(VALUE_STRING, value.encode()))
        for value in value_indices
    ]
    return b"".join(_encode_field(*field) for field in fields)


def _encode_field(field_number: int, value: int | bytes) -> bytes:
    """Encode one field of a Protocol Buffers message."""
    if isinstance(value, int):
        return _encode_varints(field_number << 3, value)
    return _encode_varints(field_number << 3 | 2, len(value)) + value


def _encode_varints(*numbers: int) -> bytes:
    buffer = bytearray()
    for number in numbers:
        while number > 0x7F:
            buffer.append(number & 0x7F | 0x80)
            number >>= 7
        buffer.append(number)
    return bytes(buffer)
