"""Geometry command encoding for the Mapbox Vector Tile (MVT) format."""

import numpy as np

from claimbook.kernels.rings import Rings

# Command IDs from the MVT specification.
MOVE_TO, LINE_TO, CLOSE_PATH = 1, 2, 7


def encode_polygon_commands(rings: Rings) -> list[bytes]:
    """Encode each shape's oriented, integer-coordinate rings as varint-packed MVT commands."""
    corners = rings.corners()
    row, (first, last) = corners.row[corners.ring], corners.ends()
    deltas = np.diff(corners.points, prepend=0)
    is_shape_start = np.diff(row, prepend=-1) > 0
    deltas[is_shape_start] = corners.points[is_shape_start]

    # Each vertex uses up to four integers: a command, two zigzag-encoded deltas and a ClosePath.
    integers = np.full((len(row), 4), -1, np.int64)
    xy_deltas = np.column_stack([deltas.real, deltas.imag]).astype(np.int64)
    integers[:, 1:3] = (xy_deltas << 1) ^ (xy_deltas >> 63)
    integers[first, 0] = MOVE_TO | 1 << 3
    integers[first + 1, 0] = LINE_TO | (last - first) << 3
    integers[last, 3] = CLOSE_PATH | 1 << 3

    shifted = integers[..., None] >> np.arange(0, 35, 7)
    byte_mask = (integers[..., None] >= 0) & ((shifted > 0) | (np.arange(5) == 0))
    packed = (
        ((shifted & 0x7F) | np.where(shifted > 0x7F, 0x80, 0))[byte_mask]
        .astype(np.uint8)
        .tobytes()
    )
    end_offsets = (
        np.bincount(row, byte_mask.sum(axis=(1, 2)), rings.row_count)
        .cumsum()
        .astype(np.int64)
        .tolist()
    )
    return [packed[start:end] for start, end in zip([0, *end_offsets], end_offsets)]
