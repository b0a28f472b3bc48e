"""A minimal Mapbox Vector Tile decoder, implemented from the specification."""

from itertools import islice, pairwise

from tests.support.shapes import PlainShape


def _decode_varints(stream):
    value = shift = 0
    for byte in stream:
        value = value | (byte & 127) << shift
        shift = shift + 7
        if byte < 128:
            yield value
            value = shift = 0


def _decode_message(blob):
    stream, fields = iter(blob), {}
    varints = _decode_varints(stream)
    for tag in varints:
        value = next(varints)
        fields.setdefault(tag >> 3, []).append(
            bytes(islice(stream, value)) if tag & 7 == 2 else value
        )
    return fields


def _decode_paths(commands):
    varints, cursor, paths = _decode_varints(commands), (0, 0), []
    for command in varints:
        if command & 7 == 7:
            paths[-1].append(paths[-1][0])
            continue
        if command & 7 == 1:
            paths.append([])
        for _ in range(command >> 3):
            cursor = tuple(
                coord + ((delta >> 1) ^ -(delta & 1))
                for coord, delta in zip(cursor, varints)
            )
            paths[-1].append(cursor)
    return paths


def _assemble_polygons(rings):
    polygons = []
    for ring in rings:
        if sum(a[0] * b[1] - b[0] * a[1] for a, b in pairwise(ring)) > 0:
            polygons.append([])
        polygons[-1].append(ring)
    return PlainShape(polygons, multi=True)


def decode_tile(blob):
    """Decode a single-layer tile into (properties, point or shape) pairs in pixel coordinates."""
    (layer,) = map(_decode_message, _decode_message(blob)[3])
    assert (layer[15], layer[1], layer[5]) == ([2], [b"claims"], [4096])
    features = []
    for feature in map(_decode_message, layer[2]):
        tags, paths = list(_decode_varints(feature[2][0])), _decode_paths(feature[4][0])
        properties = {
            layer[3][key].decode(): _decode_message(layer[4][value])[1][0].decode()
            for key, value in zip(tags[::2], tags[1::2])
        }
        features.append(
            (
                properties,
                paths[0][0] if feature[3] == [1] else _assemble_polygons(paths),
            )
        )
    return features
