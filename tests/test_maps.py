"""Tests for map outputs: window lookups, tile counts, GeoJSON, simplification and vector tiles."""

import json
import math
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from claimbook.operators import cleaning, tiles
from claimbook.operators.maps import filter_by_window
from claimbook.plans import maps
from claimbook.sources import geojson
from claimbook.sources.tables import TableFolder
from claimbook.storage.store import Store
from tests.support import plain, shapes
from tests.support.tables import (
    assert_same_rows,
    collect_dicts,
    create_dataframe,
    collect_tuples,
)
from tests.support.vector_tiles import decode_tile


def process_count(features):
    return len({f["process_id"] for f in features} - {None})


def test_window_lookup(spark, jts, folder, tmp_path):
    features, expected = plain.mapped(folder, jts), []
    for window in plain.municipalities(folder, jts):
        if window["surface"]:
            matches = [f for f in features if plain.bounds_within_distance(f, window)]
            area = plain.total(f["area_ha"] for f in matches)
            expected.append(
                (window["municipality_id"], len(matches), process_count(matches), area)
            )
    assert_same_rows(maps.map_window_lookup(spark, folder, tmp_path), expected)
    stored_df = Store(spark, tmp_path).current()["features_by_location"]
    assert_same_rows(
        filter_by_window(stored_df, *features[0]["bounds"]).select("layer_no", "fid"),
        [f["key"] for f in features if plain.bounds_within_distance(f, features[0])],
    )


def test_tile_counts(spark, jts, folder):
    features_by_tile = {}
    for f, level in product(plain.mapped(folder, jts), range(6)):
        x0, y0, x1, y1 = (
            math.floor(value / (2_000 * 4**level)) for value in f["bounds"]
        )
        for x, y in product(range(x0, x1 + 1), range(y0, y1 + 1)):
            features_by_tile.setdefault((level, x, y), []).append(f)
    expected = [
        (*tile, len(features), process_count(features))
        for tile, features in features_by_tile.items()
    ]
    assert_same_rows(maps.map_tile_counts(spark, folder), expected)


def test_geojson_export(spark, jts, folder, tmp_path):
    features_by_key = {
        f["key"]: f for f in plain.filter_kept_features(plain.features(folder, jts))
    }
    expected = []
    for key, f in features_by_key.items():
        polygons = (
            list(filter(None, jts.plain(f["surface"]).polygons)) if f["surface"] else []
        )
        area = f["area_ha"] if math.isfinite(f["area_ha"] or 0) else None
        hole_count = sum(len(rings) - 1 for rings in polygons)
        expected.append(
            (
                *key,
                f["process_id"],
                area,
                len(polygons),
                hole_count,
                f["surface_ha"] or 0.0,
            )
        )
    assert_same_rows(maps.map_geojson_export(spark, folder, tmp_path), expected)

    for path in Path(geojson.get_latest_export(spark, tmp_path)).glob(
        "layer_no=*/part-*"
    ):
        for record in map(json.loads, path.read_bytes().splitlines()):
            f = features_by_key.pop(
                (int(path.parent.name[-1]), record["properties"]["fid"])
            )
            assert record["type"] == "Feature" and len(record["properties"]) == 4
            assert (record["geometry"] and record["geometry"]["type"]) == (
                f["surface"] and "MultiPolygon"
            )
            if f["surface"] and not f["reason"]:
                exported_vertices = {
                    tuple(v)
                    for rings in record["geometry"]["coordinates"]
                    for r in rings
                    for v in r
                }
                assert exported_vertices == {
                    vertex
                    for ring in shapes.get_2d_rings(f["plain"])
                    for vertex in ring
                }
    assert not features_by_key


def test_read_features_uses_latest_complete_export(spark, awkward, tmp_path):
    cleaned_df = cleaning.clean(TableFolder(spark, awkward))
    geojson.export_features(cleaned_df, tmp_path)
    geojson.export_features(cleaned_df.filter("layer_no = 1"), tmp_path)
    (tmp_path / "0000000003" / "layer_no=0").mkdir(parents=True)
    assert collect_tuples(
        geojson.read_features(spark, tmp_path).select("layer_no").distinct()
    ) == [(1,)]


def distances_to_segment(points, start, end):
    chord = end - start
    fractions = np.clip((points - start) @ chord / (chord @ chord or 1), 0, 1)
    return np.linalg.norm(points - start - fractions[:, None] * chord, axis=1)


def douglas_peucker_size(ring, tolerance):
    distances = distances_to_segment(ring, ring[0], ring[-1])
    if distances.max() <= tolerance:
        return 2
    split_index = distances.argmax()
    return (
        sum(
            douglas_peucker_size(half, tolerance)
            for half in (ring[: split_index + 1], ring[split_index:])
        )
        - 1
    )


def test_simplify(spark, jts, folder, tmp_path):
    results = {
        row[:2]: row[2:]
        for row in collect_tuples(maps.map_simplify(spark, folder, tmp_path))
    }
    features = plain.filter_kept_features(plain.features(folder, jts))
    assert Store(spark, tmp_path).current()["simplified_features"].count() == len(
        features
    )
    vertex_count = baseline_count = 0
    for f in (f for f in features if f["surface"] and not f["reason"]):
        count_before, count_after, shape_hex = results.pop(f["key"])
        simplified = shapes.read(bytes.fromhex(shape_hex))
        assert jts.read(bytes.fromhex(shape_hex)).isValid() and not simplified.extra
        assert list(map(len, simplified.polygons)) == list(
            map(len, f["plain"].polygons)
        )
        old_rings, new_rings = shapes.get_2d_rings(f["plain"]), shapes.get_2d_rings(
            simplified
        )
        assert (count_before, count_after) == (
            sum(map(len, old_rings)),
            sum(map(len, new_rings)),
        )
        for old, new in zip(old_rings, new_rings):
            remaining = iter(old)
            assert all(vertex in remaining for vertex in new)
            distances = [
                distances_to_segment(np.array(old), *np.array(edge))
                for edge in zip(new, new[1:])
            ]
            assert np.min(distances, axis=0).max() <= 5
        if count_before > 100:
            vertex_count += count_after
            baseline_count += sum(
                max(4, douglas_peucker_size(np.array(ring), 5)) for ring in old_rings
            )
    assert not results and vertex_count <= 1.5 * baseline_count


def test_vector_tiles_include_every_feature_at_every_level(spark, jts, folder):
    features = {f["key"]: f for f in plain.mapped(folder, jts)}
    rendered_areas = [{} for _ in range(6)]
    dot_feature_counts = [0] * 6
    for row in collect_dicts(maps.map_vector_tiles(spark, folder)):
        level, tile_features = row["tile_level"], decode_tile(row["tile"])
        tile_size = 2_000 * 4**level
        assert len(tile_features) == row["polygon_count"] + row["dot_count"]
        assert (
            sum(int(properties["claims"]) for properties, _ in tile_features)
            == row["feature_count"]
        )

        def pixel_to_metres(pixel):
            return (
                (row["tile_x"] + pixel[0] / 4096) * tile_size,
                (row["tile_y"] + 1 - pixel[1] / 4096) * tile_size,
            )

        for properties, geometry in tile_features:
            key = int(properties["layer_no"]), int(properties["fid"])
            assert properties.get("process_id") == features[key]["process_id"]
            is_polygon = isinstance(geometry, shapes.PlainShape)
            for pixel in (
                sum(shapes.get_2d_rings(geometry), []) if is_polygon else [geometry]
            ):
                assert all(-32 <= value <= 4096 + 32 for value in pixel)
                assert plain.bounds_within_distance(
                    {"bounds": pixel_to_metres(pixel) * 2},
                    features[key],
                    tile_size / 4096,
                )
            if is_polygon:
                assert jts.read(shapes.write(geometry)).isValid()
                tile_extent = jts.read(shapes.polygon(shapes.box(0, 0, 4096)))
                area = (
                    jts.shared_area(jts.read(shapes.write(geometry)), tile_extent)
                    * (tile_size / 4096) ** 2
                )
                rendered_areas[level][key] = rendered_areas[level].get(key, 0) + area
            else:
                dot_feature_counts[level] += int(properties["claims"])
    for level in range(6):
        assert len(rendered_areas[level]) + dot_feature_counts[level] == len(features)
        for key, area in rendered_areas[level].items():
            surface, pixel = features[key]["surface"], 2_000 * 4**level / 4096
            assert area == pytest.approx(
                surface.getArea(), abs=1.75 * pixel * surface.getLength()
            )
    assert len(rendered_areas[0]) > dot_feature_counts[0] and dot_feature_counts[
        5
    ] > len(rendered_areas[5])


def test_oversized_tile_is_not_split_or_truncated(scattered):
    # Long process IDs push the feature data for a single tile above 10 MB.
    features = [
        {
            "fid": n,
            "process_id": f"{n:04}" * 1_000,
            "shape": shapes.polygon(shapes.box(99, 99, 50)),
        }
        for n in range(3_000)
    ]
    cleaned_df = cleaning.repair_shapes(
        create_dataframe(scattered, "active_areas", features)
    )
    rows = collect_dicts(
        tiles.vector_tiles(cleaned_df.selectExpr("*", "0 AS layer_no"))
    )
    assert [row["feature_count"] for row in rows] == [3_000] * 6
    finest_tile = decode_tile(min(rows, key=lambda row: row["tile_level"])["tile"])
    assert [int(properties["fid"]) for properties, _ in finest_tile] == list(
        range(3_000)
    )
