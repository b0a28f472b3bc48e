"""Test spatial overlays and neighbour searches against brute-force pairwise JTS results."""

import math
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from claimbook.operators import cleaning, dissolve, footprints, neighbours, overlay
from claimbook.operators.spatial import (
    compute_distances,
    find_nearby_pairs,
    find_surface_pairs,
)
from claimbook.plans import spatial
from claimbook.schemas import BOUNDS
from claimbook.storage.store import Store
from tests.support import plain, shapes
from tests.support.tables import (
    assert_same_rows,
    create_dataframe,
    read_rows,
    collect_tuples,
    write_tables,
)
from tests.support.work import measured_work

SQUARE_METERS_PER_HECTARE = 10_000


@cache
def overlaps(folder, jts):
    pairs = (
        (f, m)
        for m in plain.municipalities(folder, jts)
        for f in plain.mapped(folder, jts)
    )
    intersections = (
        (f, m, jts.shared_area(f["surface"], m["surface"]))
        for f, m in pairs
        if plain.bounds_within_distance(f, m)
    )
    return [
        (f, m, area / SQUARE_METERS_PER_HECTARE)
        for f, m, area in intersections
        if area > 1 + 1e-7
    ]


def layer(*rings):
    """Build one feature per ring, with no process ID so that cleaning always keeps it."""
    return [
        {"fid": fid, "shape": shapes.polygon(ring)} for fid, ring in enumerate(rings)
    ]


@pytest.mark.parametrize("reach", [0.0, 16.0])
def test_bounding_boxes_of_any_size_are_paired_exactly_once(spark, reach):
    rng = Random(1)

    def generate_boxes():
        corners = [
            (rng.randint(-20, 20) * 16.0, rng.randint(-20, 20) * 16.0)
            for _ in range(150)
        ]
        sizes = [0, 0.5, 16, 16, 64, 100, 5_000, 1e12]
        return [
            (n, x, y, x + rng.choice(sizes), y + rng.choice(sizes))
            for n, (x, y) in enumerate(corners)
        ]

    left, right = generate_boxes(), generate_boxes()
    pairs_df = find_nearby_pairs(
        spark.createDataFrame(left, ["l", *BOUNDS]),
        spark.createDataFrame(right, ["r", *BOUNDS]),
        reach,
    )
    assert_same_rows(
        pairs_df,
        [
            (a[0], b[0])
            for a in left
            for b in right
            if plain.bounds_within_distance({"bounds": a[1:]}, {"bounds": b[1:]}, reach)
        ],
    )


def test_municipality_overlay(spark, jts, folder):
    expected = []
    for f, m, area in overlaps(folder, jts):
        share = area / f["surface_ha"]
        declared_ha = None if f["area_ha"] is None else f["area_ha"] * share
        expected.append(
            (
                *f["key"],
                m["municipality_id"],
                f["process_id"],
                m["state_code"],
                area,
                share,
                declared_ha,
            )
        )
    assert_same_rows(spatial.municipality_overlay(spark, folder), expected)


def test_municipality_links(spark, jts, folder):
    mapped_process_ids = {f["process_id"] for f in plain.mapped(folder, jts)} - {None}
    declared = {
        tuple(row.values()) for row in read_rows(folder, "process_municipalities")
    }
    measured = {
        (f["process_id"], m["municipality_id"]) for f, m, _ in overlaps(folder, jts)
    }
    links_by_status = {
        "confirmed": declared & measured,
        "declared_only": declared - measured,
        "measured_only": measured - declared,
    }
    assert_same_rows(
        spatial.municipality_link_audit(spark, folder),
        [
            (process_id, municipality_id, status)
            for status, links in links_by_status.items()
            for process_id, municipality_id in links
            if process_id in mapped_process_ids and municipality_id is not None
        ],
    )


def test_municipality_coverage(spark, jts, folder):
    overlaps_by_municipality = plain.group_by(
        overlaps(folder, jts), lambda overlap: overlap[1]["municipality_id"]
    )
    expected = []
    for m in plain.municipalities(folder, jts):
        claims = [
            f["surface"] for f, *_ in overlaps_by_municipality[m["municipality_id"]]
        ]
        claimed_ha = (
            jts.shared_area(jts.union(claims), m["surface"]) / SQUARE_METERS_PER_HECTARE
            if claims
            else 0.0
        )
        coverage_stats = (
            (m["surface_ha"], claimed_ha, claimed_ha / m["surface_ha"])
            if m["surface"]
            else [None] * 3
        )
        expected.append((m["municipality_id"], len(claims), *coverage_stats))
    assert_same_rows(spatial.municipality_coverage(spark, folder), expected)


def test_claim_overlaps(spark, jts, folder):
    expected = []
    for a, b in combinations(
        [f for f in plain.mapped(folder, jts) if f["process_id"] is not None], 2
    ):
        if a["process_id"] != b["process_id"] and plain.bounds_within_distance(a, b):
            area = (
                jts.shared_area(a["surface"], b["surface"]) / SQUARE_METERS_PER_HECTARE
            )
            share = area / min(a["surface_ha"], b["surface_ha"])
            if area * SQUARE_METERS_PER_HECTARE > 1 + 1e-7:
                expected.append(
                    (
                        *a["key"],
                        *b["key"],
                        a["process_id"],
                        b["process_id"],
                        area,
                        share,
                    )
                )
    assert_same_rows(spatial.claim_overlaps(spark, folder), expected)


def test_lease_containment(spark, jts, folder):
    layers = plain.group_by(plain.features(folder, jts), lambda f: f["key"][0])
    claims_by_process = plain.group_by(
        (f for f in layers[0] if f["surface"]), "process_id"
    ) | {None: []}

    def classify_containment(lease):
        lessor_surfaces = [
            f["surface"] for f in claims_by_process[lease["lessor_process_id"]]
        ]
        if not lease["surface"] or not lessor_surfaces:
            return "no_lessor" if lease["surface"] else "no_surface", None
        inside_area = jts.shared_area(lease["surface"], jts.union(lessor_surfaces))
        outside_area = lease["surface"].getArea() - inside_area
        return (
            ("inside", 0.0)
            if outside_area <= 1
            else (
                "outside" if inside_area <= 1 else "partial",
                outside_area / SQUARE_METERS_PER_HECTARE,
            )
        )

    assert_same_rows(
        spatial.lease_containment_audit(spark, folder),
        [
            (lease["fid"], lease["lessor_process_id"], *classify_containment(lease))
            for lease in layers[2]
        ],
    )


def test_footprints(spark, jts, folder, tmp_path):
    actual = collect_tuples(spatial.process_footprints(spark, folder, tmp_path))
    stored_footprints = plain.group_by(
        collect_tuples(Store(spark, tmp_path).current()["footprints"]),
        lambda row: row[0],
    )
    expected = []
    for process_id, features in plain.group_by(
        plain.mapped(folder, jts), "process_id"
    ).items():
        if process_id is not None:
            footprint = jts.union(f["surface"] for f in features)
            area = footprint.getArea()
            centroid = footprint.getCentroid()
            expected.append(
                (
                    process_id,
                    len(features),
                    area / SQUARE_METERS_PER_HECTARE,
                    *jts.bounds(footprint),
                    centroid.getX(),
                    centroid.getY(),
                )
            )
            ((_, shape),) = stored_footprints[process_id]
            assert jts.read(shape).isValid()
            assert jts.read(shape).getArea() == pytest.approx(area)
            assert jts.shared_area(jts.read(shape), footprint) == pytest.approx(area)
    assert_same_rows(actual, expected)


def test_multistage_dissolve_builds_one_footprint_or_raises_if_too_large(
    spark, jts, monkeypatch
):
    monkeypatch.setattr(dissolve, "FAN_IN", 3)
    overlapping_boxes = [shapes.box(7 * n - 200, 5 * n - 200, 300) for n in range(60)]
    rings = overlapping_boxes + [shapes.box(900 * n, 5_000, 100) for n in range(30)]
    rows = [row | {"process_id": "p"} for row in layer(*rings)]
    dissolved = footprints.dissolve_by_process(
        cleaning.repair_shapes(create_dataframe(spark, "active_areas", rows))
    )
    ((_, shape),) = collect_tuples(footprints.build_footprint_shapes(dissolved))
    assert jts.read(shape).getNumGeometries() == 31
    assert jts.read(shape).equalsTopo(jts.union(jts.read(row["shape"]) for row in rows))
    monkeypatch.setattr(footprints, "MAX_VALUE_BYTES", 2_000)
    with pytest.raises(ValueError, match="the footprint of process p is too large"):
        footprints.build_footprint_shapes(dissolved)


def test_footprint_union_limits_fan_in_for_skewed_process(spark, jts, monkeypatch):
    original_union = dissolve.shapes.union

    def union_with_size_check(shapes_col):
        exceeds_limit = F.size(shapes_col) > 2 * dissolve.FAN_IN
        return original_union(
            F.when(exceeds_limit, F.raise_error("too many shapes")).otherwise(
                shapes_col
            )
        )

    monkeypatch.setattr(dissolve.shapes, "union", union_with_size_check)
    cross_tile_boxes = [shapes.box(-5, 20 * n + 1, 10) for n in range(1_000)]
    strip = [(9, -90), (1e6, -90), (1e6, -80), (9, -80), (9, -90)]
    rings = [
        *cross_tile_boxes,
        strip,
        *(shapes.box(100, 20 * n, 10) for n in range(2_000)),
    ]
    rows = [row | {"process_id": str(max(row["fid"], 1_000))} for row in layer(*rings)]
    dissolved = footprints.dissolve_by_process(
        cleaning.repair_shapes(create_dataframe(spark, "active_areas", rows))
    )
    footprints_by_process = dict(
        collect_tuples(footprints.build_footprint_shapes(dissolved))
    )
    hot_key_footprint = jts.read(footprints_by_process["1000"])
    assert (
        len(footprints_by_process) == 2_001
        and hot_key_footprint.isValid()
        and hot_key_footprint.getNumGeometries() == 1_001
    )


@pytest.mark.parametrize("radius, count", [(5_000.0, 3), (700.0, 8)])
def test_nearest_claims(spark, jts, folder, radius, count):
    layers = plain.group_by(plain.mapped(folder, jts), lambda f: f["key"][0])

    def compute_rounded_distance(area, claim):
        exact_distance = Decimal(area["surface"].distance(claim["surface"]))
        return float(exact_distance.quantize(Decimal("0.001"), ROUND_HALF_UP))

    expected = []
    for area in layers[1]:
        candidates = [
            c
            for c in layers[0]
            if area["process_id"] is None or c["process_id"] != area["process_id"]
        ]
        ranked = sorted(
            (compute_rounded_distance(area, c), c["fid"])
            for c in candidates
            if plain.bounds_within_distance(area, c, radius + 1)
        )
        expected += [
            (area["fid"], rank, fid, distance)
            for rank, (distance, fid) in enumerate(ranked[:count], 1)
            if distance <= radius
        ]
    assert_same_rows(
        spatial.nearest_active_claims(spark, folder, radius, count), expected
    )


def test_same_process_duplicates_do_not_count_towards_nearest_claim_limit(
    spark, tmp_path
):
    process_ids = ["own"] * 10 + ["other", None, None, None]
    folder = write_tables(
        tmp_path,
        process_registry=[
            {
                "fid": fid,
                "process_id": process_id,
                "active_flag": "S",
                "request_type_id": 1,
            }
            for fid, process_id in enumerate(["own", "other"])
        ],
        active_areas=[
            row | {"process_id": process_id}
            for row, process_id in zip(layer(*[shapes.box(0, 0, 10)] * 14), process_ids)
        ],
        available_areas=[
            row | {"process_id": "own"} for row in layer(shapes.box(5_010.0004, 0, 10))
        ],
    )
    expected = [(0, 1, 10, 5_000.0), (0, 2, 11, 5_000.0), (0, 3, 12, 5_000.0)]
    assert_same_rows(spatial.nearest_active_claims(spark, folder), expected)


def test_large_geometry_is_not_shuffled_per_neighbour(spark, scattered):
    circle = [
        (5e4 * math.cos(n / 3_000), 5e4 * math.sin(n / 3_000)) for n in range(18_800)
    ]
    small_boxes = [
        shapes.box(400 * (n % 150) - 3e4, 400 * (n // 150) - 3e4, 10)
        for n in range(15_000)
    ]
    circle_df = overlay.parse_raw_surfaces(
        create_dataframe(spark, "active_areas", layer([*circle, circle[0]]))
    )
    boxes_df = overlay.parse_raw_surfaces(
        create_dataframe(spark, "active_areas", layer(*small_boxes))
    )
    with measured_work(scattered) as metrics:
        pairs = find_surface_pairs(
            circle_df.withColumnRenamed("fid", "circle"), ["circle"], boxes_df, ["fid"]
        )
        assert collect_tuples(
            compute_distances(pairs, ["fid"], 1.0).groupBy("distance").count()
        ) == [(0.0, 15_000)]
    circle_bytes = 32 * len(circle)
    assert metrics.shuffled < circle_bytes * len(small_boxes) / 100


def test_nearest_claims_prunes_candidates_among_overlapping_claims(
    spark, tmp_path, monkeypatch
):
    pair_counts = []
    original_meet = neighbours.spatial.meet

    def record_pair_count(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_meet(pairs_df, *args)

    monkeypatch.setattr(neighbours.spatial, "meet", record_pair_count)
    overlapping_boxes = [shapes.box(n / 10, n / 7, 100) for n in range(300)]
    areas = layer(*overlapping_boxes, shapes.box(2_129.9, 0, 100))
    folder = write_tables(
        tmp_path, active_areas=layer(*overlapping_boxes), available_areas=areas
    )
    expected = [(area, rank + 1, rank, 0.0) for area in range(300) for rank in range(3)]
    expected += [(300, rank + 1, 299 - rank, 2_000 + rank / 10) for rank in range(3)]
    assert_same_rows(spatial.nearest_active_claims(spark, folder), expected)
    assert sum(pair_counts) == 2 * len(expected)


def test_contiguous_blocks(spark, jts, folder):
    features = {f["key"]: f for f in plain.mapped(folder, jts)}
    edges = [
        (a["key"], b["key"])
        for a, b in combinations(features.values(), 2)
        if plain.bounds_within_distance(a, b, 0.01)
        and a["surface"].isWithinDistance(b["surface"], 0.005)
    ]
    assert_same_rows(
        spatial.contiguous_claim_blocks(spark, folder),
        [
            (
                *key,
                *block[0],
                len(block),
                len({features[k]["process_id"] for k in block} - {None}),
            )
            for key, block in plain.components(features, edges).items()
        ],
    )


def test_blocks_connect_across_tiles_corners_and_gaps_within_tolerance(spark, tmp_path):
    circle = [
        (9e4 + 2e4 * math.cos(n / 500 * math.pi), 2e4 * math.sin(n / 500 * math.pi))
        for n in range(1_000)
    ]
    features = layer(
        shapes.box(-10.002, 0, 10),
        shapes.box(0.002, 0, 10),
        shapes.box(10.002, 10, 10),
        shapes.box(20.008, 10, 10),
        [*circle, circle[0]],
        shapes.box(9e4, 0, 1),
        shapes.box(109_000, 19_000, 10),
    )
    blocks_df = spatial.contiguous_claim_blocks(
        spark, write_tables(tmp_path, active_areas=features)
    )
    assert [row[3] for row in sorted(collect_tuples(blocks_df))] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
    ]
