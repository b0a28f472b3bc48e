"""Spatial joins, intersection areas and distances, built only from joins and aggregations.

Each measurement on a pair of surfaces is a sum or a minimum over pairs of their edges (see
``claimbook.functions.edges``). Comparing edge runs first prunes most edge pairs in complex shapes.
The rest are aggregated as they are generated, so they are never materialized or shuffled.

Measurements deliberately use generators instead of higher-order functions, which would end
whole-stage codegen right after the join and make Spark buffer a complex shape once per neighbour.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions import edges, shapes
from claimbook.operators.skew import skew_join
from claimbook.schemas import BOUNDS
from claimbook.storage.folders import checkpoint_as_parquet

TILE = ["tile_x", "tile_y"]

# Ratio of cell widths between consecutive levels of the hierarchical grid index.
GRID_GROWTH = 4

# Dense cells are split into join groups of about this many surfaces from each side.
TARGET_JOIN_GROUP_SIZE = 128

# Round areas to square millimetres so surfaces that only touch have exactly zero overlap.
AREA_DECIMALS = 6


def with_edge_runs(rows: DataFrame) -> DataFrame:
    """Add ``runs`` and the bounds of each valid ``shape``; rows without a surface are dropped."""
    return (
        rows.withColumn("polygons", shapes.polygons("shape"))
        .filter("size(polygons) > 0")
        .withColumn("runs", edges.split_edge_runs("polygons"))
        .withColumns(
            {bound: F.array_min(f"runs.{bound}") for bound in ("min_x", "min_y")}
        )
        .withColumns(
            {bound: F.array_max(f"runs.{bound}") for bound in ("max_x", "max_y")}
        )
        .drop("polygons")
    )


def surface_struct(name: str) -> Column:
    """Pack a row's bounds and edge runs into a struct column."""
    return F.struct(*BOUNDS, "runs").alias(name)


def in_tiles(
    rows: DataFrame, side: Column | float, margin: Column | float = 0.0
) -> DataFrame:
    """Explode each row by the square tiles (``tile_x``, ``tile_y``) its padded bounds intersect."""
    for axis in "xy":
        first_tile = F.floor((F.col(f"min_{axis}") - margin) / side)
        last_tile = F.floor((F.col(f"max_{axis}") + margin) / side)
        rows = rows.withColumn(
            f"tile_{axis}", F.explode(F.sequence(first_tile, last_tile))
        )
    return rows


def find_nearby_pairs(
    left: DataFrame,
    right: DataFrame,
    reach: float = 0.0,
    owners: tuple[str, str] | None = None,
) -> DataFrame:
    """Return each pair of left and right rows whose bounding boxes are within ``reach``, once.

    Each box is indexed at the finest grid level whose cells are large enough for it, where it
    intersects at most four cells. A pair is joined at the level of its larger box. This avoids
    replicating a huge shape into thousands of small cells, or comparing all small shapes inside
    one large cell.

    ``owners`` names a column on each side. If given, only pairs with left owner < right owner are
    returned, and rows with the same owner are never compared, however many share a location.

    Both inputs are read repeatedly and should be materialized. Apart from the bounds, their column
    names must be distinct.
    """
    return find_nearby_pairs_with_cells(left, right, reach, owners).drop(
        "cell", "box_b"
    )


def find_nearby_pairs_with_cells(
    left: DataFrame,
    right: DataFrame,
    reach: Column | float = 0.0,
    owners: tuple[str, str] | None = None,
) -> DataFrame:
    """Like ``find_nearby_pairs``, but include the grid ``cell`` hash and right bounds ``box_b``."""
    padded_bounds = {
        bound: F.col(bound) + (reach if "max" in bound else -reach) for bound in BOUNDS
    }
    base_level = F.expr(
        f"ceil(log({GRID_GROWTH}, greatest(max_x - min_x, max_y - min_y, 1)))"
    )
    left = left.withColumns(padded_bounds).withColumn("home", base_level)
    right = right.withColumn("home", base_level)
    # Safe to collect: the exponent range of a double bounds the number of levels.
    base_levels = (
        left.selectExpr("home", "'a'")
        .union(right.selectExpr("home", "'b'"))
        .distinct()
        .collect()
    )
    cell_keys = ["level", "host", *TILE]
    cell_size = F.pow(GRID_GROWTH, "level")

    def explode_to_cells(rows: DataFrame, name: str) -> DataFrame:
        level_exprs = [
            f"home, '{name}'",
            *(f"{level}L, '{side}'" for level, side in base_levels if side != name),
        ]
        return (
            rows.selectExpr(
                "*",
                f"stack({len(level_exprs)}, {', '.join(level_exprs)}) AS (level, host)",
            )
            .filter(f"level > home OR (level = home AND host >= '{name}')")
            .transform(in_tiles, cell_size)
            .withColumn(f"box_{name}", F.struct(*BOUNDS))
            .drop("home", *BOUNDS)
        )

    left = explode_to_cells(left, "a")
    right = explode_to_cells(right, "b")
    joined = (
        _join_across_owners(left, right, cell_keys, *owners)
        if owners
        else left.join(right, cell_keys)
    )
    # Deduplicate pairs by keeping only the cell containing the lower-left corner of their overlap.
    box_a, box_b = F.col("box_a"), F.col("box_b")
    return (
        joined.filter(edges.boxes_within_distance(box_a, box_b))
        .filter(
            F.floor(F.greatest(box_a.min_x, box_b.min_x) / cell_size) == F.col("tile_x")
        )
        .filter(
            F.floor(F.greatest(box_a.min_y, box_b.min_y) / cell_size) == F.col("tile_y")
        )
        .withColumn("cell", F.xxhash64(*cell_keys))
        .drop(*cell_keys, "box_a")
    )


def _join_across_owners(
    left: DataFrame,
    right: DataFrame,
    cell_keys: list[str],
    left_owner: str,
    right_owner: str,
) -> DataFrame:
    """Join by cell where ``left_owner < right_owner``, prefiltering on each owner's extent."""
    extent_exprs = [
        F.expr(f"{bound[:3]}(box_b.{bound}) AS {bound}") for bound in BOUNDS
    ]
    owner_extents = right.groupBy(*cell_keys, right_owner).agg(
        F.struct(*extent_exprs).alias("extent")
    )
    candidates = (
        skew_join(left, owner_extents, cell_keys, "inner")
        .filter(F.col(left_owner) < F.col(right_owner))
        .filter(edges.boxes_within_distance(F.col("box_a"), F.col("extent")))
    )
    return candidates.drop("extent").join(right, [*cell_keys, right_owner])


def attach_surface(
    pairs: DataFrame, name: str, surfaces: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Look up each pair's surface by ``keys`` and add it as the struct column ``name``."""
    return skew_join(pairs, surfaces.select(*keys, surface_struct(name)), keys)


def find_surface_pairs(
    left: DataFrame,
    left_keys: Sequence[str],
    right: DataFrame,
    right_keys: Sequence[str],
    reach: float = 0.0,
    owners: tuple[str, str] | None = None,
) -> DataFrame:
    """Return the keys and surfaces (``a``, ``b``) of each pair that ``find_nearby_pairs`` matches.

    Both inputs should be materialized. The grid join uses only keys and bounds; edges are joined
    back for the matching pairs.
    """
    boxes = left.select(*left_keys, *BOUNDS), right.select(*right_keys, *BOUNDS)
    return meet(
        find_nearby_pairs_with_cells(*boxes, reach, owners),
        left,
        left_keys,
        right,
        right_keys,
    )


def meet(
    pairs: DataFrame,
    left: DataFrame,
    left_keys: Sequence[str],
    right: DataFrame,
    right_keys: Sequence[str],
) -> DataFrame:
    """Return the keys and surfaces (``a``, ``b``) of pairs from ``find_nearby_pairs_with_cells``.

    A surface is shuffled once per cell (or join group of a dense cell) in which it has matches,
    however many there are. Surfaces are only paired in the final join, so a subsequent measurement
    runs in the same stage.
    """
    key_structs = F.struct(*left_keys).alias("key_a"), F.struct(*right_keys).alias(
        "key_b"
    )
    pairs = checkpoint_as_parquet(pairs.select("cell", *key_structs), "pairs")
    num_buckets = [
        F.ceil(
            F.approx_count_distinct(F.xxhash64(f"key_{name}")) / TARGET_JOIN_GROUP_SIZE
        )
        for name in "ab"
    ]
    cell_buckets = pairs.groupBy("cell").agg(F.array(*num_buckets).alias("parts"))
    bucket_a, bucket_b = (
        f"pmod(xxhash64(key_{name}), parts[{i}])" for i, name in enumerate("ab")
    )
    pairs = skew_join(
        pairs, cell_buckets.filter("array_max(parts) > 1"), ["cell"]
    ).selectExpr("key_a", "key_b", f"xxhash64(cell, {bucket_a}, {bucket_b}) AS meeting")

    def join_surfaces(
        name: str, assignments: DataFrame, surfaces: DataFrame, key: Column
    ) -> DataFrame:
        return skew_join(
            assignments,
            surfaces.select(key, surface_struct(name)),
            [f"key_{name}"],
            "inner",
        )

    left_matches = pairs.groupBy("meeting", "key_a").agg(
        F.collect_list("key_b").alias("partners")
    )
    left_surfaces = join_surfaces("a", left_matches, left, key_structs[0])
    right_surfaces = join_surfaces(
        "b", pairs.select("meeting", "key_b").distinct(), right, key_structs[1]
    )
    joined = left_surfaces.join(right_surfaces, "meeting").filter(
        "array_contains(partners, key_b)"
    )
    return joined.select("key_a.*", "key_b.*", "a", "b")


def compute_intersection_areas(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the intersection area of ``a`` and ``b``, summed per ``keys`` as ``shared_area``.

    On any vertical line, the length inside both surfaces is half the signed sum of the gaps between
    an edge of one and an edge of the other. Integrating each gap along X gives the area without
    constructing the intersection geometry or relying on special cases sensitive to rounding error.
    """
    mean_gap = """if(gap_west * gap_east < 0,
        (gap_west * gap_west + gap_east * gap_east) / abs(gap_west - gap_east),
        abs(gap_west + gap_east)) / 2"""
    return (
        _edge_pairs(pairs, keys, reach=0.0)
        .filter("west < east")
        .selectExpr("*", "a_dy / a_dx AS a_slope", "b_dy / b_dx AS b_slope")
        .selectExpr(
            *keys,
            "if((a_dx > 0) = (b_dx > 0), -1, 1) * (east - west) AS signed_width",
            "dy + (west - b_x1) * b_slope - (west - a_x1) * a_slope AS gap_west",
            "dy + (east - b_x1) * b_slope - (east - a_x1) * a_slope AS gap_east",
        )
        .groupBy(*keys)
        .agg(F.expr(f"sum(signed_width * {mean_gap}) / 2").alias("area"))
        .selectExpr(*keys, f"greatest(round(area, {AREA_DECIMALS}), 0) AS shared_area")
    )


def compute_distances(pairs: DataFrame, keys: Sequence[str], reach: float) -> DataFrame:
    """Return the minimum ``distance`` between ``a`` and ``b`` per ``keys``, if within ``reach``.

    The distance is 0 if two edges cross, or if one surface contains a vertex of the other by the
    winding number test: more of its edges pass below that vertex eastwards than westwards.
    Otherwise it is the minimum vertex-to-edge distance. Every vertex starts an edge, so only edge
    start points need to be checked.
    """
    return (
        _edge_pairs(pairs, keys, reach)
        .selectExpr(
            "*",
            "a_dx * dy - a_dy * dx AS left_of_a",
            "b_dy * dx - b_dx * dy AS left_of_b",
            "a_dx * b_dy - a_dy * b_dx AS turn",
            "int(a_x1 <= b_x1) - int(a_x2 <= b_x1) AS a_passes",
            "int(b_x1 <= a_x1) - int(b_x2 <= a_x1) AS b_passes",
            f"{_clamped_ratio('dx * a_dx + dy * a_dy', 'a_dx * a_dx + a_dy * a_dy')} AS along_a",
            f"{_clamped_ratio('-dx * b_dx - dy * b_dy', 'b_dx * b_dx + b_dy * b_dy')} AS along_b",
        )
        .selectExpr(
            *keys,
            """west <= east AND south <= north AND left_of_a * (left_of_a + turn) < 0
               AND left_of_b * (left_of_b - turn) < 0 AS crossing""",
            """if(a_passes * left_of_a > 0, a_passes, 0)
               + if(b_passes * left_of_b > 0, b_passes, 0) AS winding""",
            "pow(dx - along_a * a_dx, 2) + pow(dy - along_a * a_dy, 2) AS to_a",
            "pow(dx + along_b * b_dx, 2) + pow(dy + along_b * b_dy, 2) AS to_b",
        )
        .groupBy(*keys)
        .agg(
            F.expr("bool_or(crossing) OR sum(winding) > 0").alias("overlapping"),
            F.expr("sqrt(min(least(to_a, to_b)))").alias("gap"),
        )
        .selectExpr(*keys, "if(overlapping, 0, gap) AS distance")
        .filter(F.col("distance") <= reach)
    )


def _clamped_ratio(numerator: str, denominator: str) -> str:
    return f"least(greatest(try_divide({numerator}, {denominator}), 0), 1)"


def _edge_pairs(pairs: DataFrame, keys: Sequence[str], reach: float) -> DataFrame:
    """Return one row per pair of edges from ``a`` and ``b`` that are within ``reach`` along X.

    (``a_dx``, ``a_dy``) and (``b_dx``, ``b_dy``) are the two edge vectors, and (``dx``, ``dy``) is
    the offset from the start of the first edge to the start of the second. ``west``, ``east``,
    ``south`` and ``north`` bound the intersection of their bounding boxes.
    """
    return (
        pairs.selectExpr(*keys, "b", "explode(a.runs) AS run_a")
        .filter(edges.boxes_within_distance(F.col("run_a"), F.col("b"), reach, "x"))
        .selectExpr(*keys, "run_a", "explode(b.runs) AS run_b")
        .filter(edges.boxes_within_distance(F.col("run_a"), F.col("run_b"), reach, "x"))
        .selectExpr(*keys, "run_b", "inline(run_a.edges) AS (a_x1, a_y1, a_x2, a_y2)")
        .selectExpr("*", "inline(run_b.edges) AS (b_x1, b_y1, b_x2, b_y2)")
        .selectExpr(
            *keys,
            "a_x1",
            "a_x2",
            "b_x1",
            "b_x2",
            "a_x2 - a_x1 AS a_dx",
            "a_y2 - a_y1 AS a_dy",
            "b_x2 - b_x1 AS b_dx",
            "b_y2 - b_y1 AS b_dy",
            "b_x1 - a_x1 AS dx",
            "b_y1 - a_y1 AS dy",
            "greatest(least(a_x1, a_x2), least(b_x1, b_x2)) AS west",
            "least(greatest(a_x1, a_x2), greatest(b_x1, b_x2)) AS east",
            "greatest(least(a_y1, a_y2), least(b_y1, b_y2)) AS south",
            "least(greatest(a_y1, a_y2), greatest(b_y1, b_y2)) AS north",
        )
        .filter(F.col("west") - F.col("east") <= reach)
    )
