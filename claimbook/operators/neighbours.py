"""Proximity analysis of claims: nearest neighbours and contiguous blocks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.scalars import digest
from claimbook.operators import spatial
from claimbook.operators.cleaning import group_duplicates, has_surface
from claimbook.operators.dissolve import dissolve, explode_polygons
from claimbook.operators.graphs import connected_components
from claimbook.operators.skew import skew_join, top_n_per_group
from claimbook.schemas import AREA_LAYERS, BOUNDS, FEATURE_KEY
from claimbook.storage.folders import checkpoint, checkpoint_as_parquet

# Fractions of the radius to search in order. An area skips later steps once it has enough claims.
SEARCH_STEPS = (0.1, 1.0)

# Distances in metres are rounded to this many decimal places.
DISTANCE_DECIMALS = 3

# Blocks use small tiles to limit how many dissolved edges each feature is compared with.
BLOCK_TILE_METRES = 4_096.0


def find_nearest_active_claims(features: DataFrame, radius: float, k: int) -> DataFrame:
    """Return the ``k`` nearest active claims of other processes for each available area.

    Bounding box distance is a lower bound on exact distance. Exact distances are first computed
    for the ``k`` claims with the nearest boxes, and the farthest sets the pruning threshold
    ``to_beat``. A final pass evaluates claims whose lower bound is within that threshold, or
    within ``radius`` if there is none.
    """

    def select_layer(layer_name: str, key_col: str) -> DataFrame:
        layer_df = features.filter(F.col("layer_no") == AREA_LAYERS.index(layer_name))
        return layer_df.withColumn(key_col, F.struct("fid", "process_id"))

    areas = select_layer("available_areas", "area")
    claims = checkpoint_as_parquet(
        _prune_candidates(select_layer("active_areas", "claim"), k), "claims"
    )

    def top_k_nearest(pairs: DataFrame) -> DataFrame:
        return top_n_per_group(
            pairs, ["area"], ["distance_m", "claim.fid"], k, "neighbour_rank"
        )

    def top_k_by_exact_distance(pairs: DataFrame) -> DataFrame:
        surface_pairs = spatial.meet(pairs, areas, ["area"], claims, ["claim"])
        distances = spatial.compute_distances(
            surface_pairs, ["area", "claim"], radius + 10**-DISTANCE_DECIMALS
        )
        distances = distances.withColumn(
            "distance_m", F.round("distance", DISTANCE_DECIMALS)
        )
        return top_k_nearest(distances.filter(F.col("distance_m") <= radius))

    sort_key = F.struct("distance_m", "claim.fid")
    null_threshold = F.lit(None).cast("struct<distance_m: double, fid: bigint>")
    boxes = areas.select("area", *BOUNDS, null_threshold.alias("to_beat"))
    for step in SEARCH_STEPS:
        nearest_by_box = top_k_nearest(
            _box_distances(boxes.filter("to_beat IS NULL"), claims, step * radius)
        )
        kth_nearest = top_k_by_exact_distance(nearest_by_box).filter(
            F.col("neighbour_rank") == k
        )
        boxes = boxes.join(
            kth_nearest.select("area", sort_key.alias("last")), "area", "left"
        )
        boxes = checkpoint(
            boxes.withColumn("to_beat", F.coalesce("to_beat", "last")).drop("last")
        )
    candidates = _box_distances(
        boxes, claims, F.coalesce("to_beat.distance_m", F.lit(radius))
    )
    return top_k_by_exact_distance(
        candidates.filter(F.isnull("to_beat") | (sort_key <= F.col("to_beat")))
    ).selectExpr(
        "area.fid AS available_fid",
        "neighbour_rank",
        "claim.fid AS active_fid",
        "distance_m",
    )


def _box_distances(
    areas: DataFrame, claims: DataFrame, reach: Column | float
) -> DataFrame:
    """Return cross-process pairs within ``reach``, with their box distance as ``distance_m``."""
    left = areas.withColumn("box", F.struct(*BOUNDS))
    right = claims.select("claim", *BOUNDS)
    gaps = [
        f"greatest(box.min_{axis} - box_b.max_{axis}, box_b.min_{axis} - box.max_{axis}, 0)"
        for axis in "xy"
    ]
    # Shrink by a small epsilon so rounding cannot push the lower bound above the exact distance.
    lower_bound = F.round(F.hypot(*map(F.expr, gaps)) * (1 - 1e-9), DISTANCE_DECIMALS)
    return (
        spatial.find_nearby_pairs_with_cells(
            left, right, reach + 10**-DISTANCE_DECIMALS
        )
        .filter("(area.process_id = claim.process_id) IS NOT TRUE")
        .withColumn("distance_m", lower_bound)
    )


def _prune_candidates(claims: DataFrame, k: int) -> DataFrame:
    """Drop claims with duplicate shapes that cannot rank in any area's top ``k``.

    Identical shapes tie on distance, so fid breaks the tie. An area excludes at most one process,
    so keeping ``k`` claims per shape and process, then ``2 * k`` per shape, loses no valid result.
    """
    hashed = claims.select("fid", "process_id", digest("shape").alias("outline"))
    per_process = top_n_per_group(
        hashed, ["outline", "process_id"], ["fid"], k, "in_process"
    )
    per_shape = top_n_per_group(per_process, ["outline"], ["fid"], 2 * k, "in_shape")
    return claims.join(per_shape, "fid", "semi").select("claim", *BOUNDS, "runs")


def find_contiguous_blocks(cleaned: DataFrame, max_gap: float) -> DataFrame:
    """Group cleaned features into blocks, connecting any two that are at most ``max_gap`` apart.

    Comparing features pairwise would be quadratic where many overlap. Instead, each is linked to
    the few dissolved polygons within ``max_gap``, which groups the features into the same
    connected components.
    """
    # Checkpoint before use so the generated ids are stable across reads.
    features = cleaned.filter(has_surface()).select(*FEATURE_KEY, "process_id", "shape")
    features = spatial.with_edge_runs(features).withColumn(
        "node", F.monotonically_increasing_id()
    )
    features = checkpoint_as_parquet(features, "surfaces")
    dissolved = spatial.with_edge_runs(
        explode_polygons(dissolve(features, [], BLOCK_TILE_METRES))
    )
    polygon_id = (-1 - F.monotonically_increasing_id()).alias("patch")
    polygons = checkpoint_as_parquet(
        dissolved.select(polygon_id, *BOUNDS, "runs"), "ground"
    )

    pairs = spatial.find_surface_pairs(features, ["node"], polygons, ["patch"], max_gap)
    graph_edges = spatial.compute_distances(
        pairs, ["node", "patch"], max_gap
    ).selectExpr("node AS a", "patch AS b")
    assignments = checkpoint(
        features.join(connected_components(graph_edges), "node", "left").selectExpr(
            *FEATURE_KEY, "process_id", "coalesce(component, node) AS block"
        )
    )
    process_counts = assignments.groupBy("block").agg(
        F.count_distinct("process_id").alias("block_processes")
    )
    blocks = group_duplicates(assignments, ["block"]).toDF(
        "block", "block_layer_no", "block_fid", "block_size"
    )
    return skew_join(assignments, blocks.join(process_counts, "block"), ["block"]).drop(
        "block", "process_id"
    )
