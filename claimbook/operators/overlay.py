"""Spatial overlays of claims with municipalities, lessors' claims and other claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.functions.scalars import digest
from claimbook.functions.shapes import BATCH_SETTINGS
from claimbook.operators import spatial
from claimbook.operators.cleaning import has_surface, repair_shapes, parse_shapes
from claimbook.operators.dissolve import TILE_METRES, dissolve
from claimbook.operators.marts import distinct_links
from claimbook.operators.skew import skew_join
from claimbook.schemas import BOUNDS, FEATURE_KEY
from claimbook.schemas import SQUARE_METRES_PER_HECTARE as HECTARE
from claimbook.session import default_settings
from claimbook.storage.folders import checkpoint, checkpoint_as_parquet

# Intersections of at most this many square metres count as touching, not overlapping.
SLIVER_AREA = 1.0


def surfaces(repaired: DataFrame) -> DataFrame:
    """Prepare repaired rows for overlay: keep those with a surface, add edge runs, checkpoint."""
    with default_settings(repaired.sparkSession, BATCH_SETTINGS):
        return checkpoint_as_parquet(
            spatial.with_edge_runs(repaired.filter(has_surface())), "surfaces"
        )


def parse_raw_surfaces(raw_df: DataFrame) -> DataFrame:
    """Parse and repair raw shapes, then prepare them with ``surfaces``."""
    return surfaces(repair_shapes(parse_shapes(raw_df).drop("unreadable_shape")))


def municipality_overlaps(features: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return the keys and ``shared_area`` of each overlap. Both inputs come from ``surfaces``."""
    pairs = spatial.find_surface_pairs(
        features, FEATURE_KEY, municipalities, ["municipality_id"]
    )
    return _compute_overlaps(pairs, [*FEATURE_KEY, "municipality_id"])


def _compute_overlaps(pairs: DataFrame, keys: list[str]) -> DataFrame:
    return spatial.compute_intersection_areas(pairs, keys).filter(
        F.col("shared_area") > SLIVER_AREA
    )


def split_by_municipality(features: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Apportion each feature's measured and declared area among the municipalities it overlaps."""
    overlaps = municipality_overlaps(features, municipalities).join(
        features, list(FEATURE_KEY)
    )
    states = municipalities.select("municipality_id", "state_code")
    return (
        skew_join(overlaps, states, ["municipality_id"])
        .withColumn("overlap_ha", F.col("shared_area") / HECTARE)
        .withColumn("share", F.expr("least(overlap_ha / surface_ha, 1D)"))
        .selectExpr(
            *FEATURE_KEY,
            "municipality_id",
            "process_id",
            "state_code",
            "overlap_ha",
            "share",
            "area_ha * share AS declared_ha",
        )
    )


def compare_municipality_links(
    features: DataFrame, municipalities: DataFrame, links: DataFrame
) -> DataFrame:
    """Compare the municipalities declared for each mapped process with those it overlaps."""
    feature_processes = features.select(*FEATURE_KEY, "process_id")
    overlaps = municipality_overlaps(features, municipalities).join(
        feature_processes, list(FEATURE_KEY)
    )
    mapped_processes = feature_processes.select("process_id").distinct()
    declared = skew_join(
        distinct_links(links, "municipality_id"),
        mapped_processes,
        ["process_id"],
        "semi",
    )
    return (
        declared.withColumn("declared", F.lit(True))
        .join(
            distinct_links(overlaps, "municipality_id").withColumn(
                "measured", F.lit(True)
            ),
            ["process_id", "municipality_id"],
            "full",
        )
        .selectExpr(
            "process_id",
            "municipality_id",
            "CASE WHEN declared AND measured THEN 'confirmed' WHEN declared THEN 'declared_only'"
            " ELSE 'measured_only' END AS status",
        )
    )


def municipality_coverage(features: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute the claimed area of each municipality with a surface, counting overlaps once."""
    keys = ["municipality_id"]
    overlaps = checkpoint(municipality_overlaps(features, municipalities))
    dissolved = spatial.with_edge_runs(
        dissolve(overlaps.join(features, list(FEATURE_KEY)), keys)
    )
    dissolved = dissolved.select(*keys, spatial.surface_struct("a"))
    pairs = spatial.attach_surface(dissolved, "b", municipalities, keys)
    return (
        municipalities.join(overlaps.groupBy(*keys).count(), keys, "left")
        .join(spatial.compute_intersection_areas(pairs, keys), keys, "left")
        .selectExpr(
            *keys,
            "zeroifnull(count) AS feature_count",
            "surface_ha AS municipality_ha",
            f"least(zeroifnull(shared_area) / {HECTARE}D, surface_ha) AS claimed_ha",
        )
        .withColumn(
            "claimed_share", F.zeroifnull(F.try_divide("claimed_ha", "municipality_ha"))
        )
    )


def find_claim_overlaps(features: DataFrame) -> DataFrame:
    """Return each pair of overlapping features from different processes, lower key first.

    Features of the same process are never compared. Identical shapes within a process are
    deduplicated before intersections are computed.
    """
    claim_keys = ["process_id", "outline"]
    left_keys = ["one_process", "one_outline"]
    right_keys = ["other_process", "other_outline"]
    hashed = features.filter("process_id IS NOT NULL").withColumn(
        "outline", digest("shape")
    )
    deduped = checkpoint_as_parquet(
        hashed.select(*claim_keys, *BOUNDS, "runs").dropDuplicates(claim_keys), "claims"
    )
    left, right = (
        deduped.withColumnsRenamed(dict(zip(claim_keys, keys)))
        for keys in (left_keys, right_keys)
    )
    pairs = spatial.find_surface_pairs(
        left, left_keys, right, right_keys, owners=("one_process", "other_process")
    )
    overlaps = _compute_overlaps(pairs, [*left_keys, *right_keys])
    feature_lookup = hashed.select(
        *claim_keys, F.struct(*FEATURE_KEY, "process_id", "surface_ha")
    )
    overlaps = skew_join(
        overlaps, feature_lookup.toDF(*left_keys, "one_feature"), left_keys, "inner"
    )
    overlaps = skew_join(
        overlaps, feature_lookup.toDF(*right_keys, "other_feature"), right_keys, "inner"
    )
    return overlaps.selectExpr(
        "least(one_feature, other_feature) AS a",
        "greatest(one_feature, other_feature) AS b",
        f"shared_area / {HECTARE}D AS overlap_ha",
    ).selectExpr(
        *(
            f"{side}.{column} AS {column}_{side}"
            for side in "ab"
            for column in FEATURE_KEY
        ),
        *(f"{side}.process_id AS process_id_{side}" for side in "ab"),
        "overlap_ha",
        "least(overlap_ha / least(a.surface_ha, b.surface_ha), 1D) AS share_of_smaller",
    )


def check_lease_containment(leases: DataFrame, claims: DataFrame) -> DataFrame:
    """Check whether each lease lies within its lessor's claims. Both inputs have raw shapes."""
    keys = ["lessor_process_id"]
    claims = claims.selectExpr("process_id AS lessor_process_id", "shape")
    lessor_claims = repair_shapes(
        parse_shapes(skew_join(claims, leases.select(*keys).distinct(), keys, "semi"))
    )
    dissolved = checkpoint(
        spatial.with_edge_runs(dissolve(lessor_claims.filter(has_surface()), keys))
    )
    lease_surfaces = parse_raw_surfaces(leases.select("fid", *keys, "shape"))
    tile_keys = [*keys, *spatial.TILE]
    lease_tiles = spatial.in_tiles(lease_surfaces, TILE_METRES).select(
        "fid", *tile_keys, spatial.surface_struct("a")
    )
    pairs = skew_join(
        lease_tiles,
        dissolved.select(*tile_keys, spatial.surface_struct("b")),
        tile_keys,
        "inner",
    )
    outside_area = F.col("surface_ha") * HECTARE - F.zeroifnull("shared_area")
    mapped_lessors = dissolved.select(*keys, F.lit(True).alias("has_ground")).distinct()
    verdict_sql = f"""CASE WHEN surface_ha IS NULL THEN 'no_surface'
        WHEN has_ground IS NULL THEN 'no_lessor'
        WHEN area_off <= {SLIVER_AREA} THEN 'inside'
        WHEN zeroifnull(shared_area) <= {SLIVER_AREA} THEN 'outside'
        ELSE 'partial' END"""
    return (
        skew_join(leases.select("fid", *keys), mapped_lessors, keys)
        .join(lease_surfaces.select("fid", "surface_ha"), "fid", "left")
        .join(spatial.compute_intersection_areas(pairs, ["fid"]), "fid", "left")
        .withColumn("area_off", F.round(outside_area, spatial.AREA_DECIMALS))
        .withColumn("verdict", F.expr(verdict_sql))
        .selectExpr(
            "fid",
            *keys,
            "verdict",
            "CASE WHEN verdict = 'inside' THEN 0D"
            f" WHEN verdict IN ('outside', 'partial') THEN area_off / {HECTARE}D END AS outside_ha",
        )
    )
