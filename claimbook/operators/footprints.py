"""Process footprints: the spatial union of each process's cleaned features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions import edges, shapes
from claimbook.operators import spatial
from claimbook.operators.cleaning import has_surface
from claimbook.operators.dissolve import dissolve, stitch_tiles
from claimbook.schemas import BOUNDS, SQUARE_METRES_PER_HECTARE
from claimbook.storage.folders import checkpoint

# Maximum size of a single value in a Spark row.
MAX_VALUE_BYTES = 2**31 - 2**16


def dissolve_by_process(cleaned_features: DataFrame) -> DataFrame:
    """Dissolve features by process and tile, checkpointing for reuse by the two functions below."""
    process_features = cleaned_features.filter(
        has_surface() & F.isnotnull("process_id")
    )
    return checkpoint(dissolve(process_features, ["process_id"]))


def measure_footprints(cleaned_features: DataFrame, dissolved: DataFrame) -> DataFrame:
    """Compute the area, bounds and centroid of each footprint by aggregating over its tiles."""

    def average_by_area(column: str) -> Column:
        weighted_mean = F.try_divide(
            F.sum(F.col("area") * F.col(column)), F.sum("area")
        )
        return F.coalesce(weighted_mean, F.avg(column)).alias(column)

    extents = (
        cleaned_features.filter(has_surface())
        .groupBy("process_id")
        .agg(
            F.count("*").alias("feature_count"),
            F.sum("surface_ha").alias("surfaces_ha"),
            *(F.min(bound).alias(bound) for bound in ("min_x", "min_y")),
            *(F.max(bound).alias(bound) for bound in ("max_x", "max_y")),
        )
    )
    measurements = (
        spatial.with_edge_runs(dissolved)
        .select("process_id", spatial.surface_struct("surface"))
        .select("process_id", edges.area_and_centroid(F.col("surface")).alias("mass"))
        .select("process_id", "mass.*")
        .groupBy("process_id")
        .agg(
            F.sum("area").alias("ground"),
            average_by_area("centroid_x"),
            average_by_area("centroid_y"),
        )
    )
    # Cap the area so that rounding errors can't make a union larger than the sum of its parts.
    footprint_ha = F.least(F.col("ground") / SQUARE_METRES_PER_HECTARE, "surfaces_ha")
    return extents.join(measurements, "process_id").select(
        "process_id",
        "feature_count",
        footprint_ha.alias("footprint_ha"),
        *BOUNDS,
        "centroid_x",
        "centroid_y",
    )


def build_footprint_shapes(dissolved: DataFrame) -> DataFrame:
    """Build one valid multipolygon per process.

    Raises ``ValueError`` if a footprint exceeds ``MAX_VALUE_BYTES``.
    """
    by_process = stitch_tiles(dissolved, ["process_id"]).groupBy("process_id")
    sizes = by_process.agg(F.sum(F.octet_length("shape")).alias("size"))
    if oversized := sizes.filter(F.col("size") > MAX_VALUE_BYTES).first():
        raise ValueError(
            "the footprint of process {} is too large: {} bytes".format(*oversized)
        )
    return by_process.agg(shapes.collect_multipolygon("shape").alias("shape"))
