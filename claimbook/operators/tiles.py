"""Generate vector tiles from the cleaned features at every zoom level.

Each feature is clipped to the tiles it covers, simplified with a one-pixel tolerance and snapped to
the pixel grid as a valid polygon. Features too small to render become dots (point features), and
dots on the same pixel are aggregated into one with a count. This keeps low-zoom tiles small while
representing every claim at every level.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.functions import vector_tiles as mvt
from claimbook.operators.dissolve import clip_to_tiles, tile_bounds
from claimbook.operators.maps import explode_tile_levels, tile_side
from claimbook.operators.skew import repartition_if_small
from claimbook.operators.spatial import TILE
from claimbook.schemas import BOUNDS, FEATURE_KEY
from claimbook.storage.folders import checkpoint_as_parquet

# Clip buffer around each tile, in pixels, so that no outline is drawn along the tile border.
MARGIN_PIXELS = 32

# A feature is drawn as a dot if its bounding box is under this many pixels in width and height.
DOT_PIXELS = 8

_TILE_KEY = ["tile_level", *TILE]


def vector_tiles(cleaned: DataFrame) -> DataFrame:
    """Build one encoded ``tile`` per zoom level and tile, with feature, polygon and dot counts."""
    features = checkpoint_as_parquet(
        cleaned.select(*FEATURE_KEY, "process_id", "shape", *BOUNDS), "clean"
    )
    features_by_level = explode_tile_levels(repartition_if_small(features))
    polygons = checkpoint_as_parquet(_encode_polygons(features_by_level), "polygons")
    dot_features = features_by_level.join(
        polygons, ["tile_level", *FEATURE_KEY], "anti"
    )
    tile_features = polygons.unionByName(
        _encode_dots(dot_features), allowMissingColumns=True
    )
    properties = F.struct(*FEATURE_KEY, "process_id", "claims").alias("properties")
    return (
        tile_features.groupBy(*_TILE_KEY)
        .agg(
            F.sum("claims").alias("feature_count"),
            F.count("commands").alias("polygon_count"),
            F.count("dot").alias("dot_count"),
            F.sort_array(F.collect_list(F.struct(properties, "commands", "dot"))).alias(
                "marks"
            ),
        )
        .withColumn("tile", mvt.encode_tile("marks"))
        .drop("marks")
    )


def _encode_polygons(features: DataFrame) -> DataFrame:
    """Encode MVT geometry ``commands`` per feature and tile, omitting those too small to render."""
    tile_size = tile_side()
    pixel_size = tile_side() / mvt.EXTENT
    large_features = features.filter(
        F.expr("greatest(max_x - min_x, max_y - min_y)") >= DOT_PIXELS * pixel_size
    )
    return (
        clip_to_tiles(large_features, tile_size, MARGIN_PIXELS * pixel_size)
        .withColumn("commands", mvt.draw_polygons("shape", tile_bounds(tile_size)))
        .filter("commands IS NOT NULL")
        .withColumn("claims", F.lit(1))
        .drop("shape")
    )


def _encode_dots(features: DataFrame) -> DataFrame:
    """Aggregate bounding box centres into one dot per pixel, keeping the lowest feature key."""
    pixel_size = tile_side() / mvt.EXTENT
    x, y = F.col("pixel_x"), F.col("pixel_y")
    left_offset = F.pmod(x, F.lit(mvt.EXTENT))
    top_offset = F.pmod(-1 - y, F.lit(mvt.EXTENT))
    return (
        features.withColumn(
            "pixel_x", F.floor(F.expr("(min_x + max_x) / 2") / pixel_size)
        )
        .withColumn("pixel_y", F.floor(F.expr("(min_y + max_y) / 2") / pixel_size))
        .groupBy("tile_level", x, y)
        .agg(
            F.min(F.struct(*FEATURE_KEY, "process_id")).alias("first"),
            F.count("*").alias("claims"),
        )
        .select(
            "tile_level",
            F.floor(x / mvt.EXTENT).alias("tile_x"),
            F.floor(y / mvt.EXTENT).alias("tile_y"),
            "first.*",
            "claims",
            F.array(left_offset, top_offset).alias("dot"),
        )
    )
