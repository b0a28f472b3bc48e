"""Spatial union of many surfaces, computed per tile so that no task processes an entire group."""

from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions import shapes
from claimbook.functions.scalars import total
from claimbook.operators.graphs import connected_components
from claimbook.operators.skew import skew_join
from claimbook.operators.spatial import TILE, in_tiles
from claimbook.schemas import BOUNDS
from claimbook.session import default_settings
from claimbook.storage.folders import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_as_parquet,
)

TILE_METRES = 8_192.0

# Approximate number of shapes merged in one union step.
FAN_IN = 32

# Size tasks explicitly, because spatial unions cost far more per byte than Spark assumes.
SHAPES_PER_TASK = 50_000


def tile_bounds(tile_size: Column | float, margin: Column | float = 0.0) -> Column:
    """Return the bounding box of a row's tile, expanded by ``margin``, as a struct."""
    lower = [F.col(axis) * tile_size - margin for axis in TILE]
    upper = [(F.col(axis) + 1) * tile_size + margin for axis in TILE]
    return F.struct(*(bound.alias(name) for bound, name in zip(lower + upper, BOUNDS)))


def clip_to_tiles(
    surfaces: DataFrame, tile_size: Column | float, margin: Column | float = 0.0
) -> DataFrame:
    """Return one row per surface and overlapping tile, with ``shape`` clipped to that tile."""
    within_tile = F.expr(
        "box.min_x <= min_x AND box.min_y <= min_y AND max_x <= box.max_x AND max_y <= box.max_y"
    )
    return (
        in_tiles(surfaces, tile_size, margin)
        .withColumn("box", tile_bounds(tile_size, margin))
        .withColumn("clipped", shapes.clip(F.when(~within_tile, F.col("shape")), "box"))
        .withColumn(
            "shape", F.when(within_tile, F.col("shape")).otherwise(F.col("clipped"))
        )
        .filter("shape IS NOT NULL")
        .drop("box", "clipped", *BOUNDS)
    )


def dissolve(
    surfaces: DataFrame, keys: Sequence[str], tile_size: float = TILE_METRES
) -> DataFrame:
    """Union the surfaces into one ``shape`` per combination of ``keys`` and tile.

    Dense tiles use a tree reduction: shapes are hashed into buckets of about ``FAN_IN``, and the
    bucket results are merged in turn. Each tile enters the tree at the depth its shape count
    requires. A shape that is the only one in its tile skips the union.
    """
    parts = clip_to_tiles(surfaces.select(*keys, "shape", *BOUNDS), tile_size)
    return _tree_union(parts, [*keys, *TILE])


def _tree_union(parts: DataFrame, cell_keys: list[str]) -> DataFrame:
    spark = parts.sparkSession
    with default_settings(spark, shapes.BATCH_SETTINGS):
        parts = checkpoint_as_parquet(parts.select(*cell_keys, "shape"), "tiles")
    size_bytes = F.sum(F.octet_length("shape"))
    cell_stats, metrics = checkpoint_with_metrics(
        parts.groupBy(*cell_keys).agg(
            F.count("*").alias("crowd"), size_bytes.alias("size")
        ),
        shapes=total("crowd"),
        size=total("size"),
        largest=F.zeroifnull(F.max("crowd")),
    )
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        metrics["shapes"] // SHAPES_PER_TASK,
        metrics["size"] // shapes.BATCH_BYTES,
    )
    if metrics["largest"] > FAN_IN:
        parts_with_counts = skew_join(
            parts, cell_stats.filter(F.col("crowd") > FAN_IN).drop("size"), cell_keys
        )
        parts = _reduce_dense_cells(
            parts_with_counts, cell_keys, metrics["largest"], num_partitions
        )
    return _union_shapes(parts, cell_keys, num_partitions)


def _reduce_dense_cells(
    parts: DataFrame, cell_keys: list[str], max_shape_count: int, num_partitions: int
) -> DataFrame:
    """Tree-reduce each dense cell (non-null ``crowd``) to at most ``FAN_IN`` shapes."""
    parts = checkpoint_as_parquet(
        parts.withColumn("lot", F.xxhash64("shape")), "crowds"
    )
    bucket_counts = takewhile(
        lambda n: n < max_shape_count, (FAN_IN**depth for depth in count(1))
    )
    merged = parts.drop("crowd").limit(0)
    for num_buckets in sorted(bucket_counts, reverse=True):
        level_parts = parts.filter(
            F.col("crowd").between(num_buckets + 1, num_buckets * FAN_IN)
        ).drop("crowd")
        bucketed = merged.unionByName(level_parts).withColumn(
            "lot", F.pmod("lot", F.lit(num_buckets))
        )
        merged = checkpoint(
            _union_shapes(bucketed, [*cell_keys, "lot"], num_partitions)
        )
    return merged.unionByName(parts.filter("crowd IS NULL").drop("crowd"))


def _union_shapes(
    rows: DataFrame, group_keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Union the shapes in each group, deduplicating identical shapes before the shuffle."""
    merged = shapes.union(F.expr("if(size(bundle) > 1, bundle, NULL)"))
    return (
        rows.groupBy(*group_keys)
        .agg(F.collect_set("shape").alias("bundle"))
        .repartition(num_partitions, F.xxhash64(*group_keys))
        .select(*group_keys, F.coalesce(merged, F.get("bundle", 0)).alias("shape"))
    )


def explode_polygons(rows: DataFrame) -> DataFrame:
    """Explode each valid ``shape`` into one row per polygon, with that polygon's bounds."""
    with_polygons = rows.withColumn("pieces", shapes.pieces("shape")).drop(
        "shape", *BOUNDS
    )
    return with_polygons.select("*", F.inline("pieces")).drop("pieces")


def stitch_tiles(
    dissolved: DataFrame, keys: Sequence[str], tile_size: float = TILE_METRES
) -> DataFrame:
    """Merge the polygons that ``dissolve`` split at tile borders, returning one row per polygon.

    Polygons are linked if they touch the same border segment from opposite sides. Each connected
    component is merged separately by tree reduction, so the size of a group doesn't matter.
    """
    polygons = explode_polygons(dissolved).withColumn(
        "node", F.monotonically_increasing_id()
    )
    polygons = checkpoint_as_parquet(polygons, "polygons")

    def get_border_segments(bound: str, offset: int, alias: str) -> DataFrame:
        borders = ", ".join(
            f"{bound}_{axis} {'>=' if offset else '<='} (tile_{axis} + {offset}) * {tile_size}D,"
            f" '{axis}', tile_{axis} + {offset}, tile_{other_axis}, min_{other_axis}, max_{other_axis}"
            for axis, other_axis in ("xy", "yx")
        )
        return (
            polygons.selectExpr(
                "*", f"stack(2, {borders}) AS (meets, axis, line, row, low, high)"
            )
            .filter("meets")
            .selectExpr(
                *keys, "axis", "line", "row", f"struct(node, low, high) AS {alias}"
            )
        )

    links, metrics = checkpoint_with_metrics(
        get_border_segments("max", 1, "one")
        .join(get_border_segments("min", 0, "other"), [*keys, "axis", "line", "row"])
        .filter("one.low <= other.high AND other.low <= one.high")
        .selectExpr("one.node AS a", "other.node AS b"),
        links=F.count("*"),
    )
    if not metrics["links"]:
        return polygons.select(*keys, "shape", *BOUNDS)
    with_components = polygons.join(
        checkpoint(connected_components(links)), "node", "left"
    )
    merged = _tree_union(
        with_components.filter("component IS NOT NULL"), [*keys, "component"]
    )
    stitched = checkpoint(explode_polygons(merged).drop("component"))
    return stitched.unionByName(
        with_components.filter("component IS NULL").select(*stitched.columns)
    )
