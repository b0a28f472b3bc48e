"""Tables for map clients: Z-ordering, bounding box queries, tile counts and simplified shapes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions import shapes
from claimbook.functions.scalars import total
from claimbook.operators import spatial
from claimbook.operators.cleaning import has_surface
from claimbook.schemas import BOUNDS

# Side length of a level 0 tile in metres. Tiles are four times as wide at each subsequent level.
FINEST_TILE_METRES = 2_000
TILE_GROWTH = 4
TILE_LEVELS = 6

# Cell size and bits per axis of the Z-order curve used to cluster features in storage.
CURVE_CELL_METRES = 256
CURVE_BITS = 20


def tile_side() -> Column:
    """Return the side length in metres of a tile at the row's ``tile_level``."""
    return FINEST_TILE_METRES * F.pow(TILE_GROWTH, "tile_level")


def explode_tile_levels(cleaned: DataFrame) -> DataFrame:
    """Explode each feature that has a surface into one row per ``tile_level``."""
    levels = F.explode(F.lit(list(range(TILE_LEVELS))))
    return cleaned.filter(has_surface()).withColumn("tile_level", levels)


def tile_counts(cleaned: DataFrame) -> DataFrame:
    """Count the features and processes whose bounding boxes intersect each tile at each level."""
    return (
        spatial.in_tiles(
            explode_tile_levels(cleaned.select("process_id", *BOUNDS)), tile_side()
        )
        .groupBy("tile_level", "tile_x", "tile_y")
        .agg(
            F.count("*").alias("feature_count"),
            F.count_distinct("process_id").alias("process_count"),
        )
    )


def with_location_key(cleaned: DataFrame) -> DataFrame:
    """Keep features with a surface and add a Z-order ``location_key`` for spatial clustering."""
    cells = {
        f"cell_{axis}": F.expr(
            f"floor((min_{axis} + max_{axis}) / {2 * CURVE_CELL_METRES})"
        )
        for axis in "xy"
    }
    z_order_expr = " | ".join(
        f"shiftleft({cell} & {1 << bit}, {bit + axis_idx})"
        for axis_idx, cell in enumerate(cells)
        for bit in range(CURVE_BITS)
    )
    with_cells = cleaned.filter(has_surface()).withColumns(cells)
    return with_cells.withColumn("location_key", F.expr(z_order_expr)).drop(*cells)


def filter_by_window(
    features: DataFrame, min_x: float, min_y: float, max_x: float, max_y: float
) -> DataFrame:
    """Return features whose bounds intersect a map window. Z-ordering lets this skip most files."""
    return features.filter(
        (F.col("min_x") <= max_x)
        & (F.col("max_x") >= min_x)
        & (F.col("min_y") <= max_y)
        & (F.col("max_y") >= min_y)
    )


def window_totals(features: DataFrame, windows: DataFrame, key: str) -> DataFrame:
    """Aggregate the features whose bounds intersect each map window in a materialized batch."""
    matches = spatial.find_nearby_pairs(
        features.select("process_id", "area_ha", *BOUNDS), windows.select(key, *BOUNDS)
    )
    totals = matches.groupBy(key).agg(
        F.count("*").alias("feature_count"),
        F.count_distinct("process_id").alias("process_count"),
        total("area_ha").alias("area_ha"),
    )
    measures = (F.zeroifnull(measure).alias(measure) for measure in totals.columns[1:])
    return windows.select(key).join(totals, key, "left").select(key, *measures)


def simplify(cleaned: DataFrame, tolerance: float) -> DataFrame:
    """Return all cleaned features, simplifying the originally valid shapes to ``tolerance``."""
    valid_shape = F.when(has_surface() & ~F.col("repaired"), F.col("shape"))
    return (
        cleaned.withColumn(
            "thinned", shapes.simplify(valid_shape, F.lit(float(tolerance)))
        )
        .withColumns(
            {
                "shape": F.coalesce("thinned.shape", "shape"),
                "vertices_before": F.col("thinned.vertices_before"),
                "vertices_after": F.col("thinned.vertices_after"),
            }
        )
        .drop("thinned")
    )
