"""Export the cleaned claims in formats used by map clients and map servers."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.functions.scalars import lower_hex
from claimbook.operators import cleaning, maps, tiles
from claimbook.schemas import BOUNDS, FEATURE_KEY, SQUARE_METRES_PER_HECTARE
from claimbook.sources import geojson
from claimbook.sources.tables import TableFolder
from claimbook.storage.folders import checkpoint, scratch_folder
from claimbook.storage.store import Store
from claimbook.storage.upkeep import cluster_by_keys

# Signed area of all rings in ``coordinates`` (shoelace formula); counter-clockwise is positive.
_SIGNED_AREA = """aggregate(
    flatten(transform(flatten(coordinates), r -> transform(slice(r, 2, size(r) - 1), (next, i) ->
        (r[i][0] - r[0][0]) * (next[1] - r[0][1]) - (next[0] - r[0][0]) * (r[i][1] - r[0][1])))),
    0D, (area, doubled) -> area + doubled / 2)"""


def map_window_lookup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write features clustered by location, and aggregate them per municipality bounding box."""
    tables = TableFolder(spark, folder)
    clustered = cluster_by_keys(
        checkpoint(maps.with_location_key(cleaning.clean(tables))), "location_key"
    )
    stored = Store.at(spark, output, "map").replace("features_by_location", clustered)
    municipalities = cleaning.repair_shapes(
        cleaning.parse_shapes(tables["municipalities"])
    )
    windows = municipalities.filter(cleaning.has_surface()).select(
        "municipality_id", *BOUNDS
    )
    return maps.window_totals(stored, checkpoint(windows), "municipality_id")


def map_tile_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write feature and process counts per map tile, partitioned by zoom level."""
    counts = maps.tile_counts(cleaning.clean(TableFolder(spark, folder)))
    return Store.at(spark, output, "map").replace("tile_counts", counts, ["tile_level"])


def map_geojson_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the cleaned features as GeoJSON, then read them back and summarize each record."""
    output = output or scratch_folder(spark, "geojson")
    geojson.export_features(cleaning.clean(TableFolder(spark, folder)), output)
    return geojson.read_features(spark, output).selectExpr(
        *FEATURE_KEY,
        "process_id",
        "area_ha",
        "zeroifnull(array_size(coordinates)) AS polygon_count",
        "zeroifnull(array_size(flatten(coordinates)) - array_size(coordinates)) AS hole_count",
        f"zeroifnull({_SIGNED_AREA}) / {SQUARE_METRES_PER_HECTARE}D AS signed_area_ha",
    )


def map_simplify(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tolerance_m: float = 5.0,
) -> DataFrame:
    """Simplify and write the cleaned features; return those eligible for simplification."""
    simplified = maps.simplify(cleaning.clean(TableFolder(spark, folder)), tolerance_m)
    stored = Store.at(spark, output, "map").replace("simplified_features", simplified)
    return stored.filter("vertices_before IS NOT NULL").select(
        *FEATURE_KEY,
        "vertices_before",
        "vertices_after",
        lower_hex("shape").alias("shape_hex"),
    )


def map_vector_tiles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned features as vector tiles at every zoom level, partitioned by level."""
    encoded_tiles = tiles.vector_tiles(cleaning.clean(TableFolder(spark, folder)))
    return Store.at(spark, output, "map").replace(
        "vector_tiles", encoded_tiles, ["tile_level"]
    )
