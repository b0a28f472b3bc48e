"""Read and write cleaned features as line-delimited GeoJSON, partitioned by layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.functions import shapes
from claimbook.functions.scalars import is_finite
from claimbook.schemas import FEATURE_KEY
from claimbook.storage.folders import Location

COMPLETE_MARKER = "_COMPLETE"

FEATURE_SCHEMA = """
    properties struct<layer_no: int, fid: bigint, process_id: string, area_ha: double>,
    geometry struct<coordinates: array<array<array<array<double>>>>>
"""


def to_geojson_lines(features: DataFrame) -> DataFrame:
    """Serialize each feature to a GeoJSON ``line`` with a MultiPolygon, or null if no polygons."""
    geometry = F.expr(
        """if(size(polygons) > 0, named_struct(
            'type', 'MultiPolygon',
            'coordinates', transform(polygons, rings ->
                transform(rings, ring -> transform(ring, p -> array(p.x, p.y))))), NULL)"""
    )
    area = F.when(is_finite("area_ha"), F.col("area_ha")).alias("area_ha")
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*FEATURE_KEY, "process_id", area).alias("properties"),
        geometry.alias("geometry"),
    )
    return features.withColumn("polygons", shapes.polygons("shape")).select(
        "layer_no", F.to_json(feature, {"ignoreNullFields": "false"}).alias("line")
    )


def export_features(features: DataFrame, folder: str) -> str:
    """Write a new export version under ``folder``. It supersedes the previous one once complete."""
    versions = _list_export_versions(Location(features.sparkSession, folder))
    export_path = f"{folder}/{int(max(versions, default=0)) + 1:010d}"
    to_geojson_lines(features).write.partitionBy("layer_no").text(export_path)
    (Location(features.sparkSession, export_path) / COMPLETE_MARKER).create_text("")
    return export_path


def get_latest_export(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete export."""
    root = Location(spark, folder)
    for version in reversed(_list_export_versions(root)):
        if (root / version / COMPLETE_MARKER).exists():
            return (root / version).path
    raise FileNotFoundError(f"there is no complete export in {folder}")


def _list_export_versions(root: Location) -> list[str]:
    return [name for name in root.names() if name.isdigit()]


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read the properties and ``coordinates`` of every feature in the latest complete export."""
    reader = spark.read.schema(FEATURE_SCHEMA).option("mode", "FAILFAST")
    return reader.json(get_latest_export(spark, folder)).select(
        "properties.*", "geometry.coordinates"
    )
