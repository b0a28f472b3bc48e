"""Geometry processing steps, each applied to all raw features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.functions import shapes
from claimbook.functions.scalars import lower_hex
from claimbook.functions.sql import register_shape_functions
from claimbook.operators import cleaning, loads
from claimbook.operators.runs import build_run_log
from claimbook.operators.skew import repartition_if_small
from claimbook.schemas import AREA_LAYERS, FEATURE_KEY, SQUARE_METRES_PER_HECTARE
from claimbook.sources.tables import TableFolder

# Python UDFs run on every row even inside a conditional, so null out the argument instead.
SHAPE_PROFILE_SQL = """
WITH readable AS (
  SELECT layer_no, shape IS NULL AS missing,
         if(shape_is_polygonal(shape), shape_normalize(shape), NULL) AS shape
  FROM {features}
), checked AS (
  SELECT *, zeroifnull(shape_ndims(shape)) AS ndims,
         CASE WHEN missing THEN 'missing' WHEN shape IS NULL THEN 'unreadable'
              ELSE coalesce(shape_invalid_reason(shape), 'valid') END AS quality
  FROM readable
), mended AS (
  SELECT layer_no, ndims, quality,
         coalesce(shape_force_2d(shape_repair(if(quality = 'valid' AND ndims = 2, NULL, shape))),
                  shape) AS shape
  FROM checked
)
SELECT layer_no, ndims, quality, count(*) AS feature_count,
       zeroifnull(sum(shape_area(shape))) / {hectare} AS surface_ha,
       count_if(NOT shape_is_valid(shape) OR shape_ndims(shape) != 2) AS still_faulty
FROM mended
GROUP BY layer_no, ndims, quality
"""


def _load_features(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.load_features(TableFolder(spark, folder))


def _select_shape_encodings(features: DataFrame, *extra_keys: str) -> DataFrame:
    return features.select(
        *extra_keys,
        *FEATURE_KEY,
        cleaning.shape_status().alias("status"),
        lower_hex("shape").alias("shape_hex"),
    )


def geometry_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical encoding and parse status of each geometry."""
    return _select_shape_encodings(_load_features(spark, folder))


def geometry_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical encoding and parse status of text geometries in all loaded archives."""
    runs = TableFolder(spark, folder)["snapshot_runs"]
    loaded_runs = loads.evaluate_runs(runs, build_run_log(runs), AREA_LAYERS).loaded()
    return _select_shape_encodings(loaded_runs.features(), "run_id")


def geometry_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each geometry's validity and failure reason; both are null if it can't be parsed."""
    validated = _load_features(spark, folder).withColumn(
        "reason", shapes.invalid_reason("shape")
    )
    return validated.selectExpr(
        *FEATURE_KEY,
        "process_id",
        "nvl2(shape, reason IS NULL, NULL) AS is_valid",
        "reason",
    )


def geometry_invalid_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Count features and distinct processes with invalid geometry, by layer and reason."""
    return (
        geometry_validity(spark, folder)
        .filter("NOT is_valid")
        .groupBy("layer_no", "reason")
        .agg(
            F.count("*").alias("feature_count"),
            F.count_distinct("process_id").alias("process_count"),
        )
    )


def geometry_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair invalid geometries; valid ones keep their canonical bytes, including Z and M."""
    repaired = _load_features(spark, folder).withColumn("mended", shapes.mend("shape"))
    return repaired.select(
        *FEATURE_KEY,
        F.expr("nvl2(shape, nvl2(mended.reason, 'repaired', 'kept'), 'missing')").alias(
            "action"
        ),
        lower_hex(F.expr("nvl2(mended.reason, mended.replacement, shape)")).alias(
            "shape_hex"
        ),
        (F.col("mended.area") / SQUARE_METRES_PER_HECTARE).alias("surface_ha"),
        "mended.polygon_count",
        "mended.has_lines",
    )


def geometry_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coordinate dimension (ordinates per vertex) of each geometry."""
    return _load_features(spark, folder).select(
        *FEATURE_KEY, shapes.ndims("shape").alias("ndims")
    )


def geometry_force_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Return each geometry with Z and M dropped, along with its original coordinate dimension."""
    features = _load_features(spark, folder).withColumn("ndims", shapes.ndims("shape"))
    shape_2d = F.coalesce(
        shapes.force_2d(F.expr("if(ndims > 2, shape, NULL)")), "shape"
    )
    return features.select(
        *FEATURE_KEY, "ndims", lower_hex(shape_2d).alias("shape_hex")
    )


def geometry_sql_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile geometry quality per layer in Spark SQL, using the registered shape functions."""
    register_shape_functions(spark)
    features = repartition_if_small(
        cleaning.union_area_layers(TableFolder(spark, folder))
    )
    return spark.sql(
        SHAPE_PROFILE_SQL, features=features, hectare=SQUARE_METRES_PER_HECTARE
    )
