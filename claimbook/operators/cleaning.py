"""Build the clean table from the three area layers: union, purge, deduplicate, repair and flatten.

The order matters. Deduplication runs on the source shapes, so features that only become equal
after repair or flattening to 2D are all retained. Declared areas are never recomputed.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions import shapes
from claimbook.functions.scalars import total
from claimbook.operators.registry import live_processes
from claimbook.operators.skew import repartition_if_small, skew_join, numbered
from claimbook.schemas import (
    AREA_LAYERS,
    BOUNDS,
    FEATURE_KEY,
    SQUARE_METRES_PER_HECTARE,
    require_columns,
)
from claimbook.sources.tables import Tables
from claimbook.storage.folders import checkpoint_as_parquet

# Features that match on all of these columns are duplicates.
DEDUP_COLUMNS = ("process_id", "area_ha", "shape")

# Registry columns required to determine whether a process is live.
REGISTRY_COLUMNS = ("process_id", "active_flag", "request_type_id")

# Each layer's object IDs are offset by a multiple of this value.
IDS_PER_LAYER = 2**48


def union_area_layers(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Union the area layers on their shared columns and add ``layer_no``."""
    layers = []
    for layer_no, name in enumerate(AREA_LAYERS):
        layer = tables[name]
        require_columns(layer, ("fid", *DEDUP_COLUMNS), name)
        layers.append(
            layer.select(
                *scope, F.lit(layer_no).alias("layer_no"), "fid", *DEDUP_COLUMNS
            )
        )
    return reduce(DataFrame.unionByName, layers)


def assign_object_ids(features: DataFrame) -> DataFrame:
    """Add a deterministic ``object_id`` that increases with (layer_no, fid), for any fid values."""
    ranked = numbered(features, FEATURE_KEY, "number")
    # Safe to broadcast: one row for each of the three layers.
    layer_offsets = F.broadcast(
        ranked.groupBy("layer_no").agg(F.min("number").alias("first"))
    )
    object_id = f"layer_no * {IDS_PER_LAYER} + number - first + 1 AS object_id"
    return ranked.join(layer_offsets, "layer_no").selectExpr(
        object_id, *features.columns
    )


def parse_shapes(
    features: DataFrame, decode: Callable[[str], Column] = shapes.canonical
) -> DataFrame:
    """Canonicalize ``shape``. Unparseable values move to ``unreadable_shape``, leaving it null."""
    return (
        features.withColumn("decoded", decode("shape"))
        .withColumn("unreadable_shape", F.when(F.isnull("decoded"), F.col("shape")))
        .withColumn("shape", F.col("decoded"))
        .drop("decoded")
    )


def load_features(tables: Tables) -> DataFrame:
    """Load all features of an export, with shapes parsed but no cleaning applied."""
    return parse_shapes(repartition_if_small(union_area_layers(tables)))


def shape_status() -> Column:
    """Classify a row from ``parse_shapes`` as 'ok', 'unreadable' or 'missing'."""
    return F.expr(
        "CASE WHEN shape IS NOT NULL THEN 'ok'"
        " WHEN unreadable_shape IS NOT NULL THEN 'unreadable' ELSE 'missing' END"
    )


def get_unreadable_features(features: DataFrame) -> DataFrame:
    """Return the rows that ``parse_shapes`` failed to parse, with their raw shapes."""
    return features.filter("unreadable_shape IS NOT NULL").drop("shape")


def mark_inactive(
    features: DataFrame, registry: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add an ``inactive`` flag, true if the feature has a process ID whose process isn't live."""
    require_columns(registry, REGISTRY_COLUMNS, "process_registry")
    live_ids = live_processes(registry, scope).withColumn("is_live", F.lit(True))
    return skew_join(features, live_ids, [*scope, "process_id"]).select(
        *features.columns,
        F.expr("process_id IS NOT NULL AND is_live IS NULL").alias("inactive"),
    )


def purge_inactive(
    features: DataFrame, registry: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Drop features whose process isn't live. Features with a null process ID are retained."""
    return (
        mark_inactive(features, registry, scope).filter("NOT inactive").drop("inactive")
    )


def group_duplicates(features: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Group by ``keys``, returning each group's lowest (layer_no, fid) and its size as ``copies``.

    Taking a minimum per layer instead of the minimum of a struct lets Spark use hash aggregation.
    Duplicates are partially aggregated before the shuffle, so a large group costs one row per task.
    """
    min_fids = [
        F.expr(f"min(if(layer_no = {n}, fid, NULL))") for n in range(len(AREA_LAYERS))
    ]
    return features.groupBy(*keys).agg(
        F.min("layer_no").alias("layer_no"),
        F.coalesce(*min_fids).alias("fid"),
        F.count("*").alias("copies"),
    )


def null_guard_key() -> Column:
    """Return the feature key if any of ``DEDUP_COLUMNS`` is null, and null otherwise.

    Grouping by this key prevents features with nulls from being treated as duplicates.
    """
    has_null = " OR ".join(f"{column} IS NULL" for column in DEDUP_COLUMNS)
    return F.when(F.expr(has_null), F.struct(*FEATURE_KEY))


def deduplicate_features(features: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Keep the first feature per duplicate group and add ``copies``. Shapes must be canonical."""
    groups = group_duplicates(
        features, [*scope, *DEDUP_COLUMNS, null_guard_key().alias("loner")]
    )
    return groups.select(*scope, *FEATURE_KEY, *DEDUP_COLUMNS, "copies")


def repair_shapes(features: DataFrame) -> DataFrame:
    """Make canonical shapes valid and 2D, adding repair details and the resulting area and bounds."""
    return features.withColumn("mended", shapes.mend("shape")).select(
        *(column for column in features.columns if column != "shape"),
        F.coalesce("mended.replacement", "shape").alias("shape"),
        F.col("mended.reason").alias("invalid_reason"),
        F.isnotnull("mended.reason").alias("repaired"),
        F.coalesce(shapes.ndims("shape") > 2, F.lit(False)).alias("flattened"),
        (F.col("mended.area") / SQUARE_METRES_PER_HECTARE).alias("surface_ha"),
        *(f"mended.{bound}" for bound in BOUNDS),
    )


def has_surface() -> Column:
    """Return whether a row from ``repair_shapes`` has a non-empty surface."""
    return F.isnotnull("min_x")


def filter_and_deduplicate(
    features: DataFrame, registry: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Drop inactive and duplicate features. Shapes must be canonical."""
    return deduplicate_features(purge_inactive(features, registry, scope), scope).drop(
        "copies"
    )


def load_retained_features(tables: Tables) -> DataFrame:
    """Load the features of an export that ``filter_and_deduplicate`` would retain.

    Inactive features are purged first to avoid parsing their shapes.
    """
    active_features = purge_inactive(
        union_area_layers(tables), tables["process_registry"]
    )
    return deduplicate_features(parse_shapes(active_features)).drop("copies")


def clean(tables: Tables) -> DataFrame:
    """Build the clean table for an export."""
    return repair_shapes(
        repartition_if_small(load_retained_features(tables), union_area_layers(tables))
    )


def reconcile(tables: Tables) -> DataFrame:
    """Report how many features and hectares each cleaning step removed or changed, per layer."""
    features = mark_inactive(load_features(tables), tables["process_registry"])
    features = checkpoint_as_parquet(features, "features")
    inputs = features.selectExpr(
        *FEATURE_KEY,
        "area_ha",
        "inactive",
        "unreadable_shape IS NOT NULL AS unreadable",
    )
    outputs = repair_shapes(
        deduplicate_features(features.filter("NOT inactive"))
    ).selectExpr(*FEATURE_KEY, "repaired", "flattened", "true AS survived")
    is_purged = F.col("inactive")
    is_retained = F.isnotnull("survived")
    outcomes = {
        "purged": is_purged,
        "deduplicated": ~is_purged & ~is_retained,
        "kept": is_retained,
    }
    change_flags = ("repaired", "flattened", "unreadable")
    return (
        inputs.join(outputs, list(FEATURE_KEY), "left")
        .groupBy("layer_no")
        .agg(
            F.count("*").alias("input_rows"),
            *(F.count_if(cond).alias(name) for name, cond in outcomes.items()),
            *(
                F.count_if(is_retained & F.col(flag)).alias(flag)
                for flag in change_flags
            ),
            *(
                total(F.when(cond, F.col("area_ha"))).alias(f"{name}_ha")
                for name, cond in outcomes.items()
            ),
        )
    )
