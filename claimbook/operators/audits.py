"""Data quality checks for an export. Findings are returned as rows and never fail a job."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.functions import shapes
from claimbook.functions.scalars import digest, is_finite, normalize_process_id, total
from claimbook.operators import cleaning
from claimbook.operators.registry import (
    get_active_processes,
    live_processes,
    get_process_records,
)
from claimbook.operators.skew import skew_join
from claimbook.schemas import FEATURE_KEY
from claimbook.sources.tables import Tables
from claimbook.storage.folders import checkpoint

# Maps each table's foreign key columns to the table or code list they reference.
FOREIGN_KEYS = {
    "process_registry": {
        "parent_process_id": "process_registry",
        "phase_id": "code_lists.phase",
        "regional_office_id": "code_lists.regional_office",
        "filing_office_id": "code_lists.filing_office",
    },
    "process_events": {
        "process_id": "process_registry",
        "event_type_id": "code_lists.event",
    },
    "process_holders": {"process_id": "process_registry", "person_id": "holders"},
    "process_substances": {
        "process_id": "process_registry",
        "substance_id": "code_lists.substance",
        "use_id": "code_lists.substance_use",
    },
    "process_municipalities": {
        "process_id": "process_registry",
        "municipality_id": "municipalities",
    },
    "active_areas": {"process_id": "process_registry"},
    "available_areas": {"process_id": "process_registry"},
    "leased_areas": {
        "process_id": "process_registry",
        "lessor_process_id": "process_registry",
    },
}
REFERENCED_KEYS = {
    "process_registry": "process_id",
    "holders": "person_id",
    "municipalities": "municipality_id",
}


def find_inactive_features(
    features: DataFrame, registry: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Find features whose process is inactive or has no request type.

    Returns one row for a feature with no active registry row, or one for each of its active
    registry rows that lacks a request type.
    """
    joined = skew_join(
        features, get_active_processes(registry, scope), [*scope, "process_id"]
    )
    return (
        joined.filter("untyped_rows IS DISTINCT FROM 0")
        .withColumn(
            "finding_no", F.expr("explode(sequence(1, coalesce(untyped_rows, 1)))")
        )
        .withColumn(
            "cause",
            F.expr("if(untyped_rows IS NULL, 'no_active_row', 'no_request_type')"),
        )
        .select(*scope, *FEATURE_KEY, "process_id", "cause")
    )


def find_duplicate_groups(features: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per group of duplicate features. Shapes must be canonical.

    Unlike in cleaning, nulls compare equal. ``n`` counts the members with a process ID, so it is 0
    for a group whose process ID is null.
    """
    groups = cleaning.group_duplicates(
        features, [*scope, *cleaning.DEDUP_COLUMNS]
    ).filter("copies > 1")
    return groups.selectExpr(
        *scope,
        "layer_no AS first_layer_no",
        "fid AS first_fid",
        *cleaning.DEDUP_COLUMNS,
        "copies AS group_size",
        "if(process_id IS NULL, 0, copies) AS n",
    )


def find_invalid_features(features: DataFrame) -> DataFrame:
    """Return features with an invalid shape, adding a ``reason`` column."""
    return features.withColumn("reason", shapes.invalid_reason("shape")).filter(
        "reason IS NOT NULL"
    )


def find_non_2d_features(features: DataFrame) -> DataFrame:
    """Return features whose canonical shape has Z or M coordinates, adding an ``ndims`` column."""
    return features.withColumn("ndims", shapes.ndims("shape")).filter("ndims != 2")


def audit_report(
    features: DataFrame, registry: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Run all five checks on uncleaned features from ``parse_shapes`` and union the findings."""
    checks = {
        "inactive": find_inactive_features(features, registry, scope),
        "duplicate": find_duplicate_groups(features, scope),
        "invalid_geometry": find_invalid_features(features),
        "non_2d": find_non_2d_features(features),
        "unreadable": cleaning.get_unreadable_features(features),
    }
    findings = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (df.withColumn("check_name", F.lit(name)) for name, df in checks.items()),
    )
    return findings.select(*scope, "check_name", "process_id", "n", "reason")


def find_residual_duplicates(retained_features: DataFrame) -> DataFrame:
    """Find retained, unrepaired features with the same edges as an earlier one in their process."""
    edges = F.expr("""flatten(transform(rings, ring -> zip_with(
            slice(ring, 1, size(ring) - 1),
            slice(ring, 2, size(ring) - 1),
            (a, b) -> if(a = b, NULL, string(array(least(a, b), greatest(a, b)))))))""")
    outline_hashes = checkpoint(
        retained_features.filter("process_id IS NOT NULL")
        .withColumn("rings", shapes.rings("shape"))
        .filter(F.forall(F.flatten("rings"), lambda p: is_finite(p.x) & is_finite(p.y)))
        .filter("exists(rings, ring -> array_min(ring) != array_max(ring))")
        .withColumn(
            "outline", digest(F.array_join(F.sort_array(F.array_distinct(edges)), ""))
        )
        .select(*FEATURE_KEY, "process_id", "area_ha", "outline")
    )
    duplicate_groups = (
        outline_hashes.groupBy("process_id", "outline")
        .agg(
            F.min(F.struct(*FEATURE_KEY, "area_ha")).alias("first"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        skew_join(outline_hashes, duplicate_groups, ["process_id", "outline"], "inner")
        .filter("layer_no != first.layer_no OR fid != first.fid")
        .selectExpr(
            *FEATURE_KEY,
            "process_id",
            "first.layer_no AS first_layer_no",
            "first.fid AS first_fid",
            "area_ha <=> first.area_ha AS same_area",
        )
    )


def find_area_discrepancies(
    cleaned_features: DataFrame, tolerance_pct: float
) -> DataFrame:
    """Find features whose declared area is over ``tolerance_pct`` percent off the measured area."""
    declared = F.col("area_ha")
    measured = F.col("surface_ha")
    return cleaned_features.filter(
        is_finite(declared)
        & (F.abs(declared - measured) > tolerance_pct / 100 * measured)
    ).selectExpr(
        *FEATURE_KEY,
        "process_id",
        "area_ha",
        "surface_ha",
        "repaired",
        "if(area_ha > surface_ha, 'overstated', 'understated') AS direction",
    )


def misspelled_process_ids(features: DataFrame, registry: DataFrame) -> DataFrame:
    """Return features whose process ID matches the registry only after normalization."""
    normalized_id = normalize_process_id("process_id").alias("plain_id")
    registered = get_process_records(registry).select(
        "process_id", "is_live", normalized_id
    )
    id_lookup = (
        registered.filter("plain_id != ''")
        .groupBy("plain_id")
        .agg(
            F.min("process_id").alias("registry_process_id"),
            F.min_by("is_live", "process_id").alias("is_live"),
        )
    )
    candidates = features.filter("process_id IS NOT NULL").select(
        *FEATURE_KEY, "process_id", normalized_id
    )
    unmatched = skew_join(
        candidates, registered.select("process_id"), ["process_id"], "anti"
    )
    return skew_join(unmatched, id_lookup, ["plain_id"], "inner").select(
        *FEATURE_KEY, "process_id", "registry_process_id", "is_live"
    )


def find_unmapped_processes(features: DataFrame, registry: DataFrame) -> DataFrame:
    """Return live processes that have no feature with a surface, along with the cause."""
    live_ids = live_processes(registry)
    live_features = skew_join(features, live_ids, ["process_id"], "semi")
    coverage = (
        cleaning.repair_shapes(cleaning.parse_shapes(live_features))
        .groupBy("process_id")
        .agg(
            F.count("*").alias("features"),
            F.count("shape").alias("shapes"),
            F.bool_or(cleaning.has_surface()).alias("mapped"),
        )
    )
    return (
        live_ids.join(coverage, "process_id", "left")
        .filter("mapped IS NOT TRUE")
        .selectExpr(
            "process_id",
            "zeroifnull(features) AS feature_count",
            "CASE WHEN features IS NULL THEN 'no_feature' WHEN shapes = 0 THEN 'no_shape'"
            " ELSE 'no_surface' END AS cause",
        )
    )


def count_dangling_references(tables: Tables) -> DataFrame:
    """Count the null and orphaned values of each column in ``FOREIGN_KEYS``."""
    targets = [
        tables[name].selectExpr(f"'{name}' AS target", f"string({key}) AS value")
        for name, key in REFERENCED_KEYS.items()
    ]
    targets.append(
        tables["code_lists"].selectExpr("'code_lists.' || list_name", "string(code_id)")
    )
    valid_keys = (
        reduce(DataFrame.union, targets).distinct().withColumn("found", F.lit(True))
    )

    # A zero-weight placeholder row per column keeps the columns of empty tables in the report.
    aliases = "table_name, column_name, target, value, weight"
    references = []
    for table, columns in FOREIGN_KEYS.items():
        prefixes = {
            column: f"'{table}', '{column}', '{target}'"
            for column, target in columns.items()
        }
        values = ", ".join(
            f"{prefix}, string({column}), 1" for column, prefix in prefixes.items()
        )
        placeholders = ", ".join(f"({prefix}, NULL, 0)" for prefix in prefixes.values())
        references.append(
            tables[table].selectExpr(f"stack({len(prefixes)}, {values}) AS ({aliases})")
        )
        references.append(valid_keys.sparkSession.sql(f"VALUES {placeholders}"))
    value_counts = (
        reduce(DataFrame.union, references)
        .groupBy("table_name", "column_name", "target", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    weight = F.col("weight")
    is_orphan = F.expr("value IS NOT NULL AND found IS NULL")
    return (
        value_counts.join(valid_keys, ["target", "value"], "left")
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(weight).alias("row_count"),
            total(F.when(F.isnull("value"), weight)).alias("null_rows"),
            total(F.when(is_orphan, weight)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )
