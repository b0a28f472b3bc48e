"""Data quality reports for an export."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.functions.scalars import digest
from claimbook.jobs import rebuild
from claimbook.operators import audits, cleaning, registry
from claimbook.schemas import FEATURE_KEY
from claimbook.sources.tables import TableFolder
from claimbook.storage.store import Store


def _load_features(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.load_features(TableFolder(spark, folder))


def audit_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a report of inactive, duplicate, invalid, non-2D and unparseable raw features."""
    tables = TableFolder(spark, folder)
    findings = audits.audit_report(
        rebuild.decode_features(tables), tables["process_registry"]
    )
    return Store.at(spark, output, "audit").replace("audit_report", findings)


def inactive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return features whose process fails the active-status check, with the cause."""
    tables = TableFolder(spark, folder)
    return audits.find_inactive_features(
        cleaning.union_area_layers(tables), tables["process_registry"]
    )


def duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each group of duplicate features, with its size and first member."""
    return audits.find_duplicate_groups(_load_features(spark, folder)).drop("shape")


def duplicate_survivors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature retained from each duplicate group and the number of copies removed."""
    survivors = cleaning.deduplicate_features(_load_features(spark, folder)).filter(
        "copies > 1"
    )
    return survivors.withColumn("shape_sha256", digest("shape")).selectExpr(
        *FEATURE_KEY,
        "process_id",
        "area_ha",
        "shape_sha256",
        "copies - 1 AS copies_removed"
    )


def invalid_geometry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return features with invalid geometry, with the reason."""
    invalid_features = audits.find_invalid_features(_load_features(spark, folder))
    return invalid_features.select(*FEATURE_KEY, "process_id", "reason")


def non_2d_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return features whose geometry has Z or M coordinates."""
    non_2d_features = audits.find_non_2d_features(_load_features(spark, folder))
    return non_2d_features.select(*FEATURE_KEY, "process_id", "ndims")


def residual_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate geometries that remain after exact deduplication."""
    return audits.find_residual_duplicates(
        cleaning.load_retained_features(TableFolder(spark, folder))
    )


def area_discrepancy_audit(
    spark: SparkSession, folder: str, percent: float = 5.0
) -> DataFrame:
    """Return cleaned features whose declared area differs from the area of their geometry."""
    return audits.find_area_discrepancies(
        cleaning.clean(TableFolder(spark, folder)), percent
    )


def referential_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and orphaned values in each foreign key column."""
    return audits.count_dangling_references(TableFolder(spark, folder))


def registry_conflict_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return processes with conflicting registry rows."""
    return registry.find_conflicts(TableFolder(spark, folder)["process_registry"])


def misspelled_process_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return features whose process ID matches the registry only after normalization."""
    tables = TableFolder(spark, folder)
    return audits.misspelled_process_ids(
        cleaning.union_area_layers(tables), tables["process_registry"]
    )


def unmapped_active_processes(spark: SparkSession, folder: str) -> DataFrame:
    """Return active processes that will be missing from the map, with the cause."""
    tables = TableFolder(spark, folder)
    return audits.find_unmapped_processes(
        cleaning.union_area_layers(tables), tables["process_registry"]
    )
