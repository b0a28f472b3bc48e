"""Queries for the individual cleaning steps and the full cleaning pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.functions.scalars import digest
from claimbook.jobs.rebuild import rebuild_clean_features
from claimbook.operators import cleaning, registry
from claimbook.schemas import FEATURE_KEY
from claimbook.sources.tables import TableFolder
from claimbook.storage.store import Store

FEATURE_COLUMNS = (*FEATURE_KEY, "process_id", "area_ha")


def feature_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project each feature to the fields used in cleaning: process, declared area and geometry."""
    features = cleaning.union_area_layers(TableFolder(spark, folder))
    return features.select(*FEATURE_COLUMNS, digest("shape").alias("shape_sha256"))


def surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the surrogate key assigned to each feature in the merged table."""
    return cleaning.assign_object_ids(
        cleaning.union_area_layers(TableFolder(spark, folder)).select(*FEATURE_KEY)
    )


def union_layers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the unfiltered union of the three area layers, with IDs assigned in layer order."""
    merged = cleaning.assign_object_ids(
        cleaning.union_area_layers(TableFolder(spark, folder))
    )
    stored = Store.at(spark, output, "merged").replace("merged_features", merged)
    return stored.select(
        *FEATURE_KEY,
        "object_id",
        "process_id",
        "area_ha",
        digest("shape").alias("shape_sha256"),
    )


def active_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registry rows flagged as active."""
    active_rows = registry.filter_active_rows(
        TableFolder(spark, folder)["process_registry"]
    )
    return active_rows.select("fid", "process_id", "request_type_id")


def purge_inactive(spark: SparkSession, folder: str) -> DataFrame:
    """Return features that belong to an active process or have no process ID."""
    tables = TableFolder(spark, folder)
    return cleaning.purge_inactive(
        cleaning.union_area_layers(tables), tables["process_registry"]
    ).select(*FEATURE_COLUMNS)


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate all features, active or not, keeping the first occurrence."""
    features = cleaning.load_features(TableFolder(spark, folder))
    return cleaning.deduplicate_features(features).select(*FEATURE_COLUMNS)


def clean_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the clean table. Repaired geometries get no digest, as their bytes are not stable."""
    release = rebuild_clean_features(
        TableFolder(spark, folder), Store.at(spark, output, "clean")
    )
    return release["clean_features"].select(
        *FEATURE_COLUMNS,
        "repaired",
        "flattened",
        "surface_ha",
        F.when(~F.col("repaired"), digest("shape")).alias("shape_sha256"),
    )


def cleaning_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile input feature counts and hectares with the cleaning outcomes, per layer."""
    return cleaning.reconcile(TableFolder(spark, folder))
