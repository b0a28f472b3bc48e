"""Spatial queries relating the cleaned claims to municipalities, lessors and one another."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.functions.shapes import BATCH_SETTINGS
from claimbook.operators import cleaning, footprints, neighbours, overlay
from claimbook.session import run_concurrently, default_settings
from claimbook.sources.tables import TableFolder
from claimbook.storage.folders import checkpoint_as_parquet
from claimbook.storage.store import Store


def _load_features_and_municipalities(tables: TableFolder) -> list[DataFrame]:
    # Apply the settings around both loads, or the first to finish would reset them for the other.
    with default_settings(tables.spark, BATCH_SETTINGS):
        return run_concurrently(
            tables.spark,
            lambda: overlay.surfaces(cleaning.clean(tables)),
            lambda: overlay.parse_raw_surfaces(tables["municipalities"]),
        )


def municipality_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Split each cleaned feature by the municipalities it intersects."""
    return overlay.split_by_municipality(
        *_load_features_and_municipalities(TableFolder(spark, folder))
    )


def municipality_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each process's declared municipalities with those its features intersect."""
    tables = TableFolder(spark, folder)
    features, municipalities = _load_features_and_municipalities(tables)
    return overlay.compare_municipality_links(
        features, municipalities, tables["process_municipalities"]
    )


def municipality_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute claim coverage per municipality; coverage is null for those with no surface area."""
    tables = TableFolder(spark, folder)
    coverage = overlay.municipality_coverage(*_load_features_and_municipalities(tables))
    municipality_ids = tables["municipalities"].select("municipality_id")
    return municipality_ids.join(coverage, "municipality_id", "left").fillna(
        {"feature_count": 0}
    )


def claim_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find areas where the claims of two different processes overlap."""
    return overlay.find_claim_overlaps(
        overlay.surfaces(cleaning.clean(TableFolder(spark, folder)))
    )


def lease_containment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each leased area is contained in the claim it is leased from."""
    tables = TableFolder(spark, folder)
    return overlay.check_lease_containment(
        tables["leased_areas"], tables["active_areas"]
    )


def process_footprints(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one dissolved geometry per process, and return its area, extent and centre."""
    cleaned = checkpoint_as_parquet(cleaning.clean(TableFolder(spark, folder)), "clean")
    dissolved = footprints.dissolve_by_process(cleaned)
    Store.at(spark, output, "footprints").replace(
        "footprints", footprints.build_footprint_shapes(dissolved)
    )
    return footprints.measure_footprints(cleaned, dissolved)


def nearest_active_claims(
    spark: SparkSession, folder: str, radius_m: float = 5_000.0, k: int = 3
) -> DataFrame:
    """Find the ``k`` nearest active claims for each area open for application."""
    features = overlay.surfaces(cleaning.clean(TableFolder(spark, folder)))
    return neighbours.find_nearest_active_claims(features, radius_m, k)


def contiguous_claim_blocks(
    spark: SparkSession, folder: str, gap_m: float = 0.005
) -> DataFrame:
    """Group cleaned features that touch or overlap into contiguous blocks."""
    return neighbours.find_contiguous_blocks(
        cleaning.clean(TableFolder(spark, folder)), gap_m
    )
