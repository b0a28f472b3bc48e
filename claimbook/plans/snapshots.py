"""Queries on snapshot runs of the regional registries: backups, archives, loads and changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimbook.functions.scalars import digest
from claimbook.jobs import ingest, ledger, refresh, restore, tracking
from claimbook.operators import changes, loads, runs
from claimbook.operators.skew import skew_join
from claimbook.schemas import FEATURE_KEY
from claimbook.sources.tables import TableFolder
from claimbook.storage import backups
from claimbook.storage.folders import checkpoint
from claimbook.storage.store import Store


def _load_runs(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder)["snapshot_runs"]


def previous_success(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run with the ID and digest of its source's previous successful run."""
    run_changes = runs.detect_changes(_load_runs(spark, folder))
    return run_changes.select(
        "run_id", "source_id", "succeeded", "previous_run_id", "previous_sha256"
    )


def change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Flag downloads whose payload changed since the last successful run. Nothing is written."""
    run_changes = runs.detect_changes(_load_runs(spark, folder)).filter(
        "sha256 IS NOT NULL"
    )
    return run_changes.select("run_id", "source_id", "sha256", "changed")


def snapshot_intake(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Back up the changed snapshots, and map each run to the run that stores its payload."""
    backup = backups.back_up(
        _load_runs(spark, folder), Store.at(spark, output, "backups")
    )
    return backup["manifest"].select(
        "run_id", "source_id", "sha256", "previous_run_id", "changed", "payload_run_id"
    )


def snapshot_lineage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Back up the snapshots, then restore every successful run by resolving the stored pointers.

    Pointers that don't resolve to a payload are written to ``dangling_pointers``.
    """
    store = Store.at(spark, output, "backups")
    backup = backups.back_up(_load_runs(spark, folder), store)
    lineage = checkpoint(backups.resolve_pointers(backup))
    store.replace("dangling_pointers", lineage.filter("NOT restorable"))
    digests = backup["payloads"].select(
        "run_id", digest("payload").alias("restored_sha256")
    )
    return backups.restore(lineage, digests).select(
        "run_id",
        "source_id",
        "points_to_run_id",
        "payload_run_id",
        "hops",
        "restored_sha256",
    )


def snapshot_retention(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: date = date(2024, 1, 27),
) -> DataFrame:
    """Determine which backups to retain; the rest are listed in ``expirable`` but not deleted."""
    decisions = checkpoint(
        runs.retention(
            checkpoint(runs.detect_changes(_load_runs(spark, folder))), cutoff
        )
    )
    Store.at(spark, output, "retention").replace(
        "expirable", decisions.filter("can_expire")
    )
    return decisions


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each source's polling reliability, last change and storage saved by pointers."""
    return runs.summarize_freshness(
        checkpoint(runs.detect_changes(_load_runs(spark, folder)))
    )


def archive_expand(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Extract every downloaded archive to the store; list its members with sizes and digests."""
    release = ingest.expand_archives(
        _load_runs(spark, folder), Store.at(spark, output, "members")
    )
    return release["members"]


def archive_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate each downloaded archive, and quarantine those that can't be loaded."""
    return ingest.validate_archives(
        _load_runs(spark, folder), Store.at(spark, output, "verdicts")
    )["verdicts"]


def layer_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the nine layers of each source's latest valid archive, and summarize the result."""
    return ingest.summarize_layers(
        ingest.ingest_layers(
            _load_runs(spark, folder), Store.at(spark, output, "layers")
        )
    )


def gated_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the refresh pipeline; return each run's outcome and input and retained feature counts."""
    tables = TableFolder(spark, folder)
    release = refresh.refresh(
        tables["snapshot_runs"], Store.at(spark, output, "gated"), tables
    )
    return release["manifest"].select(
        "run_id",
        "source_id",
        "outcome",
        "published_run_id",
        "reference_date",
        "features_in",
        "features_kept",
    )


def snapshot_layer_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Count added, removed and unchanged records per load and layer."""
    runs_df = _load_runs(spark, folder)
    return changes.diff_layers(
        loads.evaluate_runs(runs_df, runs.build_run_log(runs_df)).loaded()
    )


def map_change_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the processes that each load added, removed or modified on the map."""
    return tracking.update_change_feed(
        _load_runs(spark, folder), Store.at(spark, output, "feed")
    )["feed"]


def defect_tracking(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each load's findings, and track every defect from first detection to resolution."""
    store = Store.at(spark, output, "defects")
    return tracking.update_defects(_load_runs(spark, folder), store)["defects"]


def point_in_time_restore(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Back up the runs, then restore the cadastre as of a date using only that backup.

    Returns the restored features.
    """
    tables = TableFolder(spark, folder)
    backup = refresh.archive_runs(
        tables["snapshot_runs"], Store.at(spark, None, "archives")
    )
    release = restore.restore_as_of(
        backup, Store.at(spark, output, "restored"), tables, as_of
    )
    dates = release["sources"].select("source_id", "reference_date")
    return skew_join(
        ledger.published(release, "clean_features"), dates, ["source_id"]
    ).selectExpr(
        "source_id",
        *FEATURE_KEY,
        "run_id AS restored_run_id",
        "reference_date",
        "process_id",
        "area_ha",
        "surface_ha",
    )
