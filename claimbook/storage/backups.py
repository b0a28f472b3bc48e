"""Snapshot backups: changed payloads by date, pointers for unchanged runs, and daily copies.

Payloads are stored as Parquet rows, partitioned by year, month and day and sorted by source. A
folder or file per source and day would create more entries than the file system could list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.functions.scalars import date_partition_columns
from claimbook.operators.graphs import resolve_chains
from claimbook.operators.runs import (
    RUN_ORDER,
    detect_changes,
    fetch_by_run_id,
    is_downloaded,
    get_latest_runs,
)
from claimbook.operators.skew import skew_join
from claimbook.storage.folders import checkpoint, checkpoint_with_metrics
from claimbook.storage.store import Draft, Release, Store
from claimbook.storage.upkeep import delete_rows

DATE_PARTITION_COLUMNS = ("year", "month", "day")


def find_unrecorded_runs(runs: DataFrame, release: Release) -> DataFrame | None:
    """Return runs whose ``run_id`` is not in the release's manifest, or None if there are none."""
    if "manifest" not in release:
        return runs
    new_run_ids = runs.select("run_id").join(release["manifest"], "run_id", "anti")
    new_run_ids, metrics = checkpoint_with_metrics(new_run_ids, runs=F.count("*"))
    return fetch_by_run_id(runs, new_run_ids) if metrics["runs"] else None


def file_payloads(
    draft: Draft, table: str, runs: DataFrame, chosen: DataFrame
) -> DataFrame:
    """Append the ``chosen`` runs and their payloads to ``table``, partitioned by date."""
    return draft.append(table, _partition_by_day(runs, chosen), DATE_PARTITION_COLUMNS)


def _partition_by_day(runs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Fetch payloads and rebalance them into a few large files per day, sorted by source."""
    payloads = fetch_by_run_id(runs.select("run_id", "payload"), chosen).withColumns(
        date_partition_columns("started_at")
    )
    return payloads.hint("rebalance", *DATE_PARTITION_COLUMNS).sortWithinPartitions(
        *DATE_PARTITION_COLUMNS, "source_id"
    )


def back_up(runs: DataFrame, store: Store) -> Release:
    """Record every new run in ``manifest`` and store the changed ones in ``payloads``.

    An unchanged run only stores a pointer to its source's previous successful run. Payloads are
    keyed by run, so a second run on the same day can't overwrite a referenced payload.
    """
    draft = store.draft("backup")
    new_runs = find_unrecorded_runs(runs, draft.base)
    if new_runs is None:
        return draft.base
    flagged_runs = detect_changes(new_runs, draft.base.get("manifest"))
    pointer = F.when(~F.col("changed"), F.col("previous_run_id"))
    manifest_rows = draft.append(
        "manifest", flagged_runs.withColumn("points_to_run_id", pointer)
    )
    changed_runs = manifest_rows.filter("changed").select(
        "source_id", *RUN_ORDER, "sha256"
    )
    file_payloads(draft, "payloads", runs, changed_runs)
    return draft.publish()


def resolve_pointers(backups: Release) -> DataFrame:
    """Resolve each successful run's pointer chain and flag whether its payload is stored."""
    successful_runs = backups["manifest"].filter("succeeded")
    chains = resolve_chains(
        successful_runs.selectExpr("run_id AS node", "points_to_run_id AS target")
    )
    resolved_runs = successful_runs.select(
        "run_id", "source_id", "points_to_run_id"
    ).join(
        chains.selectExpr(
            "node AS run_id", "last_node AS payload_run_id", "steps AS hops"
        ),
        "run_id",
    )
    stored_runs = backups["payloads"].selectExpr(
        "run_id AS payload_run_id", "true AS restorable"
    )
    return skew_join(resolved_runs, stored_runs, ["payload_run_id"]).fillna(
        {"restorable": False}
    )


def restore(resolved_runs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join resolved runs to their stored ``payloads`` rows on ``payload_run_id``."""
    return skew_join(
        resolved_runs,
        payloads.withColumnRenamed("run_id", "payload_run_id"),
        ["payload_run_id"],
    )


def upsert_daily_copies(runs: DataFrame, store: Store) -> DataFrame:
    """Upsert the latest download per source and day into ``daily_copies`` and return the table.

    Uses copy-on-write: only files containing a replaced row are rewritten, and reads need no merge.
    """
    draft = store.draft()
    table = "daily_copies"
    key = ["source_id", *DATE_PARTITION_COLUMNS]
    downloads = runs.filter(is_downloaded()).withColumns(
        date_partition_columns("started_at")
    )
    latest_runs = get_latest_runs(downloads.select(*key, *RUN_ORDER), key)
    if table not in draft.base:
        file_payloads(draft, table, runs, checkpoint(latest_runs))
        return draft.publish()[table]
    sort_key = F.struct(*RUN_ORDER)
    candidates = latest_runs.join(
        draft.base[table].select(*key, sort_key.alias("held")), key, "left"
    )
    upserts = candidates.filter(F.isnull("held") | (sort_key > F.col("held")))
    upserts, metrics = checkpoint_with_metrics(upserts, copies=F.count("*"))
    if metrics["copies"]:
        delete_rows(draft, table, upserts.select("held.run_id"))
        draft.swap(
            table, (), _partition_by_day(runs, upserts.select(*latest_runs.columns))
        )
    return draft.publish()[table]
