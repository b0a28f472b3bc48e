"""Point-in-time restore of the published cadastre, using only the backups."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.functions.scalars import digest
from claimbook.jobs import refresh
from claimbook.operators import loads
from claimbook.operators.runs import fetch_by_run_id
from claimbook.operators.skew import skew_join
from claimbook.session import run_concurrently, map_concurrently
from claimbook.sources.tables import Tables
from claimbook.storage.folders import Scratch
from claimbook.storage.store import Release, Store
from claimbook.storage.upkeep import delete_rows


def restore_as_of(
    backup: Release, store: Store, shared: Tables, as_of: date | None = None
) -> Release:
    """Publish each source's state at the end of ``as_of`` (default today), even if newer data exists.

    ``backup`` is a release from ``refresh`` or ``archive_runs``; its ``manifest`` and ``archives``
    are read but not modified. A source whose archive is missing or fails checksum verification is
    left unchanged and listed in ``restore_failures``. The restore is idempotent.
    """
    draft = store.draft()
    cutoff_date = F.lit(as_of) if as_of else F.current_date()
    archives = backup.store.read_entry(
        "archives", backup.entries["archives"], salvage=True
    )
    with Scratch(store.spark, "restore") as scratch:
        manifest_as_of = backup["manifest"].filter(
            F.col("started_at").cast("date") <= cutoff_date
        )
        target_states = scratch.table(
            loads.get_source_states(loads.replay_manifest(manifest_as_of))
        )
        checked_states = scratch.table(_with_intact_copies(target_states, archives))
        failures = checked_states.filter("problem IS NOT NULL")
        draft.replace(
            "restore_failures", failures.select(*target_states.columns, "problem")
        )

        restorable = checked_states.filter("problem IS NULL")
        copies = restorable.selectExpr(
            "source_id", "copy_id AS run_id", "sha256", "published_run_id"
        )
        backup_loads = loads.open_archives(archives, copies, scratch=scratch)
        restored_runs = scratch.table(
            backup_loads.runs.withColumn("run_id", F.col("published_run_id"))
        )
        existing_tables = [name for name in refresh.LOAD_TABLES if name in draft.base]
        map_concurrently(
            store.spark,
            existing_tables,
            partial(delete_rows, draft, stale=restored_runs.select("run_id")),
        )

        stored = refresh.load(draft, backup_loads._replace(runs=restored_runs))
        states = restorable.select(*target_states.columns)
        run_concurrently(
            store.spark,
            partial(refresh.build_marts, draft, stored, states, shared),
            partial(refresh.stamp_sources, draft, states, shared),
            partial(draft.upsert, "sources", states, ["source_id"]),
        )
    return draft.publish()


def _with_intact_copies(target_states: DataFrame, archives: DataFrame) -> DataFrame:
    """Add each source's ``copy_id`` (an archived run with a verified checksum), or a ``problem``."""
    join_keys = ["source_id", "sha256"]
    candidates = skew_join(
        archives.select(*join_keys, "run_id"), target_states, join_keys, "semi"
    )
    verified_run_id = F.when(digest("payload") == F.col("sha256"), F.col("run_id"))
    copies = (
        fetch_by_run_id(archives.select("run_id", "payload"), candidates)
        .groupBy("source_id")
        .agg(F.min(verified_run_id).alias("copy_id"), F.count("*").alias("copies"))
    )
    problem_expr = "CASE WHEN copies IS NULL THEN 'missing' WHEN copy_id IS NULL THEN 'damaged' END"
    return target_states.join(copies, "source_id", "left").withColumn(
        "problem", F.expr(problem_expr)
    )
