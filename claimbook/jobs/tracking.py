"""Change tracking across full reloads for the registry, its history, map changes and defects.

Each job has its own store and only opens runs it has not yet processed. The data it extracts from
an archive is stored in ``contents``, once per source version in ``versions``. New loads are diffed
against that data, and sources with late-arriving runs are replayed from it, so the result does not
depend on arrival order.
"""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.jobs import ledger
from claimbook.operators import changes, cleaning, defects, loads
from claimbook.operators.loads import LOAD_SCOPE, Loads
from claimbook.operators.runs import fetch_by_run_id
from claimbook.operators.skew import skew_join
from claimbook.schemas import AREA_LAYERS
from claimbook.storage.folders import Scratch, checkpoint
from claimbook.storage.store import Draft, Release, Store
from claimbook.storage.upkeep import delete_rows

REGISTRY_LAYERS = ("process_registry",)
MAP_LAYERS = (*REGISTRY_LAYERS, *AREA_LAYERS)

_VERSION_KEY = ["source_id", "sha256"]


class TrackingStep(NamedTuple):
    """The ``loaded`` runs to apply, with the ``contents`` of each load and its predecessor.

    ``replayed`` lists the sources, if any, whose full load history is being reprocessed.
    """

    draft: Draft
    loaded: DataFrame
    contents: DataFrame
    replayed: DataFrame | None

    def stored(self, name: str) -> DataFrame | None:
        """Return a table's existing rows, excluding replayed sources, or None if it doesn't exist."""
        table = self.draft.base.get(name)
        if table is None or self.replayed is None:
            return table
        return skew_join(table, self.replayed, ["source_id"], "anti")

    def upsert(self, name: str, df: DataFrame, key_columns: list[str]) -> None:
        """Upsert rows by key and delete all other rows of replayed sources."""
        stale_keys = None
        if self.replayed is not None:
            df = checkpoint(df)
            existing = skew_join(
                self.draft.base[name], self.replayed, ["source_id"], "semi"
            )
            stale_keys = existing.select(*key_columns).subtract(df.select(*key_columns))
        self.draft.upsert(name, df, key_columns, stale_keys)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows after deleting the existing rows of replayed sources."""
        if self.replayed is not None:
            delete_rows(self.draft, name, self.replayed)
        self.draft.append(name, df)


def update_registry(runs: DataFrame, store: Store) -> Release:
    """Merge new loads into ``registry``: one row per process ever seen, with soft deletes."""

    def apply_changes(step: TrackingStep) -> None:
        registry_changes = changes.detect_registry_changes(step.contents, step.loaded)
        merged = changes.merge_changes(registry_changes, step.stored("registry"))
        step.upsert("registry", merged, changes.PROCESS_KEY)

    return _track(
        runs,
        store.draft("registry"),
        REGISTRY_LAYERS,
        changes.registry_states,
        apply_changes,
    )


def update_history(runs: DataFrame, store: Store) -> Release:
    """Update ``history`` (SCD Type 2): one row per process and range of loads with the same state."""

    def apply_changes(step: TrackingStep) -> None:
        registry_changes = changes.detect_registry_changes(step.contents, step.loaded)
        updates = changes.build_history_updates(
            registry_changes, step.stored("history")
        )
        step.upsert("history", updates, [*changes.PROCESS_KEY, "from_run_id"])

    return _track(
        runs,
        store.draft("history"),
        REGISTRY_LAYERS,
        changes.registry_states,
        apply_changes,
    )


def update_change_feed(runs: DataFrame, store: Store) -> Release:
    """Append to ``feed`` the processes that each new load adds, removes or modifies on the map."""

    def extract_contents(new_loads: Loads) -> DataFrame:
        registry = new_loads.layer("process_registry")
        return changes.get_map_content(
            cleaning.filter_and_deduplicate(new_loads.features(), registry, LOAD_SCOPE)
        )

    def apply_changes(step: TrackingStep) -> None:
        step.append("feed", changes.detect_map_changes(step.contents, step.loaded))

    return _track(
        runs, store.draft("feed"), MAP_LAYERS, extract_contents, apply_changes
    )


def update_defects(runs: DataFrame, store: Store) -> Release:
    """Append each load's audit ``findings`` and track how long they stay open in ``defects``."""

    def apply_changes(step: TrackingStep) -> None:
        loaded_contents = skew_join(
            step.contents, step.loaded.select("run_id"), ["run_id"], "semi"
        )
        step.append("findings", loaded_contents.filter("check_name IS NOT NULL"))
        updates = defects.track_defects(
            step.contents, step.loaded, step.stored("defects")
        )
        step.upsert("defects", updates, [*defects.DEFECT_KEY, "opened_run_id"])

    return _track(
        runs, store.draft("defects"), MAP_LAYERS, defects.audit_loads, apply_changes
    )


def _track(
    runs: DataFrame,
    draft: Draft,
    layers: Collection[str],
    extract_contents: Callable[[Loads], DataFrame],
    apply_changes: Callable[[TrackingStep], None],
) -> Release:
    with Scratch(draft.store.spark, "tracking") as scratch:
        classified = ledger.classify_new_runs(runs, draft.base, layers, scratch)
        if classified is None:
            return draft.base
        if ledger.should_run_step(draft, classified, "loaded", "superseded"):
            _store_new_versions(draft, classified, extract_contents)
            replayed = None
            if "superseded" in classified.outcomes:
                classified, replayed = _replay_late_sources(draft, classified, scratch)
            loaded = classified.loaded().runs
            apply_changes(
                TrackingStep(
                    draft,
                    loaded,
                    _get_current_and_previous_contents(draft, loaded),
                    replayed,
                )
            )
        ledger.record(draft, classified)
    return draft.publish()


def _store_new_versions(
    draft: Draft, classified: Loads, extract_contents: Callable[[Loads], DataFrame]
) -> None:
    """Store the contents of each valid archive that is new to its source, under its lowest run ID."""
    valid_runs = classified.runs.filter(
        "archive_id IS NOT NULL AND outcome != 'rejected'"
    )
    new_versions = valid_runs.groupBy(*_VERSION_KEY).agg(
        F.min("run_id").alias("run_id")
    )
    if "versions" in draft.base:
        new_versions = new_versions.join(draft.base["versions"], _VERSION_KEY, "anti")
    version_runs = valid_runs.join(
        draft.append("versions", new_versions), "run_id", "semi"
    )
    draft.append("contents", extract_contents(classified._replace(runs=version_runs)))


def _replay_late_sources(
    draft: Draft, classified: Loads, scratch: Scratch
) -> tuple[Loads, DataFrame]:
    """Delete sources with late-arriving runs from the manifest and reclassify all their runs."""
    late_sources = scratch.table(
        classified.where("outcome = 'superseded'").runs[["source_id"]].distinct()
    )
    all_runs = draft.base["manifest"].unionByName(classified.runs.drop("archive_id"))
    replayed_runs = loads.replay_manifest(
        skew_join(all_runs, late_sources, ["source_id"], "semi")
    )
    outcomes = scratch.table(
        replayed_runs.unionByName(
            skew_join(classified.runs, late_sources, ["source_id"], "anti")
        )
    )
    delete_rows(draft, "manifest", late_sources)
    return (
        Loads(outcomes, classified.records, classified.outcomes | {"loaded"}),
        late_sources,
    )


def _get_current_and_previous_contents(draft: Draft, loaded: DataFrame) -> DataFrame:
    """Return the stored contents of the loads and their predecessors, keyed by each load's ``run_id``."""
    required_loads = loaded.selectExpr(*_VERSION_KEY, "run_id AS load_id")
    if "sources" in draft.base:
        published_loads = draft.base["sources"].selectExpr(
            *_VERSION_KEY, "published_run_id AS load_id"
        )
        previous_loads = published_loads.join(
            loaded.selectExpr("previous_load_id AS load_id"), "load_id", "semi"
        )
        required_loads = required_loads.unionByName(previous_loads).distinct()
    run_mapping = skew_join(
        required_loads, draft.table("versions"), _VERSION_KEY, "inner"
    ).select("run_id", "load_id")
    contents = fetch_by_run_id(draft.table("contents"), checkpoint(run_mapping))
    return contents.withColumn("run_id", F.col("load_id")).drop("load_id")
