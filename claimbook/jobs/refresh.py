"""Incremental refresh: load, audit, clean and publish each source's snapshot only if it changed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.functions.scalars import total
from claimbook.jobs import ledger
from claimbook.jobs.rebuild import build_cleaning_tables, build_mart_tables
from claimbook.operators import audits
from claimbook.operators.cards import build_source_cards
from claimbook.operators.loads import (
    LOAD_SCOPE,
    VALID_OUTCOMES,
    Loads,
    get_source_states,
)
from claimbook.operators.runs import RUN_ORDER
from claimbook.schemas import LAYERS
from claimbook.session import run_concurrently
from claimbook.sources.archives import VALID_VERDICT
from claimbook.sources.tables import Tables
from claimbook.storage.backups import file_payloads
from claimbook.storage.folders import Scratch
from claimbook.storage.store import Draft, Release, Store

# Tables with rows for every load. Use ``ledger.published`` to read each source's latest load.
LOAD_TABLES = (*ledger.LOAD_SORT_KEYS, "audit_report", "unreadable_shapes")

_ARCHIVE_COLUMNS = ("source_id", *RUN_ORDER, "sha256")
_COUNT_COLUMNS = ("features_in", "features_kept")


def refresh(runs: DataFrame, store: Store, shared: Tables | None = None) -> Release:
    """Process runs not yet recorded in the store and publish the result as a single release.

    ``shared`` provides ``code_lists`` and ``municipalities``; if omitted, marts and cards are skipped.
    If no run has new content, only ``manifest``, ``sources`` and ``cards`` are written.
    """
    return prepare_refresh(runs, store, shared).publish()


def prepare_refresh(
    runs: DataFrame, store: Store, shared: Tables | None = None
) -> Draft:
    """Stage a ``refresh`` and return the unpublished draft, e.g. for a dry run."""
    draft = store.draft("refresh")
    with Scratch(store.spark, "refresh") as scratch:
        classified = ledger.classify_new_runs(runs, draft.base, LAYERS, scratch)
        if classified is None:
            return draft
        states, steps = get_source_states(
            classified.runs
        ), _backup_and_quarantine_steps(draft, runs, classified)
        outcomes = classified.runs.withColumns(
            dict.fromkeys(_COUNT_COLUMNS, F.lit(None).cast("bigint"))
        )
        if ledger.should_run_step(draft, classified, "loaded"):
            loaded = classified.loaded()
            stored, states, *_ = run_concurrently(
                store.spark,
                partial(load, draft, loaded),
                partial(scratch.table, states),
                *steps,
            )
            outcomes = _with_feature_counts(
                classified.runs, loaded.features(), stored["clean_features"]
            )
            steps = (
                []
                if shared is None
                else [partial(build_marts, draft, stored, states, shared)]
            )
        if shared is not None and ledger.should_run_step(
            draft, classified, "loaded", "unchanged"
        ):
            steps.append(partial(stamp_sources, draft, states, shared))
        steps.append(partial(ledger.record, draft, classified._replace(runs=outcomes)))
        run_concurrently(store.spark, *steps)
    return draft


def archive_runs(runs: DataFrame, store: Store) -> Release:
    """Write the manifest and archives needed for a restore, without loading the data."""
    draft = store.draft("archive")
    with Scratch(store.spark, "archive") as scratch:
        if classified := ledger.classify_new_runs(runs, draft.base, (), scratch):
            steps = _backup_and_quarantine_steps(draft, runs, classified)
            run_concurrently(
                store.spark, partial(ledger.record, draft, classified), *steps
            )
    return draft.publish()


def load(draft: Draft, loaded: Loads) -> dict[str, DataFrame]:
    """Append the loads' layers, audit findings and cleaned features, and return the stored rows."""
    layers, derived_tables = run_concurrently(
        draft.store.spark,
        partial(ledger.append_layers, draft, loaded),
        partial(_audit_and_clean, draft, loaded),
    )
    return layers | derived_tables


def _audit_and_clean(draft: Draft, loaded: Loads) -> dict[str, DataFrame]:
    """Append the audit and cleaning tables. Features are materialized once, as seven steps read them."""
    with Scratch(draft.store.spark, "refresh-features") as scratch:
        features = scratch.table(loaded.features())
        registry = loaded.layer("process_registry")
        derived_tables = build_cleaning_tables(features, registry, LOAD_SCOPE)
        derived_tables["audit_report"] = audits.audit_report(
            features, registry, LOAD_SCOPE
        )
        return draft.append_all(derived_tables, ledger.LOAD_SORT_KEYS)


def build_marts(
    draft: Draft, stored: Tables, states: DataFrame, shared: Tables
) -> None:
    """Build and append the marts for each source's current load in ``stored``."""
    current_tables = {
        name: ledger.filter_current_loads(table, states)
        for name, table in stored.items()
    }
    tables = current_tables | {
        name: shared[name] for name in ("code_lists", "municipalities")
    }
    draft.append_all(
        build_mart_tables(tables, tables["clean_features"], LOAD_SCOPE),
        ledger.LOAD_SORT_KEYS,
    )


def stamp_sources(draft: Draft, states: DataFrame, shared: Tables) -> None:
    """Upsert each source's cards with its reference date."""
    draft.upsert(
        "cards",
        build_source_cards(shared["code_lists"], states),
        ["source_id", "code_id"],
    )


def _backup_and_quarantine_steps(
    draft: Draft, runs: DataFrame, classified: Loads
) -> list[Callable]:
    """Return steps that back up new valid payloads, including late ones, and quarantine invalid ones."""
    targets = {
        "archives": (("loaded", "superseded"), _ARCHIVE_COLUMNS),
        "quarantine": (("rejected",), (*_ARCHIVE_COLUMNS, "verdict")),
    }
    opened_runs = classified.runs.filter("archive_id IS NOT NULL")
    steps = []
    for table, (outcomes, columns) in targets.items():
        if ledger.should_run_step(draft, classified, *outcomes):
            matching_runs = opened_runs.filter(F.col("outcome").isin(*outcomes)).select(
                *columns
            )
            steps.append(partial(file_payloads, draft, table, runs, matching_runs))
    return steps


def _with_feature_counts(outcomes: DataFrame, *tables: DataFrame) -> DataFrame:
    """Add each loaded run's feature counts before and after cleaning."""
    for column, features in zip(_COUNT_COLUMNS, tables):
        outcomes = outcomes.join(
            features.groupBy("run_id").count(), "run_id", "left"
        ).selectExpr(
            *outcomes.columns,
            f"if(outcome = 'loaded', zeroifnull(count), NULL) AS {column}",
        )
    return outcomes


def summarize_sources(release: Release) -> DataFrame:
    """Return run counts and published state per source; the state is null if no run was valid."""
    runs = (
        release["manifest"]
        .groupBy("source_id")
        .agg(
            F.count("*").alias("runs_seen"),
            F.count_if(F.col("verdict") == VALID_VERDICT).alias("good_runs"),
        )
    )
    published_totals = (
        ledger.published(release, "clean_features")
        .groupBy("source_id")
        .agg(F.count("*").alias("features"), total("area_ha").alias("area"))
    )
    return (
        runs.join(release["sources"], "source_id", "left")
        .join(published_totals, "source_id", "left")
        .selectExpr(
            *runs.columns,
            "run_id AS latest_run_id",
            "published_run_id",
            "reference_date",
            "sha256",
            "nvl2(run_id, zeroifnull(features), NULL) AS features_kept",
            "nvl2(run_id, zeroifnull(area), NULL) AS area_ha",
        )
    )


def summarize_release_changes(before: Release, after: Release) -> DataFrame:
    """Return each source's reference date in both releases and counts of new unchanged and failed runs."""
    is_new = F.isnull("was_known")
    outcome = F.col("outcome")
    new_run_counts = (
        after["manifest"]
        .join(
            before["manifest"].selectExpr("run_id", "true AS was_known"),
            "run_id",
            "left",
        )
        .groupBy("source_id")
        .agg(
            F.count_if(is_new & (outcome == "unchanged")).alias("pointers_added"),
            F.count_if(is_new & ~outcome.isin(*VALID_OUTCOMES)).alias("failures_added"),
        )
    )
    previous_dates = before["sources"].selectExpr(
        "source_id", "reference_date AS date_before"
    )
    return (
        new_run_counts.join(previous_dates, "source_id", "left")
        .join(after["sources"], "source_id", "left")
        .selectExpr(
            "source_id",
            "published_run_id",
            "date_before",
            "reference_date AS date_after",
            "pointers_added",
            "failures_added",
        )
    )
