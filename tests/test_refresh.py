"""Tests for the gated refresh and change-tracking jobs, run in one batch and incrementally."""

from collections import Counter
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimbook.jobs import ledger, rebuild, refresh, tracking
from claimbook.operators import loads
from claimbook.operators import runs as polling
from claimbook.operators.changes import STATE_COLUMNS
from claimbook.plans import snapshots
from claimbook.schemas import LAYERS
from claimbook.sources.tables import TableFolder
from claimbook.storage import upkeep
from claimbook.storage.folders import Scratch
from claimbook.storage.store import Store
from tests.support import plain
from tests.support.archives import build_valid_archive, members, build_zip, run
from tests.support.tables import (
    assert_same_rows,
    create_dataframe,
    read_rows,
    collect_tuples,
    write_tables,
)
from tests.support.work import measured_work


def kept(load):
    return (
        plain.filter_kept_features(plain.archive_features(load["payload"]))
        if load
        else []
    )


def run_incrementally(job, spark, folder, root):
    """Run a job with increasing cutoff dates, then rerun it on all runs to check idempotency."""
    runs_df = TableFolder(spark, folder)["snapshot_runs"]
    for cutoff in ("2024-01-14", "2024-01-25", "2025-01-01"):
        release = job(runs_df.filter(F.col("started_at") < cutoff), Store(spark, root))
    assert job(runs_df, Store(spark, root)).number == release.number
    return release


def expected_outcomes(folder):
    rows = []
    for r in plain.replay_runs(read_rows(folder, "snapshot_runs")):
        published = r["shown"] and (
            r["shown"]["run_id"],
            r["last_good"]["started_at"].date(),
        )
        feature_counts = r["outcome"] == "loaded" and (
            len(plain.archive_features(r["payload"])),
            len(kept(r)),
        )
        rows.append(
            (
                r["run_id"],
                r["source_id"],
                r["outcome"],
                *(published or [None] * 2),
                *(feature_counts or [None] * 2),
            )
        )
    return rows


def test_refresh_records_outcomes_archives_and_card_dates(spark, folder, tmp_path):
    assert_same_rows(
        snapshots.gated_refresh(spark, folder, tmp_path), expected_outcomes(folder)
    )
    release = Store(spark, tmp_path).current()
    assert release.number == 1
    assert_same_rows(
        release["archives"].select("run_id", "sha256", "payload", "month"),
        [
            (
                r["run_id"],
                plain.sha256(r["payload"]),
                r["payload"],
                f"{r['started_at']:%m}",
            )
            for r in plain.loads(folder)
        ],
    )
    last_good_runs = {
        r["source_id"]: r["last_good"]
        for r in plain.replay_runs(read_rows(folder, "snapshot_runs"))
    }
    assert_same_rows(
        release["cards"].filter("code_id = 7").select("source_id", "reference_date"),
        [
            (source_id, r["started_at"].date())
            for source_id, r in last_good_runs.items()
            if r
        ],
    )


def test_published_source_matches_rebuild_of_its_layers(spark, awkward, tmp_path):
    shared_tables = TableFolder(spark, awkward)
    release = refresh.refresh(
        shared_tables["snapshot_runs"], Store(spark, tmp_path / "all"), shared_tables
    )
    largest_source_id = (
        ledger.published(release, "clean_features").agg(F.mode("source_id")).first()[0]
    )

    def read_source_table(name):
        return (
            ledger.published(release, name)
            .filter(F.col("source_id") == largest_source_id)
            .drop("source_id", "run_id")
        )

    rebuilt = rebuild.rebuild(
        dict(shared_tables) | {name: read_source_table(name) for name in LAYERS},
        Store(spark, tmp_path / "one"),
    )
    for name in ("clean_features", *rebuild.MARTS):
        assert not rebuilt[name].isEmpty()
        assert_same_rows(read_source_table(name), collect_tuples(rebuilt[name]))


def test_incremental_refresh_matches_single_batch(spark, awkward, tmp_path):
    manifest_df = run_incrementally(refresh.refresh, spark, awkward, tmp_path)[
        "manifest"
    ]
    columns = "run_id source_id outcome published_run_id reference_date features_in features_kept"
    assert_same_rows(manifest_df.select(columns.split()), expected_outcomes(awkward))


def test_interrupted_refresh_publishes_nothing_and_can_be_retried(spark, tmp_path):
    store = Store(spark, tmp_path)
    runs_df = create_dataframe(
        spark,
        "snapshot_runs",
        [run(1, build_valid_archive("a")), run(2, build_valid_archive("b", "c"))],
    )

    def get_published_state():
        release = store.current()
        features_df = ledger.published(release, "clean_features").select("process_id")
        return (
            release.number,
            release["manifest"].count(),
            sorted(collect_tuples(features_df)),
        )

    refresh.refresh(runs_df.filter("run_id = 1"), store)
    refresh.prepare_refresh(runs_df, store)
    assert get_published_state() == (1, 1, [("a",)])
    refresh.refresh(runs_df, store)
    assert get_published_state() == (2, 2, [("b",), ("c",)])


def test_late_arriving_runs_are_recorded_without_overwriting_newer_data(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    batches = [
        [run(1, build_valid_archive("first")), run(5, build_valid_archive("new"))],
        [
            run(3, build_valid_archive("old")),
            run(4, b"junk"),
            run(6, build_valid_archive("new")),
        ],
        [run(2, build_valid_archive("new"))],
    ]
    for runs in batches:
        release = refresh.refresh(create_dataframe(spark, "snapshot_runs", runs), store)
    outcomes = [
        outcome
        for _, outcome in sorted(
            collect_tuples(release["manifest"].select("run_id", "outcome"))
        )
    ]
    assert outcomes == [
        "loaded",
        "superseded",
        "superseded",
        "rejected",
        "loaded",
        "unchanged",
    ]
    assert collect_tuples(refresh.summarize_sources(release)) == [
        (
            1,
            6,
            5,
            6,
            5,
            date(2024, 1, 6),
            plain.sha256(build_valid_archive("new")),
            1,
            1.0,
        )
    ]
    assert collect_tuples(
        ledger.published(release, "clean_features").select("process_id")
    ) == [("new",)]
    assert collect_tuples(
        ledger.prune_old_loads(store)["clean_features"][["process_id"]]
    ) == [("new",)]


def test_unchanged_poll_writes_only_metadata_and_does_not_shuffle_payloads(
    scattered, awkward, tmp_path, monkeypatch
):
    large_payloads = [
        build_zip([*members(), ("filler", Random(n).randbytes(200_000))])
        for n in range(3)
    ]
    processed_runs = [
        run(n + 1, payload, source_id=n) for n, payload in enumerate(large_payloads)
    ]
    store = Store(scattered, tmp_path / "store")
    shared_tables = TableFolder(scattered, awkward)
    before = refresh.refresh(
        create_dataframe(scattered, "snapshot_runs", processed_runs),
        store,
        shared_tables,
    )
    new_runs = [
        run(8, large_payloads[1], source_id=1),
        run(9, None, source_id=2, status=None),
    ]
    polls = TableFolder(
        scattered,
        write_tables(tmp_path / "polls", snapshot_runs=processed_runs + new_runs),
    )
    monkeypatch.delattr(loads, "open_archives")
    with measured_work(scattered) as metrics:
        after = refresh.refresh(polls["snapshot_runs"], store, shared_tables)
    assert metrics.shuffled < 50_000 and metrics.jobs < 45
    updated_tables = {
        name for name in after if after.entries[name] != before.entries[name]
    }
    assert updated_tables == {"manifest", "sources", "cards"}
    jan_1, jan_2, jan_3, jan_8 = (date(2024, 1, day) for day in (1, 2, 3, 8))
    assert_same_rows(
        refresh.summarize_release_changes(before, after),
        [
            (0, 1, jan_1, jan_1, 0, 0),
            (1, 2, jan_2, jan_8, 1, 0),
            (2, 3, jan_3, jan_3, 0, 1),
        ],
    )


def test_large_loads_are_sorted_in_ranges_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "SORT_BYTES", 50_000)
    process_ids = [f"p{n:03}" for n in reversed(range(600))]
    runs_df = create_dataframe(
        spark, "snapshot_runs", [run(1, build_valid_archive(*process_ids))]
    )
    release = refresh.refresh(runs_df, Store(spark, tmp_path))
    row_counts = [
        pq.read_table(path).num_rows for path in release["active_areas"].inputFiles()
    ]
    assert sum(row_counts) == 600 and max(row_counts) < 200
    layout_df = (
        ledger.summarize_published_layout(release)
        .filter("row_count > 0")
        .drop("table_name")
    )
    assert collect_tuples(layout_df) == [(1, 1, 600, 0, "p000", "p599", 0, 0)] * 3


def test_extracted_records_are_partitioned_by_layer_without_sorting(spark):
    # The second payload is deliberately not a valid archive.
    runs_df = create_dataframe(
        spark,
        "snapshot_runs",
        [run(1, build_valid_archive("a", "b")), run(2, b"broken")],
    )
    records_df = loads.open_archives(runs_df, polling.build_run_log(runs_df)).records
    files = collect_tuples(
        records_df.selectExpr("layer_name", "input_file_name()").distinct()
    )
    assert {layer for layer, _ in files} == {None, "active_areas", "process_registry"}
    assert len({path for _, path in files}) == len(files)
    with Scratch(spark, "test") as scratch:
        with measured_work(spark) as metrics:
            partitioned_df = scratch.split_table(records_df, "layer_name")
        assert metrics.held == 0 and partitioned_df.count() == records_df.count() == 5


def test_repeated_refreshes_preserve_findings_and_sort_order_and_limit_parts(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for day in range(1, 21):
        payload = build_valid_archive(
            "z", f"p{day:02}", "a", flag="S" if day > 1 else "N"
        )
        release = refresh.refresh(
            create_dataframe(spark, "snapshot_runs", [run(day, payload)]), store
        )
    assert_same_rows(
        release["audit_report"].select("run_id", "process_id"),
        [(1, "a"), (1, "p01"), (1, "z")],
    )
    assert [release[name].count() for name in ("archives", "clean_features")] == [
        20,
        57,
    ]
    assert max(len(entry["parts"]) for entry in release.entries.values()) < 8
    layout_df = (
        ledger.summarize_published_layout(release)
        .filter("row_count > 0")
        .drop("table_name")
    )
    assert collect_tuples(layout_df) == [(1, 20, 3, 0, "a", "z", 0, 0)] * 3
    compacted = pq.read_table(
        min(release["active_areas"].inputFiles()), columns=["process_id"]
    )
    assert compacted["process_id"].to_pylist()[:6] == ["a", "p01", "z", "a", "p02", "z"]
    assert not list(checkpoint_dir.glob("claimbook/refresh-*"))


def test_tables_are_sorted_by_key_after_load_and_compaction(
    scattered, awkward, tmp_path
):
    shared_tables = TableFolder(scattered, awkward)
    store = Store(scattered, tmp_path)
    release = refresh.refresh(shared_tables["snapshot_runs"], store, shared_tables)
    initial_layout = collect_tuples(ledger.summarize_published_layout(release))
    assert len({row[2] for row in initial_layout}) == 13 and {
        row[-2:] for row in initial_layout
    } == {(0, 0)}
    assert len(release["clean_features"].inputFiles()) > 4
    ledger.prune_old_loads(store)
    upkeep.compact(store, "clean_features", target_bytes=10_000)
    assert_same_rows(ledger.summarize_published_layout(store.current()), initial_layout)


def test_earlier_payload_is_reloaded_when_source_reverts(spark, tmp_path):
    for runs in (
        [run(1, build_valid_archive("a"))],
        [run(2, build_valid_archive("b")), run(3, build_valid_archive("a"))],
    ):
        release = refresh.refresh(
            create_dataframe(spark, "snapshot_runs", runs), Store(spark, tmp_path)
        )
    published_df = ledger.published(release, "clean_features")
    assert collect_tuples(published_df.select("run_id", "process_id")) == [(3, "a")]


@pytest.mark.parametrize("limit", [3, 1_000])
def test_fetch_by_run_id_handles_sparse_ids(spark, monkeypatch, limit):
    monkeypatch.setattr(polling, "MAX_BROADCAST_RUNS", limit)
    ids = [-(2**63), *range(0, 400, 7), 2**63 - 1]
    runs_df = spark.createDataFrame([(n,) for n in {*ids, *range(400)}], "run_id long")
    requested_df = spark.createDataFrame(
        [(n, "x") for n in ids], "run_id long, note string"
    )
    assert_same_rows(
        polling.fetch_by_run_id(runs_df, requested_df), [(n, "x") for n in ids]
    )


def test_layer_diff(spark, folder):
    expected = []
    for load in plain.loads(folder):
        previous = load["previous"]
        for layer in LAYERS:
            new = Counter(plain.texts(load["payload"], layer))
            old = Counter(plain.texts(previous["payload"], layer) if previous else [])
            counts = (new - old).total(), (old - new).total(), (new & old).total()
            expected.append(
                (
                    load["run_id"],
                    layer,
                    load["source_id"],
                    previous and previous["run_id"],
                    *counts,
                )
            )
    assert_same_rows(snapshots.snapshot_layer_diff(spark, folder), expected)


@pytest.mark.parametrize("at_once", [True, False])
def test_change_feed(spark, folder, tmp_path, at_once):
    expected = []
    for load in plain.loads(folder):
        before, after = (
            plain.group_by(kept(snapshot), "process_id")
            for snapshot in (load["previous"], load)
        )
        for process_id in {*before, *after} - {None}:
            old, new = before[process_id], after[process_id]
            if Counter(map(plain.content, old)) != Counter(map(plain.content, new)):
                change_type = (
                    "added" if not old else "removed" if not new else "changed"
                )
                areas = (
                    plain.total(f["area_ha"] for f in features)
                    for features in (old, new)
                )
                expected.append(
                    (
                        load["run_id"],
                        process_id,
                        load["source_id"],
                        change_type,
                        len(old),
                        len(new),
                        *areas,
                    )
                )
    if at_once:
        assert_same_rows(snapshots.map_change_feed(spark, folder), expected)
    else:
        assert_same_rows(
            run_incrementally(tracking.update_change_feed, spark, folder, tmp_path)[
                "feed"
            ],
            expected,
        )


def expected_state_changes(folder):
    """Return the (load, new state) changes per source and process. A removal has state None."""

    def get_states(load):
        records = (
            plain.records(plain.parse_layer_rows(load["payload"], "process_registry"))
            if load
            else {}
        )
        return {
            process_id: tuple(row[column] for column in STATE_COLUMNS)
            for process_id, row in records.items()
        }

    changes = {}
    for load in plain.loads(folder):
        old = get_states(load["previous"])
        new = get_states(load)
        for process_id in {*old, *new}:
            if old.get(process_id) != new.get(process_id):
                changes.setdefault((load["source_id"], process_id), []).append(
                    (load, new.get(process_id))
                )
    return changes


def test_current_registry(spark, folder, tmp_path):
    expected = []
    for key, changes in expected_state_changes(folder).items():
        (first_load, _), (last_load, final_state) = changes[0], changes[-1]
        values = final_state or changes[-2][1]
        expected.append(
            (
                *key,
                *values,
                final_state is None,
                first_load["run_id"],
                last_load["run_id"],
                len(changes),
            )
        )
    assert_same_rows(
        run_incrementally(tracking.update_registry, spark, folder, tmp_path)[
            "registry"
        ],
        expected,
    )


def test_registry_history(spark, folder, tmp_path):
    expected = []
    for key, changes in expected_state_changes(folder).items():
        for (load, state), (next_load, next_state) in zip(
            changes, [*changes[1:], (None, None)]
        ):
            end_fields = (
                (next_load["started_at"], "changed" if next_state else "removed")
                if next_load
                else (None, None)
            )
            if state:
                expected.append(
                    (*key, load["run_id"], *state, load["started_at"], *end_fields)
                )
    assert_same_rows(
        run_incrementally(tracking.update_history, spark, folder, tmp_path)["history"],
        expected,
    )
