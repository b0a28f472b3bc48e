"""Tests for pointer-based backups, daily copies and the landing folder."""

from datetime import datetime

import pytest

from claimbook.jobs.refresh import refresh
from claimbook.sources import landing
from claimbook.storage import backups
from claimbook.storage.store import Store
from tests.support import plain
from tests.support.archives import run
from tests.support.tables import (
    assert_same_rows,
    create_dataframe,
    read_rows,
    collect_tuples,
)
from tests.support.work import get_final_plan

# Input: payload, interrupted. Expected: previous successful run ID, changed, payload run ID.
HISTORY = [
    (b"v1", False, None, True, 1),
    (b"v1", False, 1, False, 1),
    (b"v1", False, 2, False, 1),
    (b"v2", True, 3, True, 4),
    (b"v2", False, 3, True, 5),
    (b"v1", False, 5, True, 6),
    (b"v3", True, 6, True, 7),
    (b"v1", False, 6, False, 6),
]
RUNS = [
    run(n, payload, day=1, interrupted=interrupted)
    for n, (payload, interrupted, *_) in enumerate(HISTORY, start=1)
]


def back_up_batches(spark, root, *batches):
    return [
        backups.back_up(
            create_dataframe(spark, "snapshot_runs", runs), Store(spark, root)
        )
        for runs in batches
    ][-1]


def restored(release):
    return backups.restore(
        backups.resolve_pointers(release),
        release["payloads"].select("run_id", "payload"),
    )


@pytest.mark.parametrize(
    "batches", [[RUNS], [RUNS[:2], RUNS[:7], RUNS]], ids=["at once", "in steps"]
)
def test_backup_stores_only_payloads_changed_since_last_success(
    spark, tmp_path, batches
):
    release = back_up_batches(spark, tmp_path, *batches)
    assert_same_rows(
        release["manifest"].select(
            "run_id", "previous_run_id", "changed", "payload_run_id"
        ),
        [(n, *row[2:]) for n, row in enumerate(HISTORY, start=1)],
    )
    assert sorted(collect_tuples(release["payloads"].select("run_id"))) == [
        (1,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]
    assert all(
        "/year=2024/month=01/day=01/" in path
        for path in release["payloads"].inputFiles()
    )
    successes = [(r["run_id"], r["payload"]) for r in RUNS if not r["interrupted"]]
    assert_same_rows(restored(release).select("run_id", "payload"), successes)


def test_backup_is_idempotent_and_store_rejects_other_jobs(spark, tmp_path):
    release = back_up_batches(spark, tmp_path, RUNS, RUNS)
    assert release.number == 1
    with pytest.raises(ValueError, match="belongs to the backup job, not to refresh"):
        refresh(create_dataframe(spark, "snapshot_runs", RUNS), release.store)


def test_out_of_order_runs_are_restorable(spark, tmp_path):
    batches = [[run(1, b"a"), run(3, b"a")], [run(2, b"b"), run(4, b"a")]]
    release = back_up_batches(spark, tmp_path, *batches)
    expected = [(1, 1, b"a"), (2, 2, b"b"), (3, 1, b"a"), (4, 1, b"a")]
    assert_same_rows(
        restored(release).select("run_id", "payload_run_id", "payload"), expected
    )
    assert_same_rows(
        release["manifest"].select("run_id", "payload_run_id"),
        [row[:2] for row in expected],
    )


def test_pointers_to_missing_payloads_are_reported(spark, tmp_path):
    release = back_up_batches(spark, tmp_path, RUNS)
    release.store.replace("payloads", release["payloads"].filter("run_id != 1"))
    unrestorable_df = backups.resolve_pointers(release.store.current()).filter(
        "NOT restorable"
    )
    assert_same_rows(unrestorable_df.select("run_id", "hops"), [(1, 0), (2, 1), (3, 2)])


def test_daily_upsert_keeps_latest_download_per_source_and_day(spark, tmp_path):
    def upsert(*runs):
        copies_df = backups.upsert_daily_copies(
            create_dataframe(spark, "snapshot_runs", runs), Store(spark, tmp_path)
        )
        return sorted(collect_tuples(copies_df.select("source_id", "day", "payload")))

    upsert(run(5, b"a", 1, day=2), run(6, b"b", 2, day=2), run(7, b"c", 1, day=3))
    updates = [
        run(8, b"", 1, day=2),
        run(1, b"earlier", 2, day=2),
        run(9, b"error", 1, day=3, status=500),
    ]
    assert upsert(*updates) == [(1, "02", b""), (1, "03", b"c"), (2, "02", b"b")]


def test_daily_upsert_rewrites_only_affected_partitions_and_reads_without_shuffle(
    scattered, tmp_path
):
    def upsert(*runs):
        runs_df = create_dataframe(scattered, "snapshot_runs", runs)
        return backups.upsert_daily_copies(runs_df, Store(scattered, tmp_path))

    before_df = upsert(
        *(run(day, b"old", day=day) for day in (1, 2, 3)), run(4, b"other", 2, day=2)
    )
    after_df = upsert(run(9, b"new", day=2))
    changed_files = set(before_df.inputFiles()) ^ set(after_df.inputFiles())
    assert changed_files and all("/day=02/" in path for path in changed_files)
    assert "Exchange" not in get_final_plan(after_df)
    assert_same_rows(after_df.select("run_id"), [(1,), (3,), (4,), (9,)])
    assert upsert(run(9, b"new", day=2)).inputFiles() == after_df.inputFiles()


def test_fingerprints_all_landed_snapshots_and_ignores_other_files(
    spark, awkward, tmp_path
):
    root = tmp_path / "landing é 100%"
    runs = read_rows(awkward, "snapshot_runs")
    landing.land_snapshots(create_dataframe(spark, "snapshot_runs", runs), root)
    for ignored_path in (
        "readme.txt",
        "1/7.zip",
        "1/2024/13/01/7.zip",
        "1/2024/01/11/notes.zip",
        "1/2024/01/11/x/7.zip",
    ):
        (root / ignored_path).parent.mkdir(parents=True, exist_ok=True)
        (root / ignored_path).write_text("not a snapshot")
    expected = [
        (
            r["run_id"],
            r["source_id"],
            r["started_at"].date(),
            len(r["payload"]),
            plain.sha256(r["payload"]),
        )
        for r in filter(plain.downloaded, runs)
    ]
    assert 0 in [row[3] for row in expected]
    for _ in range(2):
        fingerprints_df = landing.fingerprint_snapshots(spark, root)
        assert_same_rows(fingerprints_df.drop("path"), expected)
    for path, digest in collect_tuples(fingerprints_df.select("path", "sha256")):
        assert (root / f"{path}.sha256").read_text() == digest


def test_reads_landed_files_as_runs(spark, tmp_path):
    landing.land_snapshots(
        create_dataframe(spark, "snapshot_runs", [run(9, b"x", source_id=3)]), tmp_path
    )
    expected = (9, 3, datetime(2024, 1, 9), 200, False, b"x")
    assert collect_tuples(landing.read_landed_runs(spark, tmp_path)) == [expected]
    assert landing.read_landed_runs(
        spark, tmp_path, spark.sql("SELECT 9L AS run_id")
    ).isEmpty()


def test_missing_landing_folder_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="landing folder .*nowhere"):
        landing.fingerprint_snapshots(spark, tmp_path / "nowhere")
