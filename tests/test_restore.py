"""Tests for point-in-time restore of the cadastre from backups."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from claimbook.jobs import ledger, refresh
from claimbook.jobs.restore import restore_as_of
from claimbook.plans import snapshots
from claimbook.sources.tables import TableFolder
from claimbook.storage.store import Store
from tests.support import plain
from tests.support.archives import build_valid_archive, run
from tests.support.tables import assert_same_rows, create_dataframe, read_rows


def test_each_source_is_restored_to_its_last_good_run(spark, folder):
    as_of, expected = date(2024, 1, 20), []
    runs = [
        r for r in read_rows(folder, "snapshot_runs") if r["started_at"].date() <= as_of
    ]
    for source_id, last_run in {
        r["source_id"]: r for r in plain.replay_runs(runs)
    }.items():
        if load := last_run["shown"]:
            load_metadata = load["run_id"], last_run["last_good"]["started_at"].date()
            features = plain.filter_kept_features(
                plain.archive_features(load["payload"])
            )
            expected += [
                (source_id, *f["key"], *load_metadata, f["process_id"], f["area_ha"])
                for f in features
            ]
    restored_df = snapshots.point_in_time_restore(spark, folder, as_of=as_of)
    assert expected
    assert_same_rows(restored_df.drop("surface_ha"), expected)


def test_restore_overwrites_newer_data_unless_archive_is_corrupt_or_missing(
    spark, awkward, tmp_path
):
    store = Store(spark, tmp_path)
    shared_tables = TableFolder(spark, awkward)
    runs = [
        run(n, build_valid_archive(f"p{n}"), source_id=n % 10)
        for n in (1, 2, 3, 21, 22, 23, 24)
    ]
    for batch in (
        runs,
        [
            run(4, build_valid_archive("late"), source_id=4),
            run(5, build_valid_archive("p1"), source_id=1),
        ],
    ):
        release = refresh.refresh(
            create_dataframe(spark, "snapshot_runs", batch), store, shared_tables
        )

    # One payload and one file are deliberately corrupted for the test.
    corrupted_df = release["archives"].withColumn(
        "payload", F.expr("if(run_id = 2, X'00', payload)")
    )
    files = store.replace(
        "archives", corrupted_df, ["year", "month", "day"]
    ).inputFiles()
    Path(urlparse(next(path for path in files if "day=03" in path)).path).write_bytes(
        b""
    )

    for _ in range(2):
        release = restore_as_of(
            store.current(), store, shared_tables, date(2024, 1, 10)
        )
        failures_df = release["restore_failures"].select("source_id", "problem")
        assert_same_rows(failures_df, [(2, "damaged"), (3, "missing")])
        for name in ("process_registry", "clean_features", "active_map_mart"):
            published_df = ledger.published(release, name).select(
                "source_id", "process_id"
            )
            assert_same_rows(
                published_df, [(1, "p1"), (2, "p22"), (3, "p23"), (4, "late")]
            )
        cards_df = (
            release["cards"]
            .filter("code_id = 1")
            .select("source_id", F.day("reference_date"))
        )
        assert_same_rows(cards_df, [(1, 5), (2, 22), (3, 23), (4, 4)])
