"""Tests for the CLI commands, run in-process on the test Spark session."""

import json

import pyarrow.parquet as pq
import pytest

from claimbook.cli import main
from claimbook.sources.landing import land_snapshots
from claimbook.storage.store import Store
from tests.support.archives import build_valid_archive, run
from tests.support.tables import (
    to_arrow_table,
    create_dataframe,
    read_rows,
    write_tables,
)


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_rebuild_then_maintenance_then_show(command, spark, awkward, tmp_path):
    assert "release 1: active_areas" in command(
        "rebuild", awkward, tmp_path, "--date", "2024-06-30"
    )
    assert "release 2" in command("cluster", tmp_path)
    assert "release 2" in command("compact", tmp_path, "code_lists")
    store = Store(spark, tmp_path)
    store.replace("code_lists", store.current()["code_lists"].repartition(3))
    assert "release 4" in command("compact", tmp_path, "code_lists")
    assert (
        command("show", tmp_path, "code_lists", "--rows", 100).count("2024-06-30") == 2
    )
    assert f"{tmp_path}/holders/store_part=0000000001-" in command("unused", tmp_path)


def test_refresh_from_landed_files_publishes_latest_load(
    command, spark, awkward, tmp_path
):
    landing = tmp_path / "landing"
    store = tmp_path / "store"
    land_snapshots(
        create_dataframe(
            spark,
            "snapshot_runs",
            [
                run(1, build_valid_archive("1/1990")),
                run(2, build_valid_archive("2/2020")),
            ],
        ),
        landing,
    )
    command("refresh", awkward, store, "--landing", landing)
    output = command("show", store, "cadastre_mart")
    assert "2/2020" in output and "1/1990" not in output
    with pytest.raises(SystemExit, match="no table nonsense"):
        command("show", store, "nonsense")


def test_archive_then_restore_then_prune(command, spark, awkward, tmp_path):
    runs = [
        run(1, build_valid_archive("1/1990")),
        run(2, build_valid_archive("2/2020")),
    ]
    input_dir = write_tables(tmp_path / "polls", snapshot_runs=runs)
    backup = tmp_path / "backup"
    store = tmp_path / "store"
    assert "archives, manifest, quarantine, sources" in command(
        "archive", input_dir, backup
    )
    command("restore", backup, awkward, store, "--date", "2024-01-01")
    assert "release 2" in command("prune", store)
    output = command("show", store, "cadastre_mart")
    assert "1/1990" in output and "2/2020" not in output


def test_backup_and_query(command, awkward, tmp_path):
    assert "manifest, payloads" in command("backup", awkward, tmp_path / "store")
    command("query", "geometry_dimensions", awkward, "--save", tmp_path / "saved")
    assert pq.read_table(tmp_path / "saved").num_rows == 200


def test_streams_share_a_store(command, spark, awkward, tmp_path):
    inbox = tmp_path / "inbox" / "process_events"
    inbox.mkdir(parents=True)
    pq.write_table(
        to_arrow_table(inbox.name, read_rows(awkward, inbox.name)),
        inbox / "all.parquet",
    )
    command("stream", "events", inbox.parent, awkward, tmp_path / "store")
    tables = sorted(Store(spark, tmp_path / "store").current())
    assert tables == ["incomplete_events", "monthly_events", "process_status"]
