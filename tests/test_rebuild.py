"""Tests for the active map mart and the full rebuild from a single export."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimbook.jobs import rebuild
from claimbook.operators.cards import set_card_dates
from claimbook.plans import audits, dashboard, sql
from claimbook.schemas import LAYERS, MissingColumnsError
from claimbook.sources.tables import TableFolder
from claimbook.storage.store import Store
from tests.support import plain
from tests.support.tables import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    run_sql,
    collect_tuples,
)


def test_active_map_mart(spark, jts, folder):
    labels = {
        (r["list_name"], r["code_id"]): r["code_label"]
        for r in read_rows(folder, "code_lists")
    }
    holder_names = {
        row["person_id"]: row["holder_name"] for row in read_rows(folder, "holders")
    }
    records = plain.records(read_rows(folder, "process_registry"))
    links, substances, events = (
        plain.group_by(read_rows(folder, f"process_{name}"), "process_id") | {None: []}
        for name in ("holders", "substances", "events")
    )

    def concat_distinct(values):
        values = sorted(set(values) - {None})
        return "; ".join(values) if values else None

    def get_details(process_id):
        current_holders = [
            r
            for r in links[process_id]
            if r["link_kind"] == "holder" and r["end_date"] is None
        ]
        timestamped_events = [
            (e["event_ts"], e["event_id"], e["event_type_id"])
            for e in events[process_id]
            if e["event_ts"]
        ]
        last_ts, _, last_type = max(timestamped_events, default=(None, None, None))
        return (
            labels.get(("phase", records.get(process_id, {}).get("phase_id"))),
            concat_distinct(
                holder_names.get(row["person_id"]) for row in current_holders
            ),
            concat_distinct(
                labels.get(("substance", row["substance_id"]))
                for row in substances[process_id]
            ),
            concat_distinct(
                labels.get(("substance_use", row["use_id"]))
                for row in substances[process_id]
            ),
            last_ts,
            labels.get(("event", last_type)),
        )

    assert_same_rows(
        dashboard.active_map_mart(spark, folder),
        [
            (
                *f["key"],
                f["process_id"],
                f["area_ha"],
                f["surface_ha"],
                *get_details(f["process_id"]),
            )
            for f in plain.filter_kept_features(plain.features(folder, jts))
        ],
    )


def test_rebuild_publishes_all_tables_as_one_release(spark, jts, folder, tmp_path):
    totals = collect_tuples(dashboard.full_rebuild(spark, folder, tmp_path))
    release = Store(spark, tmp_path).current()
    assert release.number == 1
    for name in LAYERS:
        assert_same_rows(
            release[name], [row.values() for row in read_rows(folder, name)]
        )
    for name in ("cadastre_mart", "process_event_mart"):
        assert_same_rows(release[name], run_sql(folder, sql.build_statement(name))[1])
    expected_keys = [
        f["key"] for f in plain.filter_kept_features(plain.features(folder, jts))
    ]
    for name in ("clean_features", "active_map_mart"):
        assert_same_rows(release[name].select("layer_no", "fid"), expected_keys)
    assert_same_rows(
        release["audit_report"], collect_tuples(audits.audit_report(spark, folder))
    )
    statistics = run_sql(folder, sql.build_statement("table_statistics"))[1]
    assert_same_rows(release["clean_features_statistics"], statistics)

    expected = []
    for name in rebuild.MAIN_TABLES:
        rows = collect_dicts(release[name])
        areas = [row["area_ha"] for row in rows if row.get("area_ha") is not None]
        process_ids = {row.get("process_id") for row in rows} - {None}
        expected.append(
            (name, len(rows), len(process_ids), sum(areas) if areas else None)
        )
    assert_same_rows(totals, expected)


def test_published_tables_are_sorted_by_process_id(scattered, awkward, tmp_path):
    release = rebuild.rebuild(
        TableFolder(scattered, awkward), Store(scattered, tmp_path)
    )
    for name in ("clean_features", *rebuild.MARTS):
        paths = sorted(release[name].inputFiles())
        ids = [
            p
            for path in paths
            for p in pq.read_table(path)["process_id"].drop_null().to_pylist()
        ]
        assert len(paths) > 1 and ids == sorted(ids)


def test_rebuild_is_atomic_and_repeatable(spark, awkward, tmp_path):
    store = Store(spark, tmp_path)
    tables = dict(TableFolder(spark, awkward))
    initial_totals = collect_tuples(
        rebuild.compute_table_totals(rebuild.rebuild(tables, store, date(2024, 1, 1)))
    )

    with pytest.raises(MissingColumnsError, match="holders.*tax_id"):
        rebuild.rebuild(tables | {"holders": tables["holders"].drop("tax_id")}, store)
    failing_df = tables["municipalities"].withColumn(
        "state_code", F.raise_error("disk gone").cast("string")
    )
    with pytest.raises(Exception, match="disk gone"):
        rebuild.rebuild(
            tables
            | {"municipalities": failing_df, "holders": tables["holders"].limit(1)},
            store,
        )
    assert store.current().number == 1
    assert_same_rows(rebuild.compute_table_totals(store.current()), initial_totals)

    new_release = rebuild.rebuild(tables, store, date(2024, 1, 2))
    assert_same_rows(rebuild.compute_table_totals(new_release), initial_totals)
    updated_df = new_release["code_lists"].filter("reference_date = '2024-01-02'")
    assert_same_rows(
        updated_df.select("list_name", "code_id"), [("card", 1), ("card", 7)]
    )


def test_reference_date_stamp_updates_only_card_rows(spark, awkward, tmp_path):
    for day in (date(2024, 5, 5), date(2024, 3, 3), date(2024, 3, 3)):
        dashboard.reference_date_stamp(spark, awkward, tmp_path, day)
    expected = [
        (
            row | {"reference_date": day}
            if row["list_name"] == "card" and row["code_id"] in (1, 7)
            else row
        )
        for row in read_rows(awkward, "code_lists")
    ]
    assert_same_rows(
        Store(spark, tmp_path).current()["code_lists"],
        [row.values() for row in expected],
    )


def test_reference_date_defaults_to_today(spark, awkward):
    updated_df = set_card_dates(TableFolder(spark, awkward)["code_lists"])
    assert updated_df.filter("reference_date = current_date()").count() == 2
