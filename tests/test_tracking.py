"""Tests for late-arriving runs and defect tracking across loads."""

import pytest

from claimbook.jobs import refresh, tracking
from claimbook.plans import snapshots
from claimbook.sources.tables import TableFolder
from claimbook.storage.store import Store
from tests.support import plain
from tests.support.archives import build_valid_archive, run
from tests.support.tables import assert_same_rows, create_dataframe, collect_tuples

A = build_valid_archive("a", "b")
B = build_valid_archive("b", "c", None, flag="N")
C = build_valid_archive("c", flag="N")

# Among the late arrivals, run 2 reclassifies run 3 as a load, run 12 replaces run 13 as the
# load of their shared payload, and run 21 becomes the first run of its source.
ON_TIME_RUNS = [
    run(1, A),
    run(3, A),
    run(4, C),
    run(11, A, 2),
    run(13, B, 2),
    run(22, B, 3),
]
ON_TIME_RUNS += [run(31, B, 4), run(41, C, 5)]
LATE_RUNS = [run(2, B), run(5, B), run(12, B, 2), run(21, C, 3), run(32, A, 4)]


@pytest.mark.parametrize(
    "job, tables",
    [
        (tracking.update_registry, ["registry"]),
        (tracking.update_history, ["history"]),
        (tracking.update_change_feed, ["feed"]),
        (tracking.update_defects, ["defects", "findings"]),
    ],
)
def test_late_arriving_runs_match_single_batch_result(spark, tmp_path, job, tables):
    batches = [ON_TIME_RUNS, LATE_RUNS, [run(6, A), run(14, C, 2)]]
    expected_release = job(
        create_dataframe(spark, "snapshot_runs", sum(batches, [])),
        Store(spark, tmp_path / "one"),
    )
    for runs in batches:
        release = job(
            create_dataframe(spark, "snapshot_runs", runs),
            Store(spark, tmp_path / "late"),
        )
    for name in (*tables, "manifest", "sources"):
        assert_same_rows(
            release[name],
            collect_tuples(expected_release[name].select(release[name].columns)),
        )


def test_in_order_runs_do_not_rewrite_closed_history_rows(spark, tmp_path):
    store = Store(spark, tmp_path)
    for runs in ([run(1, A), run(2, C)], [run(3, build_valid_archive("c"))]):
        tracking.update_history(create_dataframe(spark, "snapshot_runs", runs), store)
    entry = store.current().entries["history"]
    upserted_df = store.read_entry("history", entry | {"parts": entry["parts"][1:]})
    assert_same_rows(
        upserted_df.select("process_id", "from_run_id", "end_cause"),
        [("c", 2, "changed"), ("c", 3, None)],
    )


def test_tracks_fixed_withdrawn_and_open_defects(spark, tmp_path):
    payloads = [
        build_valid_archive("b", "b", "c", None, flag="N"),
        B,
        B,
        b"junk",
        build_valid_archive("b"),
        C,
    ]
    for batch_payloads in (payloads[:1], payloads):
        runs_df = create_dataframe(
            spark,
            "snapshot_runs",
            [run(n + 1, payload) for n, payload in enumerate(batch_payloads)],
        )
        release = tracking.update_defects(runs_df, Store(spark, tmp_path))
    assert_same_rows(
        release["defects"].drop("source_id"),
        [
            ("duplicate", "b", 1, 2, 1, 1, "fixed"),
            ("inactive", "b", 1, 5, 2, 3, "fixed"),
            ("inactive", "c", 1, 5, 2, 2, "withdrawn"),
            ("inactive", None, 1, 5, 2, 2, "withdrawn"),
            ("inactive", "c", 6, None, 1, 1, "open"),
        ],
    )


def test_defects_match_refresh_audit_findings(spark, folder, tmp_path):
    release = refresh.refresh(
        TableFolder(spark, folder)["snapshot_runs"], Store(spark, tmp_path)
    )
    findings = collect_tuples(
        release["audit_report"].select("run_id", "check_name", "process_id")
    )
    findings_by_run = plain.group_by(findings, lambda finding: finding[0])
    expected = []
    for source_id, source_loads in plain.group_by(
        plain.loads(folder), "source_id"
    ).items():
        open_defects = {}
        for load in source_loads:
            findings_by_defect = plain.group_by(
                findings_by_run[load["run_id"]], lambda finding: finding[1:]
            )
            process_ids = {
                f["process_id"] for f in plain.archive_features(load["payload"])
            }
            for defect in open_defects.keys() - findings_by_defect.keys():
                opened_run_id, *counts = open_defects.pop(defect)
                status = "fixed" if defect[1] in process_ids else "withdrawn"
                expected.append(
                    (source_id, *defect, opened_run_id, load["run_id"], *counts, status)
                )
            for defect, rows in findings_by_defect.items():
                opened_run_id, load_count, finding_count = open_defects.get(
                    defect, (load["run_id"], 0, 0)
                )
                open_defects[defect] = (
                    opened_run_id,
                    load_count + 1,
                    finding_count + len(rows),
                )
        expected += [
            (source_id, *key, run_id, None, *totals, "open")
            for key, (run_id, *totals) in open_defects.items()
        ]
    assert_same_rows(snapshots.defect_tracking(spark, folder), expected)
