"""Test that streams match batch results despite reordering, duplicates, restarts and crashes."""

from datetime import timedelta
from functools import partial
from random import Random
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimbook.jobs.refresh import summarize_sources
from claimbook.schemas import AREA_LAYERS
from claimbook.sources.tables import TableFolder
from claimbook.storage.store import Draft, Store
from claimbook.streaming import events, features, snapshots
from claimbook.streaming.runner import FileStreamSource
from tests.support import plain
from tests.support.tables import to_arrow_table, assert_same_rows, read_rows, settings


@pytest.fixture
def stream(spark, awkward, tmp_path, monkeypatch):
    """Yield a function that streams each input table in three overlapping batches.

    The job crashes and restarts twice: before publishing the second batch and after
    publishing the third.
    """
    store = Store(spark, tmp_path / "store")
    input_dir = tmp_path / "inbox"
    original_publish = Draft.publish

    def crash_before_publish(draft, **notes):
        raise OSError("power cut")

    def crash_after_publish(draft, **notes):
        original_publish(draft, **notes)
        raise OSError("power cut")

    def run_stream(start_query, *table_names):
        for batch_index, failing_publish in enumerate(
            [None, crash_before_publish, crash_after_publish]
        ):
            for name in table_names:
                rows = read_rows(awkward, name)
                Random(1).shuffle(rows)
                (input_dir / name).mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    to_arrow_table(name, rows[batch_index::3] + rows[:10]),
                    input_dir / name / f"{batch_index}.parquet",
                )
            if failing_publish:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(Draft, "publish", failing_publish)
                    start_query(
                        FileStreamSource(spark, input_dir), store
                    ).awaitTermination()
            start_query(FileStreamSource(spark, input_dir), store).awaitTermination()
        return store.current()

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_stream


def test_clean_features(spark, jts, awkward, stream):
    registry_df = TableFolder(spark, awkward)["process_registry"]
    release = stream(
        partial(features.keep_clean_features, registry=registry_df), *AREA_LAYERS
    )
    all_features = plain.features(awkward, jts)
    duplicates = plain.group_by(
        (f for f in all_features if f["fate"] == "deduplicated"), plain.content
    )
    assert duplicates
    assert_same_rows(
        release["clean_features"].select(
            "layer_no", "fid", "process_id", "area_ha", "copies", "surface_ha"
        ),
        [
            (
                *f["key"],
                f["process_id"],
                f["area_ha"],
                1 + len(duplicates[plain.content(f)]),
                f["surface_ha"],
            )
            for f in plain.filter_kept_features(all_features)
        ],
    )


def test_quarantine(jts, awkward, stream):
    release = stream(features.sort_out_shapes, *AREA_LAYERS)
    all_features = plain.features(awkward, jts)
    assert_same_rows(
        release["accepted"].select("layer_no", "fid", "finding", "surface_ha"),
        [
            (*f["key"], f["reason"], f["surface_ha"])
            for f in all_features
            if f["surface"]
        ],
    )
    assert_same_rows(
        release["quarantined"].select("layer_no", "fid", "shape", "finding"),
        [
            (
                *f["key"],
                f["shape"],
                (
                    "no_surface"
                    if f["plain"]
                    else "missing" if f["shape"] is None else "unreadable"
                ),
            )
            for f in all_features
            if not f["surface"]
        ],
    )


def read_deduplicated_events(folder):
    return list(
        {
            event["event_id"]: event for event in read_rows(folder, "process_events")
        }.values()
    )


def test_monthly_counts(awkward, stream):
    complete_events = [
        e
        for e in read_deduplicated_events(awkward)
        if e["event_ts"] and e["event_type_id"] is not None
    ]
    events_by_month_and_type = plain.group_by(
        complete_events,
        lambda e: (e["event_ts"].date().replace(day=1), e["event_type_id"]),
    )

    def is_late(event):
        return (event["recorded_at"] or event["event_ts"]) - event[
            "event_ts"
        ] > timedelta(days=30)

    assert_same_rows(
        stream(events.keep_monthly_counts, "process_events")["monthly_events"],
        [
            (*key, len(rows), sum(map(is_late, rows)))
            for key, rows in events_by_month_and_type.items()
        ],
    )


def test_incomplete_events_are_quarantined(awkward, stream):
    assert_same_rows(
        stream(events.set_aside_incomplete, "process_events")["incomplete_events"],
        [
            e.values()
            for e in read_deduplicated_events(awkward)
            if None in (e["event_ts"], e["event_type_id"])
        ],
    )


def test_process_status(spark, awkward, stream):
    code_lists_df = TableFolder(spark, awkward)["code_lists"]
    release = stream(
        partial(events.keep_process_status, code_lists=code_lists_df), "process_events"
    )
    labels = {
        r["code_id"]: r["code_label"]
        for r in read_rows(awkward, "code_lists")
        if r["list_name"] == "event"
    }
    valid_events = [
        e
        for e in read_deduplicated_events(awkward)
        if e["event_ts"] and e["process_id"] is not None
    ]
    expected = []
    for process_id, rows in plain.group_by(valid_events, "process_id").items():
        sorted_events = sorted(
            (e["event_ts"], e["event_id"], e["event_type_id"]) for e in rows
        )
        last_ts, last_id, last_type = sorted_events[-1]
        expected.append(
            (
                process_id,
                sorted_events[0][0],
                last_id,
                last_ts,
                last_type,
                labels.get(last_type),
            )
        )
    assert_same_rows(release["process_status"], expected)


def test_splits_backlog_into_batches_and_detects_lost_checkpoint(
    spark, awkward, tmp_path
):
    rows = read_rows(awkward, "process_events")
    store = Store(spark, tmp_path / "store")
    (tmp_path / "process_events").mkdir()
    for n in range(3):
        pq.write_table(
            to_arrow_table("process_events", rows[n::3]),
            tmp_path / f"process_events/{n}",
        )
    source = FileStreamSource(spark, tmp_path, bytes_per_batch=1)
    events.set_aside_incomplete(source, store).awaitTermination()
    assert store.current().notes == {"incomplete_events": 2}

    copytree(store.root, tmp_path / "copy", ignore=ignore_patterns("_streams"))
    with pytest.raises(
        StreamingQueryException, match="checkpoint of incomplete_events is behind"
    ):
        events.set_aside_incomplete(
            source, Store(spark, tmp_path / "copy")
        ).awaitTermination()


def test_snapshots(awkward, stream):
    release = stream(snapshots.keep_sources_published, "snapshot_runs")
    expected = []
    for source_id, runs in plain.group_by(
        plain.replay_runs(read_rows(awkward, "snapshot_runs")), "source_id"
    ).items():
        snapshot_summary = [None] * 5
        if last_good_run := runs[-1]["last_good"]:
            retained_features = plain.filter_kept_features(
                plain.archive_features(last_good_run["payload"])
            )
            snapshot_summary = [
                last_good_run["run_id"],
                last_good_run["started_at"].date(),
                plain.sha256(last_good_run["payload"]),
            ]
            snapshot_summary += [
                len(retained_features),
                plain.total(f["area_ha"] for f in retained_features),
            ]
        expected.append(
            (
                source_id,
                len(runs),
                sum(r["outcome"] in ("loaded", "unchanged") for r in runs),
                *snapshot_summary,
            )
        )
    assert_same_rows(summarize_sources(release).drop("published_run_id"), expected)
