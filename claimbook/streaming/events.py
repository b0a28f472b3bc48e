"""Streaming event aggregations that handle late, duplicate and out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimbook.operators.events import monthly_counts, process_status
from claimbook.operators.registry import with_label
from claimbook.storage.store import Draft, Store
from claimbook.streaming.runner import FileStreamSource, start


def keep_monthly_counts(
    inbox: FileStreamSource, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert counts into ``monthly_events``. No watermark is set, as events can be years late."""

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.upsert("monthly_events", batch_df, ["month_start", "event_type_id"])

    return start(
        monthly_counts(inbox["process_events"]),
        store,
        "monthly_events",
        write_batch,
        interval,
    )


def set_aside_incomplete(
    inbox: FileStreamSource, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Quarantine events in ``incomplete_events`` if a null timestamp or type prevents counting."""

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.upsert("incomplete_events", batch_df.distinct(), ["event_id"])

    incomplete_df = inbox["process_events"].filter(
        "event_ts IS NULL OR event_type_id IS NULL"
    )
    return start(incomplete_df, store, "incomplete_events", write_batch, interval)


def keep_process_status(
    inbox: FileStreamSource,
    store: Store,
    code_lists: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each process's first event time and latest event into ``process_status``."""

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        labelled_df = with_label(
            batch_df, code_lists, "event", "last_event_type_id", "last_event_label"
        )
        draft.upsert(
            "process_status",
            labelled_df.select(*batch_df.columns, "last_event_label"),
            ["process_id"],
        )

    return start(
        process_status(inbox["process_events"]),
        store,
        "process_status",
        write_batch,
        interval,
    )
