"""Streaming job that validates and publishes snapshot runs as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimbook.jobs.refresh import refresh
from claimbook.sources.tables import Tables
from claimbook.storage.folders import Scratch
from claimbook.storage.store import Draft, Store
from claimbook.streaming.runner import FileStreamSource, start


def keep_sources_published(
    inbox: FileStreamSource,
    store: Store,
    shared: Tables | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh the store with each micro-batch of snapshot runs.

    The store's manifest is the only state. It makes redelivery of a run idempotent and prevents a
    late-arriving older snapshot from overwriting a newer one.
    """

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        with Scratch(batch_df.sparkSession, "runs") as scratch:
            refresh(
                scratch.table(batch_df.dropDuplicates(["run_id"])), draft.store, shared
            )

    return start(inbox["snapshot_runs"], store, "snapshot_runs", write_batch, interval)
