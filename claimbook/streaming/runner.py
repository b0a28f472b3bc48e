"""Stream Parquet files from an inbox folder and publish each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimbook.schemas import ddl
from claimbook.session import default_settings
from claimbook.sources.tables import TableFolder
from claimbook.storage.store import Draft, Store

# Late rows are never dropped, so state is never evicted and must be kept off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A backlog is processed in micro-batches of this size.
BYTES_PER_BATCH = 2 << 30


class FileStreamSource(TableFolder):
    """Streaming source for files that arrive anywhere under ``<folder>/<table name>/``."""

    def __init__(
        self, spark: SparkSession, folder: str, bytes_per_batch: int = BYTES_PER_BATCH
    ):
        super().__init__(spark, folder)
        self.bytes_per_batch = bytes_per_batch

    def _read(self, name: str) -> DataFrame:
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        reader = self.spark.readStream.schema(ddl(name)).options(
            recursiveFileLookup=True,
            maxFileAge="36500d",
            maxBytesPerTrigger=self.bytes_per_batch,
        )
        return reader.parquet(f"{self.folder}/{name}")


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[Draft, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``write_batch``, then publish the draft.

    The release records the batch ID, so a batch that Spark replays after a crash is not
    published twice. Without a trigger ``interval``, such as "1 minute", the query processes the
    available files and stops.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = Store(batch_df.sparkSession, store.root).draft()
        last_published_id = draft.base.notes.get(name, -1)
        if batch_id < last_published_id:
            raise RuntimeError(
                f"the checkpoint of {name} is behind {store.root}; use a new store"
            )
        if batch_id == last_published_id:
            # A replayed batch must still be fully consumed, or its state would not be committed.
            batch_df.write.format("noop").mode("append").save()
            return
        write_batch(draft, batch_df)
        draft.publish(**{name: batch_id})

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    # A query copies the settings at startup, so the session config can be restored afterwards.
    with default_settings(stream_df.sparkSession, STATE_STORE_SETTINGS):
        return writer.start()
