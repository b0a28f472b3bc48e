"""Streaming jobs that clean claim areas. Redelivered features are deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimbook.functions.scalars import digest
from claimbook.operators import cleaning
from claimbook.operators.registry import live_processes
from claimbook.operators.skew import salted_semi_join
from claimbook.schemas import FEATURE_KEY, require_columns
from claimbook.storage.folders import checkpoint, checkpoint_as_parquet
from claimbook.storage.store import Draft, Store
from claimbook.streaming.runner import FileStreamSource, start


def _read_new_features(inbox: FileStreamSource) -> DataFrame:
    return cleaning.union_area_layers(inbox).dropDuplicates(list(FEATURE_KEY))


def keep_clean_features(
    inbox: FileStreamSource,
    store: Store,
    registry: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``clean_features``: one row per duplicate group, identified by its first member.

    The streaming state is the same aggregate as in the batch job. Each micro-batch upserts only the
    affected groups, so a late-arriving first member simply replaces the stored row.

    Stateful streams don't support adaptive query execution, so shapes are parsed while still
    partitioned by feature, and the groups are filtered afterwards with a salted join.
    """
    require_columns(registry, cleaning.REGISTRY_COLUMNS, "process_registry")
    live_processes_df = checkpoint_as_parquet(
        live_processes(registry), "live-processes"
    )
    deduplicated_df = cleaning.deduplicate_features(
        cleaning.parse_shapes(_read_new_features(inbox))
    )

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        updates_df = filter_by_live_process(checkpoint(batch_df), live_processes_df)
        dedup_key = F.struct(
            *cleaning.DEDUP_COLUMNS, cleaning.null_guard_key().alias("loner")
        )
        keyed_df = updates_df.withColumn("content_key", digest(F.to_json(dedup_key)))
        draft.upsert(
            "clean_features", cleaning.repair_shapes(keyed_df), ["content_key"]
        )

    return start(deduplicated_df, store, "clean_features", write_batch, interval)


def filter_by_live_process(
    features_df: DataFrame, live_processes_df: DataFrame
) -> DataFrame:
    """Filter stored features to live processes. Null process IDs bypass the join and are kept."""
    non_null_df = features_df.filter("process_id IS NOT NULL")
    matched_df = salted_semi_join(
        non_null_df, live_processes_df, ["process_id"], FEATURE_KEY
    )
    return matched_df.unionByName(features_df.filter("process_id IS NULL"))


def sort_out_shapes(
    inbox: FileStreamSource, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append repaired features with a surface to ``accepted``, and the rest to ``quarantined``."""

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        parsed_df = cleaning.parse_shapes(
            batch_df.withColumn("delivered", F.col("shape"))
        )
        repaired_df = checkpoint(cleaning.repair_shapes(parsed_df))
        accepted_df = repaired_df.filter(cleaning.has_surface()).drop(
            "delivered", "unreadable_shape"
        )
        draft.append(
            "accepted", accepted_df.withColumnRenamed("invalid_reason", "finding")
        )
        reason = F.when(F.isnull("shape"), cleaning.shape_status()).otherwise(
            "no_surface"
        )
        quarantined_df = repaired_df.filter(~cleaning.has_surface()).withColumn(
            "finding", reason
        )
        restored_df = quarantined_df.withColumn("shape", F.col("delivered"))
        draft.append("quarantined", restored_df.select(*batch_df.columns, "finding"))

    return start(_read_new_features(inbox), store, "shapes", write_batch, interval)
