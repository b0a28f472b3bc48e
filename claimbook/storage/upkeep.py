"""Parquet table maintenance: clustering, compaction, row deletion and file layout statistics."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimbook.functions.scalars import total
from claimbook.operators.skew import Timeline, cluster_by_keys, skew_join
from claimbook.session import map_concurrently
from claimbook.sources.tables import create_names_df
from claimbook.storage.folders import checkpoint, checkpoint_as_parquet
from claimbook.storage.store import PART_COLUMN, Draft, Release, Store

TARGET_FILE_BYTES = 128 << 20

# A table is clustered by the first of these columns present in its schema.
LOOKUP_KEYS = ("process_id", "person_id")

# Statistics per contiguous row range: output column -> (input column, Arrow aggregate).
_SUMMARY_AGGREGATIONS = {
    "first_row": ("row_index", "min"),
    "row_count": ("row_index", "count"),
    "null_keys": ("is_null", "sum"),
    "lookup_rows": ("found", "sum"),
    "unsorted": ("moved", "any"),
    "low": ("key", "min"),
    "high": ("key", "max"),
}


def get_lookup_key(df: DataFrame) -> str | None:
    """Return the table's lookup key column, or None if it has none."""
    return next((key for key in LOOKUP_KEYS if key in df.columns), None)


def cluster_tables(store: Store) -> Release:
    """Cluster every table that has a lookup key, and publish the result as one release."""
    draft = store.draft()

    def cluster_table(name: str) -> None:
        df, entry = draft.base[name], draft.entry(name)
        if key := get_lookup_key(df):
            sort_columns = entry["order"] or [key]
            clustered_df = cluster_by_keys(df, *entry["partition_by"], *sort_columns)
            draft.replace(
                name, clustered_df, entry["partition_by"], entry["key"], sort_columns
            )

    map_concurrently(store.spark, draft.base, cluster_table)
    return draft.publish()


def describe_key_layout(
    tables: Mapping[str, DataFrame], lookup_values: Mapping[str, object]
) -> DataFrame:
    """Report each stored table's lookup key range and how many file pairs have overlapping ranges.

    ``lookup_values`` maps each key column to a value; ``lookup_rows`` counts the matching rows.
    """
    names_df = create_names_df(
        next(iter(tables.values())).sparkSession, "table_name", tables
    )
    return _describe_files(tables, names_df, lookup_values).drop("unsorted_files")


def describe_scoped_key_layout(
    tables: Mapping[str, DataFrame], scopes: DataFrame
) -> DataFrame:
    """Report ``describe_key_layout`` statistics per row of ``scopes``, with ``unsorted_files``."""
    groups_df = scopes.withColumn("table_name", F.explode(F.lit(list(tables))))
    return _describe_files(tables, groups_df, {}).drop("lookup_rows")


def _describe_files(
    tables: Mapping[str, DataFrame],
    groups_df: DataFrame,
    lookup_values: Mapping[str, object],
) -> DataFrame:
    group_columns = groups_df.columns

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        key = get_lookup_key(df)
        is_string_key = dict(df.dtypes)[key] == "string"
        # Use a common type for the bounds of all tables, while preserving numeric sort order.
        bound_template = "nvl2({end}, named_struct('number', bigint({number}), 'text', string({end})), NULL)"
        bounds = {
            bound: F.expr(
                bound_template.format(number=0 if is_string_key else bound, end=bound)
            )
            for bound in ("low", "high")
        }
        scope_columns = [column for column in group_columns if column != "table_name"]
        summary_df = _summarize_row_ranges(
            df, scope_columns, key, lookup_values.get(key)
        )
        return summary_df.withColumns(bounds | {"table_name": F.lit(name)})

    range_stats = reduce(
        DataFrame.unionByName, (summarize_table(*item) for item in tables.items())
    )
    file_window = Window.partitionBy(*group_columns, "file").orderBy("first_row")
    preceding_max = F.max("high").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    file_stats = checkpoint(
        checkpoint_as_parquet(range_stats, "stretches")
        .join(groups_df, group_columns, "semi")
        .withColumn("unsorted", F.col("unsorted") | (F.col("low") < preceding_max))
        .groupBy(*group_columns, "file")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("row_count", "null_keys", "lookup_rows")
            ),
            F.bool_or("unsorted").alias("unsorted"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    return (
        file_stats.unionByName(
            _count_file_overlaps(file_stats, group_columns), allowMissingColumns=True
        )
        .unionByName(groups_df, allowMissingColumns=True)
        .groupBy(*group_columns)
        .agg(
            total("row_count").alias("row_count"),
            total("null_keys").alias("null_keys"),
            F.min("low").getField("text").alias("min_key"),
            F.max("high").getField("text").alias("max_key"),
            total("lookup_rows").alias("lookup_rows"),
            F.count_if("unsorted").alias("unsorted_files"),
            total("open_files").alias("overlapping_files"),
        )
    )


def _summarize_row_ranges(
    df: DataFrame, scope_columns: Sequence[str], key: str, lookup_value: object
) -> DataFrame:
    """Summarize each contiguous row range per scope and ``file`` (a hash of the file path).

    Rows are aggregated map-side, one batch at a time, so they are never shuffled or accumulated.
    """
    keys_df = df.select(
        *scope_columns,
        F.xxhash64("_metadata.file_path").alias("file"),
        "_metadata.row_index",
        F.col(key).alias("key"),
        F.when(F.col(key) == lookup_value, 1).otherwise(0).alias("found"),
    )
    group_columns = [*scope_columns, "file"]
    count_exprs = [
        f"0L AS {name}"
        for name in ("first_row", "row_count", "null_keys", "lookup_rows")
    ]
    template_df = keys_df.selectExpr(
        *group_columns, *count_exprs, "false AS unsorted", "key AS low", "key AS high"
    )
    return keys_df.mapInArrow(
        partial(_summarize_batches, group_columns), template_df.schema.toNullable()
    )


def _summarize_batches(
    place: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    range_keys = [*place, "offset"]
    for batch in batches:
        batch = batch.append_column(
            "offset", pc.subtract(batch["row_index"], np.arange(len(batch)))
        )
        batch = batch.append_column("is_null", batch["key"].is_null().cast(pa.int32()))
        # The sort is stable and puts nulls last, so these differ only if the keys are out of order.
        stored_order, key_order = (
            pc.sort_indices(
                batch, [(column, "ascending") for column in (*range_keys, last_column)]
            )
            for last_column in ("is_null", "key")
        )
        batch = batch.take(stored_order).append_column(
            "moved", pc.not_equal(stored_order, key_order)
        )
        summary = (
            pa.table(batch)
            .group_by(range_keys, use_threads=False)
            .aggregate([*_SUMMARY_AGGREGATIONS.values()])
        )
        summary = summary.select(
            [*place, *map("_".join, _SUMMARY_AGGREGATIONS.values())]
        )
        yield from summary.rename_columns([*place, *_SUMMARY_AGGREGATIONS]).to_batches()


def _count_file_overlaps(
    file_stats: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Count overlaps with a sweep line: a file overlaps every range still open at its minimum key."""
    endpoints = file_stats.filter("low IS NOT NULL").selectExpr(
        *group_columns,
        "file",
        "stack(2, low, int(low < high), high, if(low < high, -1, NULL)) AS (bound, step)",
    )
    sweep = Timeline(group_columns, ["bound", "step", "file"])
    running_counts = sweep.sum_before(
        sweep.slice(endpoints.dropna()), open_files=F.col("step")
    )
    return running_counts.filter("step >= 0").select(*group_columns, "open_files")


def list_data_files(df: DataFrame, *group_columns: str) -> DataFrame:
    """Return the paths and sizes of the files that hold a stored table's rows."""
    return df.select(
        *group_columns, "_metadata.file_path", "_metadata.file_size"
    ).distinct()


def compact(
    store: Store, name: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact files smaller than ``target_bytes`` within each partition, and return the table.

    Files are either merged or left untouched, so the file count never increases. Rows, sort order
    and the old files are preserved. Only the file list is collected, which Spark holds anyway.
    """
    draft = store.draft()
    entry = draft.entry(name)
    if entry["key"] and len(entry["parts"]) > 1:
        # The part folder determines a row's latest version, so resolve upserts before merging files.
        file_count = len(draft.table(name).inputFiles())
        draft.replace(
            name, draft.table(name).coalesce(max(file_count, 1)), key=entry["key"]
        )
    files_df = (
        draft.table(name)
        .groupBy(
            F.struct(*entry["partition_by"]),
            "_metadata.file_path",
            "_metadata.file_size",
        )
        .agg(F.min(F.struct(*entry["order"])))
        .toDF("partition", "path", "size", "first_key")
        .orderBy("partition", "first_key", "path")
    )
    file_groups = []
    current_partition = None
    group_bytes = 0
    for partition, path, size in files_df.drop("first_key").collect():
        if size >= target_bytes:
            # In a clustered table, merging the files on either side would overlap this file's range.
            current_partition = None if entry["order"] else current_partition
        elif partition == current_partition and group_bytes < target_bytes:
            file_groups[-1].append(path)
            group_bytes += size
        else:
            file_groups.append([path])
            current_partition, group_bytes = partition, size
    _rewrite_files(draft, name, [group for group in file_groups if len(group) > 1])
    return draft.publish()[name]


def delete_rows(draft: Draft, name: str, stale: DataFrame) -> None:
    """Delete rows matching ``stale`` from an appended table by rewriting the affected files."""
    key_locations = (
        draft.table(name).select(*stale.columns, "_metadata.file_path").distinct()
    )
    affected_files = (
        skew_join(key_locations, stale, stale.columns, "semi")
        .select("file_path")
        .distinct()
    )
    _rewrite_files(draft, name, [[path] for (path,) in affected_files.collect()], stale)


def _rewrite_files(
    draft: Draft,
    name: str,
    file_groups: list[list[str]],
    stale: DataFrame | None = None,
) -> None:
    """Rewrite each file group as a single file, dropping any rows that match ``stale``."""
    group_ids = {
        path: group_id for group_id, group in enumerate(file_groups) for path in group
    }
    if not group_ids:
        return
    entry = draft.entry(name)
    files = [unquote(path).rpartition(f"/{PART_COLUMN}=")[2] for path in group_ids]
    df = draft.store.read_entry(name, entry | {"parts": files, "key": []})
    rewrite_plan = pa.table(
        {"store_file": list(group_ids), "store_group": list(group_ids.values())}
    )
    assigned_df = df.withColumn("store_file", F.col("_metadata.file_path")).join(
        F.broadcast(draft.store.spark.createDataFrame(rewrite_plan)),
        "store_file",
        "left",
    )
    if stale is not None:
        assigned_df = skew_join(assigned_df, stale, stale.columns, "anti")
    output_df = assigned_df.repartitionById(
        len(file_groups), F.col("store_group").cast("int")
    )
    sort_columns = [*entry["partition_by"], *entry["order"]]
    output_df = (
        output_df.sortWithinPartitions(*sort_columns) if sort_columns else output_df
    )
    draft.swap(name, files, output_df.select(*df.columns))
