"""Read and write landed snapshot files: ``<source_id>/<year>/<month>/<day>/<run_id>.zip``.

Executors list, read and write the files through PyArrow's file systems. Spark's ``binaryFile``
source would keep the whole listing on the driver, and it skips empty files, which indicate
failed deliveries that must be reported.
"""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.functions.scalars import date_partition_columns, digest
from claimbook.operators.runs import is_downloaded
from claimbook.operators.skew import repartition_if_small
from claimbook.storage.folders import Location, checkpoint, checkpoint_with_metrics

SNAPSHOT_PATH_PATTERN = r"^(-?\d+)/(\d{4}/\d{2}/\d{2})/(-?\d+)\.zip$"
DIGEST_SUFFIX = ".sha256"

BYTES_PER_TASK = 128 << 20
BYTES_PER_BATCH = 8 << 20

# Estimated cost of opening a file, in equivalent bytes read.
FILE_OPEN_COST_BYTES = 64 << 10


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its ``path`` under ``folder``. Retries are idempotent."""
    location = Location(files.sparkSession, folder)
    location.make_folder()
    uri = location.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _file_system(uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                target_path = f"{root}/{path}"
                temp_path = f"{target_path}.{uuid.uuid4().hex}.pending"
                filesystem.create_dir(posixpath.dirname(target_path))
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, target_path)
            yield batch.select(["path"])

    files.select("path", "content").mapInArrow(write_partition, "path string").count()


def land_snapshots(runs: DataFrame, folder: str) -> None:
    """Write the payload of every downloaded run as a snapshot file."""
    filename = F.format_string("%d.zip", "run_id")
    path = F.concat_ws(
        "/", "source_id", *date_partition_columns("started_at").values(), filename
    )
    files = runs.filter(is_downloaded()).select(
        path.alias("path"), F.col("payload").alias("content")
    )
    write_files(repartition_if_small(files), folder)


def _list_entries(folders: DataFrame, uri: str, recursive: bool) -> DataFrame:
    """List the entries under each ``path``. All paths are relative to the landing folder."""
    entry_type = pa.struct(
        {"path": pa.string(), "is_file": pa.bool_(), "size_bytes": pa.int64()}
    )

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _file_system(uri)
        for batch in batches:
            for path in batch["path"].to_pylist():
                selector = fs.FileSelector(
                    f"{root}/{path}".rstrip("/"), recursive=recursive
                )
                entries = filesystem.get_file_info(selector)
                rows = [
                    (info.path[len(root) + 1 :], info.is_file, info.size)
                    for info in entries
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, entry_type))

    return folders.mapInArrow(
        list_partition, "path string, is_file boolean, size_bytes bigint"
    )


def list_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """List snapshot files with their sizes and the run, source and date parsed from each path."""
    root = Location(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"the landing folder {folder} does not exist")
    # List one directory level at a time to distribute a high-volume source across many tasks.
    folders = spark.sql("SELECT '' AS path")
    for _level in ("source", "year", "month"):
        folders = _list_entries(folders, root.uri(), recursive=False).filter(
            "NOT is_file"
        )
        folders = folders.repartition(spark.sparkContext.defaultParallelism, "path")
    source_id, day, run_id = (
        F.regexp_extract("path", SNAPSHOT_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    return (
        _list_entries(folders, root.uri(), recursive=True)
        .filter("is_file")
        .select(
            run_id.try_cast("bigint").alias("run_id"),
            source_id.try_cast("bigint").alias("source_id"),
            F.translate(day, "/", "-").try_cast("date").alias("snapshot_date"),
            "size_bytes",
            "path",
        )
        .dropna()
    )


def read_snapshots(
    spark: SparkSession, folder: str, processed_runs: DataFrame | None = None
) -> DataFrame:
    """Return ``list_snapshots`` with file contents as ``payload``, skipping ``processed_runs``."""
    listing = list_snapshots(spark, folder)
    if processed_runs is not None:
        listing = listing.join(processed_runs, "run_id", "anti")
    read_cost = F.sum(F.col("size_bytes") + FILE_OPEN_COST_BYTES)
    listing, metrics = checkpoint_with_metrics(listing, cost=read_cost)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (metrics["cost"] or 0) // BYTES_PER_TASK
    )
    uri = Location(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _file_system(uri)
        for batch in batches:
            payloads, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), start=1):
                with filesystem.open_input_stream(
                    f"{root}/{path}", compression=None
                ) as stream:
                    payloads.append(stream.readall())
                buffered_bytes += len(payloads[-1])
                if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                    files = batch[end - len(payloads) : end]
                    yield files.append_column(
                        "payload", pa.array(payloads, pa.binary())
                    )
                    payloads, buffered_bytes = [], 0

    schema = listing.withColumn("payload", F.lit(None).cast("binary")).schema
    return listing.repartition(num_partitions, "path").mapInArrow(
        read_partition, schema
    )


def fingerprint_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``list_snapshots`` with each file's ``sha256``, also writing it to a sidecar file."""
    snapshots = read_snapshots(spark, folder)
    checksums = checkpoint(
        snapshots.withColumn("sha256", digest("payload")).drop("payload")
    )
    write_files(
        checksums.selectExpr(f"path || '{DIGEST_SUFFIX}' AS path", "sha256 AS content"),
        folder,
    )
    return checksums


def read_landed_runs(
    spark: SparkSession, folder: str, processed_runs: DataFrame | None = None
) -> DataFrame:
    """Read snapshot files as successful runs, for jobs that consume ``snapshot_runs``."""
    return read_snapshots(spark, folder, processed_runs).selectExpr(
        "run_id",
        "source_id",
        "cast(snapshot_date AS timestamp_ntz) AS started_at",
        "200 AS http_status",
        "false AS interrupted",
        "payload",
    )
