"""Versioned Parquet storage with atomic multi-table commits.

Every write goes to a new folder, ``<root>/<table>/store_part=<id>``, and is invisible to readers.
Publishing then adds one small manifest, ``<root>/_releases/<number>.json``, which lists the folders
of every table. A job that fails partway leaves only folders that no release references.
Nothing is ever overwritten or deleted, so a reader has a consistent snapshot for as long as it runs.
"""

import json
import logging
import re
import threading
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import count
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimbook.operators.skew import cluster_by_keys
from claimbook.session import map_concurrently
from claimbook.storage.folders import Location, scratch_folder

log = logging.getLogger(__name__)

PART_COLUMN = "store_part"
TOMBSTONE_COLUMN = "store_removed"

# An upserted table is fully rewritten once a read would have to merge this many parts.
MAX_UPSERT_PARTS = 16

# This many consecutive small appends are compacted into one part, leaving the rows unchanged.
MAX_SMALL_PARTS = 16
SMALL_PART_BYTES = 64 << 20

# Marks a part that replaces individual files of other parts, and so is never compacted as a whole.
PATCH_SUFFIX = "-patch"

_PUBLISH_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another writer published a table while this writer was staging changes to it."""


class Release(Mapping):
    """One published version: a mapping from table names to DataFrames.

    ``notes`` holds metadata that must be committed atomically with the tables, such as a batch ID.
    """

    def __init__(
        self, store: "Store", number: int, entries: dict[str, dict], notes: dict
    ):
        self.store = store
        self.number = number
        self.entries = entries
        self.notes = notes

    def __iter__(self) -> Iterator[str]:
        return iter(self.entries)

    def __len__(self) -> int:
        return len(self.entries)

    def __contains__(self, name: object) -> bool:
        return name in self.entries

    def __getitem__(self, name: str) -> DataFrame:
        return self.store.read_entry(name, self.entries[name])


class Store:
    """Versioned tables under one root folder. Supports one writer process at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None, purpose: str) -> "Store":
        """Open the store at ``root``, or a new one in shared scratch space if no root is given."""
        return cls(spark, root or scratch_folder(spark, purpose))

    def current(self) -> Release:
        """Return the latest release, or an empty release 0 if nothing has been published."""

        def is_missing(number: int) -> bool:
            return not self._release_file(number).exists()

        # Release numbers are contiguous, so exponential search avoids listing a long history.
        upper_bound = next(filter(is_missing, (2**power for power in count())))
        latest_number = bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            self.release(latest_number) if latest_number else Release(self, 0, {}, {})
        )

    def release(self, number: int) -> Release:
        return Release(
            self, number, **json.loads(self._release_file(number).read_text())
        )

    def draft(self, job: str | None = None) -> "Draft":
        """Start a draft of the next release.

        A job that tracks its progress in the store passes its name as ``job``, which guards against
        picking up another job's state.
        """
        base = self.current()
        if job and base.notes.get("job", job) != job:
            raise ValueError(
                f"{self.root} belongs to the {base.notes['job']} job, not to {job}"
            )
        return Draft(self, base, {"job": job} if job else {})

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite one table with ``df``, publish it, and return the stored table."""
        draft = self.draft()
        stored_df = draft.replace(name, df, partition_by, order=order)
        draft.publish()
        return stored_df

    def read_entry(self, name: str, entry: dict, salvage: bool = False) -> DataFrame:
        """Read the parts listed in ``entry``. For a keyed table, return the latest row per key.

        With ``salvage``, skip missing or corrupt files instead of failing.
        """
        schema = StructType.fromJson(entry["schema"])
        key = entry["key"]
        parts = entry["parts"]
        columns = schema.fieldNames()
        reader = self.spark.read.schema(
            schema.add(TOMBSTONE_COLUMN, "boolean").add(PART_COLUMN, "string")
        )
        paths = [self.part_path(name, part) for part in parts]
        if salvage:
            reader = reader.options(ignoreCorruptFiles=True, ignoreMissingFiles=True)
            paths = [path for path in paths if Location(self.spark, path).exists()]
        if paths:
            reader = reader.option("basePath", f"{self.root}/{name}")
        df = reader.parquet(*paths)
        if key and len(parts) > 1:
            value_columns = [column for column in df.columns if column not in key]
            df = df.groupBy(*key).agg(
                *(
                    F.max_by(column, PART_COLUMN).alias(column)
                    for column in value_columns
                )
            )
            df = df.filter(F.isnull(TOMBSTONE_COLUMN))
        return df.select(*columns)

    def unused_folders(self, keep: int = 2) -> list[str]:
        """List the folders not referenced by the last ``keep`` releases, for manual cleanup.

        Folders started after the oldest retained release are excluded, as a job may still be writing
        to them. Streams that share a store commit out of order, so stop them before calling this.
        """
        if keep < 1:
            raise ValueError("the current release must be kept")
        latest = self.current()
        oldest_retained = max(latest.number - keep + 1, 1)
        releases = [
            self.release(number) for number in range(oldest_retained, latest.number + 1)
        ]
        referenced_parts = {
            part.partition("/")[0]
            for release in releases
            for entry in release.entries.values()
            for part in entry["parts"]
        }
        return [
            self.part_path(name, part)
            for name in latest
            for folder in Location(self.spark, f"{self.root}/{name}").names()
            if (part := folder.partition(f"{PART_COLUMN}=")[2])
            and part not in referenced_parts
            and int(part[:10]) <= oldest_retained
        ]

    def part_path(self, name: str, part: str) -> str:
        return f"{self.root}/{name}/{PART_COLUMN}={part}"

    def commit(self, base: Release, changes: dict[str, dict], notes: dict) -> Release:
        """Publish ``changes`` staged on top of ``base``, leaving all other tables unchanged."""
        with _PUBLISH_LOCK:
            latest = self.current()
            for name in changes:
                if latest.entries.get(name) != base.entries.get(name):
                    raise ConcurrentWriteError(
                        f"{name} changed in {self.root} during this job"
                    )
            manifest = {
                "entries": latest.entries | changes,
                "notes": latest.notes | notes,
            }
            self._release_file(latest.number + 1).create_text(json.dumps(manifest))
        log.info(
            "published release %d of %s: %s",
            latest.number + 1,
            self.root,
            sorted(changes),
        )
        return Release(self, latest.number + 1, **manifest)

    def _release_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.root}/_releases/{number:010d}.json")


class Draft:
    """Staged writes, invisible to readers until ``publish``. Each write returns its stored rows.

    ``order`` names the columns the input is already clustered by (see ``cluster_by_keys``).
    Rewrites preserve that order.
    """

    def __init__(self, store: Store, base: Release, notes: dict | None = None):
        self.store, self.base = store, base
        self._notes = notes or {}
        self._changes: dict[str, dict] = {}

    def entry(self, name: str) -> dict:
        """Return a table's manifest entry, including staged changes."""
        return {"order": [], "parts": []} | (self.base.entries | self._changes).get(
            name, {}
        )

    def table(self, name: str) -> DataFrame:
        """Read a table, including staged changes."""
        return self.store.read_entry(name, self.entry(name))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df``."""
        part = self._write(name, df, partition_by)
        return self._enter(
            name, _build_table_metadata(df, partition_by, key, order), [], part
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Append ``df`` to the table."""
        part = self._write(name, df, partition_by)
        return self._add(name, _build_table_metadata(df, partition_by, (), order), part)

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        sort_orders: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently."""
        return self._side_by_side(self.replace, tables, sort_orders or {})

    def append_all(
        self,
        tables: Mapping[str, DataFrame],
        sort_orders: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, DataFrame]:
        """Append to several tables concurrently."""
        return self._side_by_side(self.append, tables, sort_orders or {})

    def append_split(
        self,
        df: DataFrame,
        split_column: str,
        columns: Mapping[str, Sequence[str]],
        sort_orders: Mapping[str, Sequence[str]],
    ) -> dict[str, DataFrame]:
        """Append each row to the table named in its ``split_column``, using a single write."""
        spark, part = self.store.spark, self._new_part()
        staging_dir = Location(spark, self.store.part_path("_splits", part))
        df.write.partitionBy(split_column).parquet(staging_dir.path)

        def attach_partition(name: str) -> DataFrame:
            partition_dir = staging_dir / f"{split_column}={name}"
            partition_dir.make_folder()
            partition_dir.move_to(Location(spark, self.store.part_path(name, part)))
            return self._add(
                name,
                _build_table_metadata(
                    df.select(*columns[name]), order=sort_orders[name]
                ),
                part,
            )

        return map_concurrently(spark, columns, attach_partition)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        deleted_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, without rewriting the other rows.

        Rows matching ``deleted_keys`` are deleted. Those keys must not also appear in ``df``.
        """
        metadata = _build_table_metadata(df, key=key)
        existing_parts = self.entry(name)["parts"]
        if deleted_keys is not None:
            tombstones = deleted_keys.select(*key, F.lit(True).alias(TOMBSTONE_COLUMN))
            df = tombstones.unionByName(df, allowMissingColumns=True)
        written_df = self._enter(
            name, metadata, existing_parts, self._write(name, df, ())
        )
        if len(existing_parts) + 1 >= MAX_UPSERT_PARTS:
            self.replace(name, self.table(name), key=key)
        return written_df

    def swap(self, name: str, files: Collection[str], df: DataFrame) -> DataFrame:
        """Replace some of a table's files with ``df``. Paths in ``files`` start at the part ID."""
        entry = self.entry(name)
        replaced_files = set(files)
        affected_dirs = {
            str(folder)
            for file in replaced_files
            for folder in PurePosixPath(file).parents
        }

        def list_retained(path: str) -> list[str]:
            if path not in affected_dirs:
                return [] if path in replaced_files else [path]
            children = Location(
                self.store.spark, self.store.part_path(name, path)
            ).names()
            return [
                p
                for child in children
                if child[0] not in "._"
                for p in list_retained(f"{path}/{child}")
            ]

        part = self._write(name, df, entry["partition_by"], PATCH_SUFFIX)
        return self._enter(
            name,
            entry,
            [p for path in entry["parts"] for p in list_retained(path)],
            part,
        )

    def new_folder(self, name: str) -> str:
        """Return an unused path in the store for a non-table artifact, such as a model."""
        return self.store.part_path(name, self._new_part())

    def publish(self, **notes: int | str | None) -> Release:
        """Commit all staged writes atomically. A draft without writes creates no release."""
        if not self._changes:
            return self.base
        return self.store.commit(self.base, self._changes, self._notes | notes)

    def _side_by_side(
        self, write_fn, tables: Mapping[str, DataFrame], sort_orders: Mapping
    ) -> dict:
        return map_concurrently(
            self.store.spark,
            tables,
            lambda name: write_fn(name, tables[name], order=sort_orders.get(name, ())),
        )

    def _new_part(self) -> str:
        """Generate a part ID that sorts after all published part IDs."""
        return f"{self.base.number + 1:010d}-{uuid.uuid4().hex[:12]}"

    def _write(
        self, name: str, df: DataFrame, partition_by: Sequence[str], suffix: str = ""
    ) -> str:
        if not re.fullmatch(r"[A-Za-z]\w*", name):
            raise ValueError(f"{name!r} is not a table name")
        part = self._new_part() + suffix
        df.write.partitionBy(*partition_by).parquet(self.store.part_path(name, part))
        return part

    def _enter(
        self, name: str, metadata: dict, existing_parts: list[str], part: str
    ) -> DataFrame:
        self._changes[name] = metadata | {"parts": [*existing_parts, part]}
        return self.store.read_entry(name, metadata | {"parts": [part]})

    def _add(self, name: str, metadata: dict, part: str) -> DataFrame:
        written_df = self._enter(name, metadata, self.entry(name)["parts"], part)
        parts = self.entry(name)["parts"]
        older_parts = parts[:-MAX_SMALL_PARTS]
        recent_parts = parts[-MAX_SMALL_PARTS:]

        def is_compactable(path: str) -> bool:
            folder = Location(self.store.spark, self.store.part_path(name, path))
            return (
                "/" not in path
                and not path.endswith(PATCH_SUFFIX)
                and folder.size() < SMALL_PART_BYTES
            )

        if len(recent_parts) == MAX_SMALL_PARTS and all(
            map(is_compactable, reversed(recent_parts))
        ):
            df = self.store.read_entry(name, metadata | {"parts": recent_parts})
            df = cluster_by_keys(df, *metadata["order"]) if metadata["order"] else df
            self._enter(
                name,
                metadata,
                older_parts,
                self._write(name, df, metadata["partition_by"]),
            )
        return written_df


def _build_table_metadata(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    key: Sequence[str] = (),
    order: Sequence[str] = (),
) -> dict:
    layout = {
        "partition_by": list(partition_by),
        "key": list(key),
        "order": list(order),
    }
    return {"schema": df.schema.jsonValue(), **layout}
