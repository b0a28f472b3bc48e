"""Tests for versioned tables, table maintenance, text exports and the database connection."""

import json
from itertools import combinations
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from claimbook.schemas import LAYERS
from claimbook.sources.tables import TableFolder
from claimbook.storage import store as stores
from claimbook.storage import upkeep
from claimbook.storage.folders import scratch_folder
from claimbook.storage.store import ConcurrentWriteError, Store
from tests.support import plain, shapes
from tests.support.archives import csv_bytes
from tests.support.tables import assert_same_rows, settings, collect_tuples
from tests.support.work import measured_work


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "a store")


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert scratch_folder(spark, "x") != scratch_folder(spark, "x")


def test_draft_is_isolated_until_published_and_old_releases_stay_readable(spark, store):
    old_df = store.replace("a", spark.range(1))
    store.draft().append("a", spark.range(100))
    draft = store.draft()
    draft.append("a", spark.range(2))
    draft.replace("b", spark.range(0).withColumn("part", F.lit("01")), ["part"])
    assert {name: df.count() for name, df in store.current().items()} == {"a": 1}
    draft.publish()
    assert {name: df.count() for name, df in store.current().items()} == {
        "a": 3,
        "b": 0,
    }
    assert store.current()["b"].dtypes == [("id", "bigint"), ("part", "string")]
    assert old_df.count() == store.release(1)["a"].count() == 1


def test_unused_folders_lists_only_expired_and_abandoned_folders(spark, store):
    def get_data_folder(df):
        return unquote(df.inputFiles()[0]).removeprefix("file://").rpartition("/")[0]

    store.replace("constant", spark.range(1))
    expired_df = store.replace("a", spark.range(1))
    abandoned_df = store.draft().replace("a", spark.range(2))
    store.replace("a", spark.range(3))
    store.replace("a", spark.range(4))
    store.draft().replace("a", spark.range(5))
    assert sorted(store.unused_folders(keep=2)) == [
        get_data_folder(expired_df),
        get_data_folder(abandoned_df),
    ]


def test_concurrent_writes_conflict_only_on_same_table(spark, store):
    first = store.draft()
    second = store.draft()
    third = store.draft()
    for draft, name in zip((first, second, third), "aab"):
        draft.append(name, spark.range(1))
    first.publish()
    with pytest.raises(ConcurrentWriteError):
        second.publish()
    assert list(third.publish()) == ["a", "b"]


def test_rejects_path_traversal_in_table_name(spark, store):
    with pytest.raises(ValueError, match="not a table name"):
        store.replace("../up", spark.range(1))


def test_upserts_replace_by_key_and_are_periodically_compacted(
    spark, store, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_UPSERT_PARTS", 3)
    expected = {}
    for step in range(5):
        draft = store.draft()
        draft.upsert(
            "t", spark.range(step, step + 3).withColumn("step", F.lit(step)), ["id"]
        )
        expected |= dict.fromkeys(range(step, step + 3), step)
        release = draft.publish()
        assert_same_rows(release["t"], expected.items())
        assert len(release.entries["t"]["parts"]) < 3


def test_compaction_merges_files_and_preserves_rows(spark, store):
    df = spark.range(30_000, numPartitions=40).selectExpr(
        "id", "sha2(string(id), 256) AS text", "id % 2 AS half"
    )
    original_df = store.replace("t", df, ["half"])
    compacted_df = upkeep.compact(store, "t", target_bytes=400_000)
    file_sizes = [
        size for _, size in collect_tuples(upkeep.list_data_files(compacted_df))
    ]
    assert (
        len(original_df.inputFiles()) == 80
        and 5 <= len(file_sizes) <= 8
        and max(file_sizes) < 600_000
    )
    assert_same_rows(compacted_df, collect_tuples(original_df))


def test_compaction_skips_large_files_and_never_increases_file_count(spark, store):
    def create_partition_df(num_rows, num_files, partition_value):
        text_df = spark.range(num_rows, numPartitions=num_files).selectExpr(
            "sha2(string(id), 256) AS text"
        )
        return text_df.withColumn("half", F.lit(partition_value))

    draft = store.draft()
    large_files_df = draft.append(
        "t",
        create_partition_df(8_000, 4, "a b").union(create_partition_df(4_000, 2, "c%")),
        ["half"],
    )
    draft.append(
        "t",
        create_partition_df(50, 5, "a b").union(create_partition_df(10, 1, "c%")),
        ["half"],
    )
    original_df = draft.publish()["t"]
    compacted_df = upkeep.compact(store, "t", target_bytes=64_000)
    assert set(large_files_df.inputFiles()) < set(compacted_df.inputFiles())
    file_counts_df = (
        upkeep.list_data_files(compacted_df, "half").groupBy("half").count()
    )
    assert_same_rows(file_counts_df, [("a b", 5), ("c%", 3)])
    assert_same_rows(compacted_df, collect_tuples(original_df))
    upkeep.compact(store, "t", target_bytes=64_000)
    assert store.current().number == 2 and not store.unused_folders(keep=1)


def test_compaction_does_not_merge_across_large_file_in_sorted_table(spark, store):
    text_expr = "IF(id DIV 2000 = 2, sha2(string(id), 256), '') AS text"
    draft = store.draft()
    df = spark.range(10_000, numPartitions=5).selectExpr("id AS person_id", text_expr)
    draft.replace("t", df, order=["person_id"])
    draft.publish()
    compacted_df = upkeep.compact(store, "t", target_bytes=64_000)
    assert len(compacted_df.inputFiles()) == 3
    assert collect_tuples(upkeep.describe_key_layout({"t": compacted_df}, {})) == [
        ("t", 10_000, 0, "0", "9999", 0, 0)
    ]


def test_deleted_keys_stay_deleted_until_reinserted(spark, store):
    for num_upserts, num_deletes in [(4, 0), (0, 2), (1, 0)]:
        draft = store.draft()
        draft.upsert("t", spark.range(num_upserts), ["id"], spark.range(num_deletes))
        release = draft.publish()
    for df in (release["t"], upkeep.compact(store, "t")):
        assert_same_rows(df, [(0,), (2,), (3,)])


def test_clustering_writes_files_with_non_overlapping_key_ranges(
    scattered, awkward, store
):
    tables = TableFolder(scattered, awkward)
    probe_keys = {"process_id": "1/2000", "person_id": 1}
    for name in LAYERS:
        store.replace(name, tables[name].repartition(5))
    unclustered = store.current()
    clustered = upkeep.cluster_tables(store)

    def compute_expected_layout(release, name):
        key = "person_id" if name == "holders" else "process_id"
        keys_per_file = [
            pq.read_table(path, columns=[key])[key].to_pylist()
            for path in release[name].inputFiles()
        ]
        non_null_keys_per_file = list(
            filter(
                None,
                (
                    [value for value in keys if value is not None]
                    for keys in keys_per_file
                ),
            )
        )
        assert release is unclustered or all(
            keys == sorted(keys) for keys in non_null_keys_per_file
        )
        overlap_count = sum(
            min(a) < max(b) and min(b) < max(a)
            for a, b in combinations(non_null_keys_per_file, 2)
        )
        keys = sum(keys_per_file, [])
        key_bounds = (
            str(agg_fn(sum(non_null_keys_per_file, []))) for agg_fn in (min, max)
        )
        return (
            name,
            len(keys),
            keys.count(None),
            *key_bounds,
            keys.count(probe_keys[key]),
            overlap_count,
        )

    for release in (unclustered, clustered):
        expected = [compute_expected_layout(release, name) for name in LAYERS]
        assert_same_rows(upkeep.describe_key_layout(release, probe_keys), expected)
        assert all(bool(row[-1]) == (release is unclustered) for row in expected)
    for name in LAYERS:
        assert len(clustered[name].inputFiles()) > 1
        assert_same_rows(clustered[name], collect_tuples(tables[name]))


def test_describe_key_layout_does_not_shuffle_input_rows(spark, store):
    df = spark.range(200_000, numPartitions=1).selectExpr("nullif(id, 7) AS person_id")
    tables = {"t": store.replace("t", df)}
    with measured_work(spark) as metrics:
        layout = collect_tuples(upkeep.describe_key_layout(tables, {"person_id": 1}))
    assert layout == [("t", 200_000, 1, "0", "199999", 1, 0)]
    assert metrics.shuffled < 50_000


def test_detects_out_of_order_keys_per_scope_within_and_across_batches(spark, store):
    # Sources are interleaved. Keys decrease within a batch for source 1, across batches for source 2.
    key_expr = """CASE WHEN id % 4 = 3 OR id % 1000 = 500 THEN NULL WHEN id = 50005 THEN 1
        WHEN id % 4 = 2 THEN id % 100000 ELSE id END AS person_id"""
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "id % 4 AS source_id", key_expr
    )
    tables = {"t": store.replace("t", df)}
    scopes_df = spark.range(5).toDF("source_id")
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"}
    with settings(spark, arrow_conf), measured_work(spark) as metrics:
        layout = sorted(
            collect_tuples(upkeep.describe_scoped_key_layout(tables, scopes_df))
        )
    assert layout == [
        (0, "t", 50_000, 200, "0", "199996", 0, 0),
        (1, "t", 50_000, 0, "1", "199997", 1, 0),
        (2, "t", 50_000, 0, "2", "99998", 1, 0),
        (3, "t", 50_000, 50_000, None, None, 0, 0),
        (4, "t", 0, 0, None, None, 0, 0),
    ]
    assert metrics.shuffled < 50_000


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_reading_text_exports_enforces_column_types(spark, tmp_path, file_format):
    def write_and_read(*rows):
        columns = sorted(LAYERS["available_areas"])
        json_lines = "\n".join(
            json.dumps(dict.fromkeys(columns) | row) for row in rows
        ).encode()
        content = csv_bytes(columns, rows) if file_format == "csv" else json_lines
        (tmp_path / f"available_areas.{file_format}").write_bytes(content)
        return collect_tuples(
            TableFolder(spark, tmp_path, file_format)["available_areas"].select(
                *LAYERS["available_areas"]
            )
        )

    rows = [
        {
            "fid": 1,
            "area_ha": 2.5,
            "process_id": ' a,"b"\n',
            "shape": shapes.KNOWN_SHAPES["square"][0],
        },
        {"fid": 2, "shape": "?"},
    ]
    assert write_and_read(*rows) == [
        (1, None, 2.5, ' a,"b"\n', shapes.known("square")),
        (2, None, None, None, b"?"),
    ]
    with pytest.raises(Exception, match="available_areas.auction_round is no int: 1.5"):
        write_and_read({"fid": 1, "auction_round": 1.5})
