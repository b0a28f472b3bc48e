"""Test that skewed keys are spread across tasks and results are independent of partitioning."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from claimbook.operators import cleaning, marts
from claimbook.operators.skew import (
    SLICE_COLUMN,
    Timeline,
    cluster_by_keys,
    skew_join,
    skew_join_and_cluster,
    top_n_per_group,
)
from claimbook.plans import all_plans, sql
from claimbook.sources.tables import TableFolder
from claimbook.storage.folders import checkpoint_as_parquet
from claimbook.streaming.features import filter_by_live_process
from tests.support import plain
from tests.support.tables import assert_same_rows, run_sql, settings, collect_tuples
from tests.support.work import get_final_plan, measured_work, count_shuffles_with_column


def create_skewed_dataframe(spark):
    return spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(scattered):
    skewed_df = create_skewed_dataframe(scattered)
    max_ids_df = skewed_df.groupBy("key").agg(F.max("id").alias("top"))
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(scattered, skew_conf):
        plans = [
            get_final_plan(
                joined_df.groupBy("key").agg(F.sum(F.col("top") - F.col("id")))
            )
            for joined_df in (
                skewed_df.join(max_ids_df, "key", "left"),
                skew_join(skewed_df, max_ids_df, ["key"]),
            )
        ]
    assert ["skew=true" in plan for plan in plans] == [False, True]


def test_slicing_and_clustering_split_hot_key(scattered):
    sliced_df = Timeline(["key"], ["id"]).slice(create_skewed_dataframe(scattered))
    clustered_df = cluster_by_keys(
        create_skewed_dataframe(scattered), "key"
    ).withColumn(SLICE_COLUMN, F.spark_partition_id())
    for df in (sliced_df, clustered_df):
        assert (
            max(count for _, count in collect_tuples(df.groupBy(SLICE_COLUMN).count()))
            < 13_000
        )


def test_top_n_per_group_applies_partial_limit_before_shuffle(scattered):
    assert "Partial" in get_final_plan(
        top_n_per_group(create_skewed_dataframe(scattered), ["key"], ["id"], 3, "rank")
    )


def test_running_aggregates_carry_across_slices(scattered):
    rng = Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "z", None]), n, n if n % 211 == 5 else None)
        for n in range(900)
    ]
    timeline = Timeline(["key"], ["n"])
    sliced_df = timeline.slice(
        scattered.createDataFrame(rows, "key string, n int, value int")
    )
    actual_df = timeline.sum_before(
        timeline.last_before(sliced_df, last=F.col("value")), sum=F.col("value")
    )
    expected = []
    for group_rows in plain.group_by(rows, lambda row: row[0]).values():
        values = [None, *(value for *_, value in group_rows)]
        last_values, running_sums = (
            accumulate(values, lambda acc, x: x or acc),
            accumulate(v or 0 for v in values),
        )
        expected += [
            (*row, last, total)
            for row, last, total in zip(group_rows, last_values, running_sums)
        ]
    assert_same_rows(actual_df.drop(SLICE_COLUMN), expected)


@pytest.mark.parametrize(
    "name",
    [
        "union_layers",
        "snapshot_intake",
        "event_transition_times",
        "holder_at_event",
        "top_holders_by_state",
    ],
)
def test_order_dependent_queries_are_independent_of_partitioning(
    scattered, awkward, name
):
    assert_same_rows(
        all_plans()[name](scattered, awkward),
        run_sql(awkward, sql.build_statement(name))[1],
    )


@pytest.mark.parametrize(
    "name", ["surrogate_ids", "holder_at_event", "holder_networks"]
)
def test_results_are_unchanged_after_shuffle_file_loss(scattered, awkward, name):
    result_df = all_plans()[name](scattered, awkward)
    expected = result_df.collect()
    spark_env = scattered._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), expected)


def test_cleaning_decodes_and_repairs_once_without_single_partition_shuffle(
    scattered, awkward
):
    plan = get_final_plan(
        cleaning.clean(TableFolder(scattered, awkward)).filter(cleaning.has_surface())
    )
    assert plan.count("ArrowEvalPython") == 2
    assert not any(
        keyword in plan for keyword in ("SinglePartition", "SortAggregate", "Window")
    )


def test_skew_join_and_cluster_does_not_shuffle_large_value_per_row(scattered):
    large_value = Random(1).randbytes(50_000).hex()
    lookup_df = scattered.createDataFrame(
        [(0, large_value), (1, None), (-5, "unused")], ["key", "names"]
    )
    with measured_work(scattered) as metrics:
        joined_df = skew_join_and_cluster(
            create_skewed_dataframe(scattered), lookup_df, ["key"], ["id"]
        )
        rows = collect_tuples(
            joined_df.selectExpr("key", "octet_length(names)", "spark_partition_id()")
        )
    assert metrics.shuffled < 5_000_000
    assert [row[:2] for row in rows] == [(0, 100_000)] * 20_000 + [
        (key, None) for key in range(60_000) if key % 3
    ]
    assert max(map(len, plain.group_by(rows, lambda row: row[2]).values())) < 13_000


def test_live_process_filter_spreads_hot_and_null_keys_across_partitions(scattered):
    features_df = scattered.range(60_000, numPartitions=16).selectExpr(
        "0 AS layer_no",
        "id AS fid",
        "element_at(array('hot', NULL, string(id)), int(id % 3) + 1)",
    )
    live_processes_df = scattered.createDataFrame([("hot",), ("2",)], ["process_id"])
    with settings(scattered, {"spark.sql.adaptive.enabled": "false"}):
        filtered_df = filter_by_live_process(
            features_df.toDF("layer_no", "fid", "process_id"), live_processes_df
        )
        partition_sizes = [
            size
            for _, size in collect_tuples(
                filtered_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 40_001 and max(partition_sizes) < 8_000


def test_event_deduplication_reuses_sort_shuffle(scattered, awkward):
    assert (
        count_shuffles_with_column(
            marts.process_event_mart(TableFolder(scattered, awkward)), "remark"
        )
        == 2
    )


def test_map_mart_shuffles_shapes_once_without_full_outer_join(scattered, awkward):
    tables = TableFolder(scattered, awkward)
    mart_df = marts.active_map_mart(
        tables, checkpoint_as_parquet(cleaning.clean(tables), "clean")
    )
    assert count_shuffles_with_column(
        mart_df, "shape"
    ) == 1 and "FullOuter" not in get_final_plan(mart_df)


def test_assign_object_ids_shuffles_shapes_once(scattered):
    rows = [(fid % 3, fid, Random(fid).randbytes(10_000)) for fid in range(300)]
    features_df = scattered.createDataFrame(
        rows, "layer_no int, fid long, shape binary"
    )
    with measured_work(scattered) as metrics:
        assert len(collect_tuples(cleaning.assign_object_ids(features_df))) == 300
    assert 3_000_000 < metrics.shuffled < 3_500_000
