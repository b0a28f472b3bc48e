"""Test that approximate statistics stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from claimbook.operators.statistics import (
    estimate_distinct_counts,
    find_frequent_values,
    monthly_process_sketches,
    estimate_processes_between,
    estimate_processes_by_period,
)
from claimbook.plans import statistics
from claimbook.schemas import AREA_LAYERS, LAYERS
from claimbook.storage.store import Store
from tests.support.tables import read_rows, collect_tuples


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_approx_distinct_counts(spark, folder):
    expected = {}
    for table in LAYERS:
        rows = read_rows(folder, table)
        for column in LAYERS[table].keys() - {"shape"}:
            values = [row[column] for row in rows]
            expected[table, column] = (
                len(values),
                values.count(None),
                approx_count(len(set(values) - {None})),
            )
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(statistics.approx_distinct_statistics(spark, folder))
    } == expected


def test_area_percentiles(spark, folder):
    rows = sorted(collect_tuples(statistics.approx_area_histogram(spark, folder)))
    assert [row[:2] for row in rows] == [
        (layer_no, n) for layer_no in range(3) for n in range(101)
    ]
    for layer_no, layer in enumerate(AREA_LAYERS):
        areas = [
            row["area_ha"]
            for row in read_rows(folder, layer)
            if row["area_ha"] is not None
        ]
        values = list(filter(math.isfinite, areas))
        bounds = [
            bound
            for n, _, count, bound in rows
            if (n, count) == (layer_no, len(values))
        ]
        assert bounds == sorted(bounds) and (bounds[0], bounds[100]) == (
            min(values),
            max(values),
        )
        for percentile, bound in enumerate(bounds):
            assert bound in values
            assert (
                sum(value < bound for value in values)
                <= (percentile + 0.5) / 100 * len(values) + 1
            )
            assert (
                sum(value <= bound for value in values)
                >= (percentile - 0.5) / 100 * len(values) - 1
            )


def test_frequent_keys(spark, folder):
    estimates = {
        row[:3]: row[3:]
        for row in collect_tuples(statistics.approx_frequent_keys(spark, folder))
    }
    for table, columns in statistics.KEY_COLUMNS.items():
        for column in columns:
            counts = Counter(
                str(row[column])
                for row in read_rows(folder, table)
                if row[column] is not None
            )
            non_null_count = counts.total()
            for value, count in counts.items():
                if estimate := estimates.pop((table, column, value), None):
                    assert count >= non_null_count / 200 and estimate == (
                        non_null_count,
                        pytest.approx(count, abs=non_null_count / 200),
                    )
                else:
                    assert count < non_null_count / 100
    assert not estimates


def test_processes_by_period(spark, folder, tmp_path):
    ids_by_period = {}
    for event in read_rows(folder, "process_events"):
        if event["process_id"] is not None and (event_ts := event["event_ts"]):
            for period in (f"{event_ts:%Y-%m}", f"{event_ts:%Y}", "all"):
                ids_by_period.setdefault(period, []).append(event["process_id"])
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(
            statistics.approx_processes_by_period(spark, folder, tmp_path)
        )
    }
    assert actual == {
        name: (len(ids), approx_count(len(set(ids))))
        for name, ids in ids_by_period.items()
    }
    sketches_df = Store(spark, tmp_path).current()["monthly_process_sketches"]
    ids = ids_by_period["2001"] + ids_by_period["2002"]
    assert collect_tuples(
        estimate_processes_between(sketches_df, "2001-01", "2002-12")
    ) == [(len(ids), approx_count(len(set(ids))))]


def test_sketches_stay_accurate_at_high_cardinality(spark):
    df = spark.range(400_000).selectExpr(
        "if(id % 100 = 0, 'hot', string(id)) AS process_id",
        "id div 4 AS municipality_id",
        "TIMESTAMP_NTZ '2020-01-01' AS event_ts",
    )
    tables = {"process_municipalities": df}
    assert [
        row[-1] for row in collect_tuples(estimate_distinct_counts(tables, tables))
    ] == [approx_count(396_001), approx_count(100_000)]
    frequent_values = collect_tuples(
        find_frequent_values(tables, {"process_municipalities": ["process_id"]}, 0.01)
    )
    assert [row[2:] for row in frequent_values] == [
        ("hot", 400_000, pytest.approx(4_000, abs=1_000))
    ]
    estimates, estimates_with_duplicates = (
        {
            row[-1]
            for row in collect_tuples(
                estimate_processes_by_period(monthly_process_sketches(events_df))
            )
        }
        for events_df in (df, df.union(df).repartition(3))
    )
    assert estimates == estimates_with_duplicates and list(estimates) == [
        approx_count(396_001)
    ]
