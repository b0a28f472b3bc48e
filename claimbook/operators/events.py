"""Aggregations over process events. Rows with the same event_id are duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.operators.skew import Timeline, skew_join

SECONDS_PER_DAY = 86_400

# An event is late if it is recorded more than this many days after it occurred.
LATE_AFTER_DAYS = 30


def process_status(events: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the first event timestamp and latest event of each process. Supports streaming."""
    latest_event = F.max(F.struct("event_ts", "event_id", "event_type_id"))
    return (
        events.dropna(subset=["process_id", "event_ts"])
        .groupBy(*scope, "process_id")
        .agg(F.min("event_ts").alias("first_event_ts"), latest_event.alias("latest"))
        .selectExpr(
            *scope,
            "process_id",
            "first_event_ts",
            "latest.event_id AS last_event_id",
            "latest.event_ts AS last_event_ts",
            "latest.event_type_id AS last_event_type_id",
        )
    )


def monthly_counts(events: DataFrame) -> DataFrame:
    """Count total and late events by month and type after deduplication. Supports streaming."""
    is_late = F.expr(f"recorded_at > event_ts + INTERVAL {LATE_AFTER_DAYS} DAYS")
    return (
        events.dropna(subset=["event_ts", "event_type_id"])
        .select(
            "event_id",
            F.trunc(F.col("event_ts").cast("date"), "month").alias("month_start"),
            "event_type_id",
            is_late.alias("is_late"),
        )
        .dropDuplicates(["event_id"])
        .groupBy("month_start", "event_type_id")
        .agg(
            F.count("*").alias("event_count"), F.count_if("is_late").alias("late_count")
        )
    )


def transition_times(events: DataFrame) -> DataFrame:
    """Compute exact wait statistics in days per pair of consecutive event types in a process."""
    columns = ["process_id", "event_ts", "event_id", "event_type_id"]
    timeline = Timeline(["process_id"], ["event_ts", "event_id"])
    with_previous = timeline.last_before(
        timeline.slice(events.select(*columns).dropna().distinct()),
        previous=F.struct("event_type_id", "event_ts"),
    )
    wait_times = with_previous.filter("previous IS NOT NULL").selectExpr(
        "previous.event_type_id AS from_type_id",
        "event_type_id AS to_type_id",
        f"double(cast(event_ts - previous.event_ts AS decimal(20, 6))) / {SECONDS_PER_DAY} AS days",
    )
    return _summarize_wait_times(wait_times, ["from_type_id", "to_type_id"])


def _summarize_wait_times(wait_times: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute the count, mean, median and maximum of the wait times in each group.

    The median uses cumulative counts of the distinct wait times, so no task holds an entire group.
    """
    timeline = Timeline(group_keys, ["days"])
    value_counts = timeline.slice(
        wait_times.groupBy(*group_keys, "days").agg(F.count("*").alias("n"))
    )
    summary = value_counts.groupBy(*group_keys).agg(
        F.sum("n").alias("transition_count"),
        F.expr("sum(days * n) / sum(n)").alias("mean_days"),
        F.max("days").alias("max_days"),
    )
    return (
        skew_join(
            timeline.sum_before(value_counts, shorter=F.col("n")), summary, group_keys
        )
        .filter(
            "2 * shorter <= transition_count AND transition_count <= 2 * (shorter + n)"
        )
        .groupBy(*group_keys, "transition_count", "max_days")
        .agg(F.max("mean_days").alias("mean_days"), F.avg("days").alias("median_days"))
        .select(*group_keys, "transition_count", "mean_days", "median_days", "max_days")
    )
