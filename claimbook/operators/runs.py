"""Polling history per source, based on raw payload bytes. Archives are not extracted here.

A run is *downloaded* if it received a body with an HTTP status below 300, and it *succeeded* if it
was also not interrupted. It is *changed* unless its payload matches that of the source's previous
successful run.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.scalars import digest, total
from claimbook.operators.skew import SLICE_COLUMN, Timeline
from claimbook.storage.folders import checkpoint

RUN_ORDER = ("started_at", "run_id")
SOURCE_HISTORY = Timeline(["source_id"], RUN_ORDER)

# Polls are scheduled for Tuesday, Thursday and Saturday; Monday is 0.
POLLING_WEEKDAYS = (1, 3, 5)

# Limits for fetch_by_run_id: lookup rows to broadcast, and id ranges to push down to the scan.
MAX_BROADCAST_RUNS = 200_000
MAX_ID_RANGES = 32


def is_downloaded() -> Column:
    return F.expr("(http_status < 300) IS TRUE AND payload IS NOT NULL")


def build_run_log(runs: DataFrame) -> DataFrame:
    """Replace each run's payload with its digest and size so later steps never shuffle payloads."""
    return runs.select(
        "run_id",
        "source_id",
        "started_at",
        "http_status",
        F.when(is_downloaded(), digest("payload")).alias("sha256"),
        F.when(is_downloaded(), F.octet_length("payload").cast("bigint")).alias(
            "size_bytes"
        ),
        (is_downloaded() & ~F.col("interrupted")).alias("succeeded"),
    )


def fetch_by_run_id(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join a table with large rows, such as payloads, to the narrow ``lookup_df`` on ``run_id``.

    Range predicates on the requested ids are pushed down to the scan, so cost scales with the
    number of ids rather than the length of the history. If there are too many to broadcast, only
    rows between the minimum and maximum id are shuffled. ``lookup_df`` is read twice.
    """
    ids = (
        lookup_df.select("run_id")
        .limit(MAX_BROADCAST_RUNS + 1)
        .toArrow()["run_id"]
        .to_numpy()
    )
    if len(ids) > MAX_BROADCAST_RUNS:
        id_ranges = [lookup_df.agg(F.min("run_id"), F.max("run_id")).first()]
    else:
        lookup_df, ids = F.broadcast(lookup_df), np.unique(ids)
        widest_gaps = np.diff(ids.astype(float)).argsort()[1 - MAX_ID_RANGES :]
        id_ranges = [
            id_range
            for id_range in np.split(ids, np.sort(widest_gaps) + 1)
            if len(id_range)
        ]
    predicate = " OR ".join(
        f"run_id >= {id_range[0]}L AND run_id <= {id_range[-1]}L"
        for id_range in id_ranges
    )
    return df.filter(predicate or "false").join(lookup_df, "run_id")


def get_latest_runs(runs: DataFrame, keys: Sequence[str] = ("source_id",)) -> DataFrame:
    """Return the latest run for each value of ``keys``."""
    latest = F.max_by(F.struct(*runs.columns), F.struct(*RUN_ORDER)).alias("latest")
    return runs.groupBy(*keys).agg(latest).select("latest.*")


def detect_changes(runs: DataFrame, existing_log: DataFrame | None = None) -> DataFrame:
    """Return the run log with ``previous_run_id``, ``changed`` and the run storing the payload.

    ``existing_log`` is this function's output for earlier runs. Those runs serve as comparison
    baselines and ``payload_run_id`` targets, and are never re-evaluated.
    """
    run_log = checkpoint(build_run_log(runs))
    history = run_log.selectExpr(
        "*", "true AS is_new", "bigint(NULL) AS payload_run_id"
    )
    if existing_log is not None:
        baseline_runs = existing_log.filter("succeeded").withColumn(
            "is_new", F.lit(False)
        )
        history = history.unionByName(baseline_runs.select(*history.columns))
    compared = SOURCE_HISTORY.last_before(
        SOURCE_HISTORY.slice(history),
        previous=F.expr("if(succeeded, struct(run_id, sha256), NULL)"),
    ).withColumn("changed", F.expr("sha256 != coalesce(previous.sha256, '')"))
    payload_run_sql = "CASE WHEN NOT is_new THEN payload_run_id WHEN succeeded AND changed THEN run_id END"
    return (
        SOURCE_HISTORY.last_before(compared, holder=F.expr(payload_run_sql))
        .filter("is_new")
        .drop(SLICE_COLUMN)
        .selectExpr(
            *run_log.columns,
            "previous.run_id AS previous_run_id",
            "previous.sha256 AS previous_sha256",
            "changed",
            "CASE WHEN changed THEN run_id WHEN NOT changed THEN holder END AS payload_run_id",
        )
    )


def retention(manifest: DataFrame, cutoff: date) -> DataFrame:
    """Count the retained runs that reference each stored archive and flag whether it can expire.

    Successful runs on or after ``cutoff`` are retained, as is each source's latest successful run.
    """
    successful_runs = manifest.filter("succeeded").select(
        "source_id", *RUN_ORDER, "payload_run_id"
    )
    is_recent = F.col("started_at").cast("date") >= F.lit(cutoff)
    reference_counts = (
        successful_runs.filter(is_recent)
        .unionByName(get_latest_runs(successful_runs).filter(~is_recent))
        .groupBy(F.col("payload_run_id").alias("run_id"))
        .agg(F.count("*").alias("needs"))
    )
    return (
        manifest.filter("changed")
        .join(reference_counts, "run_id", "left")
        .selectExpr(
            "run_id",
            "source_id",
            "size_bytes",
            "zeroifnull(needs) AS needed_by",
            "needs IS NULL AS can_expire",
        )
    )


def summarize_freshness(
    manifest: DataFrame, weekdays: Sequence[int] = POLLING_WEEKDAYS
) -> DataFrame:
    """Summarize each source's failures, missed days, last change and deduplication savings."""
    run_date = F.col("started_at").cast("date")
    succeeded = F.col("succeeded")
    changed = F.col("changed")

    def is_polling_day(day: Column) -> Column:
        return F.weekday(day).isin(*weekdays)

    num_polling_days, last_run_date = manifest.agg(
        F.size(F.filter(F.sequence(F.min(run_date), F.max(run_date)), is_polling_day)),
        F.max(run_date),
    ).first()
    last_changed = F.max(F.when(succeeded & changed, run_date))
    return manifest.groupBy("source_id").agg(
        F.count("*").alias("run_count"),
        F.count_if(~succeeded).alias("failed_runs"),
        (
            F.lit(num_polling_days)
            - F.count_distinct(F.when(succeeded & is_polling_day(run_date), run_date))
        ).alias("missed_days"),
        F.max(F.when(succeeded, run_date)).alias("last_checked"),
        last_changed.alias("last_changed"),
        F.datediff(F.lit(last_run_date), last_changed).alias("days_unchanged"),
        total(F.when(succeeded & ~changed, F.col("size_bytes"))).alias("bytes_saved"),
    )
