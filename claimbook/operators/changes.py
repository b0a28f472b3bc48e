"""Change detection between consecutive loads of a source.

Each row takes part in two comparisons: as new in its own load and as old in the next. A single
aggregation then compares all loads of all sources, with no loop over runs and no self-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.scalars import digest, total
from claimbook.operators.loads import LOAD_SCOPE, Loads
from claimbook.operators.registry import get_process_records
from claimbook.operators.runs import RUN_ORDER, get_latest_runs
from claimbook.operators.skew import SLICE_COLUMN, Timeline, skew_join
from claimbook.schemas import LAYERS
from claimbook.storage.folders import checkpoint

PROCESS_KEY = ["source_id", "process_id"]

# Process record columns that are tracked for changes.
STATE_COLUMNS = ("active_flag", "request_type_id", "phase_id")


def align_for_comparison(df: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Emit each row under the ``run_id`` of every load it is compared in, and add ``is_new``."""
    sides = load_runs.selectExpr(
        "stack(2, run_id, true, previous_load_id, false) AS (rows_of, is_new)",
        "source_id",
        *RUN_ORDER,
    )
    df = df.drop("source_id").withColumnRenamed("run_id", "rows_of")
    return skew_join(df, sides, ["rows_of"], "inner")


def before_after_counts() -> list[Column]:
    """Return the ``before`` and ``after`` count aggregates for ``align_for_comparison`` output."""
    return [
        F.count_if(~F.col("is_new")).alias("before"),
        F.count_if("is_new").alias("after"),
    ]


def diff_layers(loads: Loads) -> DataFrame:
    """Count added, removed and unchanged records per load and layer, comparing fields as text."""
    records = loads.records_of(*LAYERS).select("run_id", "layer_name", "fields")
    counts = (
        align_for_comparison(
            records.withColumn("fields", digest(F.to_json("fields"))), loads.runs
        )
        .groupBy("run_id", "layer_name", "fields")
        .agg(*before_after_counts())
        .groupBy("run_id", "layer_name")
        .agg(
            F.sum("before").alias("before"),
            F.sum("after").alias("after"),
            F.sum(F.least("before", "after")).alias("both"),
        )
    )
    return (
        loads.runs.withColumn("layer_name", F.explode(F.lit(list(LAYERS))))
        .join(counts, ["run_id", "layer_name"], "left")
        .selectExpr(
            "run_id",
            "layer_name",
            "source_id",
            "previous_load_id AS previous_run_id",
            "zeroifnull(after - both) AS rows_added",
            "zeroifnull(before - both) AS rows_removed",
            "zeroifnull(both) AS rows_same",
        )
    )


def get_map_content(retained_features: DataFrame) -> DataFrame:
    """Return the area and shape hash of each load's retained features that have a process ID."""
    process_features = retained_features.filter("process_id IS NOT NULL")
    return process_features.select(
        *LOAD_SCOPE, "process_id", "area_ha", digest("shape").alias("shape_sha256")
    )


def detect_map_changes(map_content: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Return the processes added, removed or changed per load, given ``get_map_content`` output."""
    sides = ("before", "after")
    return (
        align_for_comparison(map_content, load_runs)
        .groupBy(*LOAD_SCOPE, "process_id", "area_ha", "shape_sha256")
        .agg(*before_after_counts())
        .groupBy(*LOAD_SCOPE, "process_id")
        .agg(
            F.expr("bool_or(before != after)").alias("differs"),
            *(F.sum(side).alias(f"features_{side}") for side in sides),
            *(
                total(F.expr(f"nullif({side}, 0) * area_ha")).alias(f"area_{side}_ha")
                for side in sides
            ),
        )
        .filter("differs")
        .selectExpr(
            "run_id",
            "process_id",
            "source_id",
            "CASE WHEN features_before = 0 THEN 'added' WHEN features_after = 0 THEN 'removed'"
            " ELSE 'changed' END AS change_kind",
            *(f"features_{side}" for side in sides),
            *(f"area_{side}_ha" for side in sides),
        )
    )


def registry_states(loads: Loads) -> DataFrame:
    """Return the tracked columns of every process in every load."""
    records = get_process_records(loads.layer("process_registry"), LOAD_SCOPE)
    return records.select(*LOAD_SCOPE, "process_id", *STATE_COLUMNS)


def detect_registry_changes(states: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Return the processes whose ``state`` changed in each load. A null state marks a deletion."""
    state = F.struct(*STATE_COLUMNS)
    is_new = F.col("is_new")
    return (
        align_for_comparison(states, load_runs)
        .groupBy(*PROCESS_KEY, *RUN_ORDER)
        .agg(
            F.max(F.when(is_new, state)).alias("state"),
            F.max(F.when(~is_new, state)).alias("old"),
        )
        .filter("state IS DISTINCT FROM old")
        .drop("old")
    )


def merge_changes(changes: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Build the rows to upsert into the current registry for the processes in ``changes``."""
    sort_key = F.struct(*RUN_ORDER)
    is_present = F.isnotnull("state")
    summary = changes.groupBy(*PROCESS_KEY).agg(
        F.max_by("state", F.when(is_present, sort_key)).alias("state"),
        F.max_by(~is_present, sort_key).alias("is_deleted"),
        F.min_by("run_id", sort_key).alias("first_run_id"),
        F.max_by("run_id", sort_key).alias("last_change_run_id"),
        F.count("*").alias("change_count"),
    )
    if existing is not None:
        old = F.struct(
            F.struct(*STATE_COLUMNS).alias("state"), "first_run_id", "change_count"
        ).alias("old")
        summary = summary.join(
            existing.select(*PROCESS_KEY, old), PROCESS_KEY, "left"
        ).withColumns(
            {
                "state": F.coalesce("state", "old.state"),
                "first_run_id": F.coalesce("old.first_run_id", "first_run_id"),
                "change_count": F.col("change_count")
                + F.zeroifnull("old.change_count"),
            }
        )
    return summary.select(
        *PROCESS_KEY,
        "state.*",
        "is_deleted",
        "first_run_id",
        "last_change_run_id",
        "change_count",
    )


def build_history_updates(changes: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return only the SCD Type 2 history rows that ``changes`` opens or closes."""
    changes = checkpoint(changes)
    if existing is not None:
        open_versions = existing.filter("end_cause IS NULL").select(
            *PROCESS_KEY,
            F.col("valid_from").alias("started_at"),
            F.col("from_run_id").alias("run_id"),
            F.struct(*STATE_COLUMNS).alias("state"),
        )
        changed_keys = changes.select(*PROCESS_KEY).distinct()
        changes = changes.unionByName(open_versions.join(changed_keys, PROCESS_KEY))
    timeline = Timeline(PROCESS_KEY, RUN_ORDER)
    sliced = timeline.slice(changes)
    version = F.struct(*RUN_ORDER, "state")
    closed_versions = timeline.last_before(sliced, opening=version).selectExpr(
        *PROCESS_KEY,
        "opening",
        "started_at AS valid_to",
        "if(state IS NULL, 'removed', 'changed') AS end_cause",
    )
    latest_versions = get_latest_runs(sliced.drop(SLICE_COLUMN), PROCESS_KEY).select(
        *PROCESS_KEY, version.alias("opening")
    )
    return (
        closed_versions.unionByName(latest_versions, allowMissingColumns=True)
        .filter("opening.state IS NOT NULL")
        .selectExpr(
            *PROCESS_KEY,
            "opening.run_id AS from_run_id",
            "opening.state.*",
            "opening.started_at AS valid_from",
            "valid_to",
            "end_cause",
        )
    )
