"""Track defects across the loads of a source. A defect is a check that a process fails."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.operators.audits import audit_report
from claimbook.operators.changes import align_for_comparison, before_after_counts
from claimbook.operators.loads import LOAD_SCOPE, Loads
from claimbook.operators.runs import RUN_ORDER
from claimbook.operators.skew import Timeline, skew_join

# A null process ID is treated as a regular key value here.
DEFECT_KEY = ["source_id", "check_name", "process_id"]


def audit_loads(loads: Loads) -> DataFrame:
    """Return each load's findings, plus a row with null ``check_name`` per process with features."""
    features = loads.features()
    findings = audit_report(features, loads.layer("process_registry"), LOAD_SCOPE)
    present_processes = features.select(*LOAD_SCOPE, "process_id").distinct()
    return findings.unionByName(present_processes, allowMissingColumns=True)


def track_defects(
    audit_results: DataFrame, load_runs: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Return the defect intervals that ``load_runs`` opens, extends or closes.

    An interval spans consecutive loads with the same defect. A closed interval is 'withdrawn' if
    its process has no features left, and 'fixed' otherwise.
    """
    observations = (
        align_for_comparison(audit_results.filter("check_name IS NOT NULL"), load_runs)
        .groupBy(*DEFECT_KEY, *RUN_ORDER)
        .agg(*before_after_counts())
        .selectExpr(
            *DEFECT_KEY,
            *RUN_ORDER,
            "if(before = 0, run_id, NULL) AS opened_run_id",
            "bigint(after > 0) AS load_count",
            "after AS finding_count",
        )
    )
    if existing is not None:
        # Carry each open defect forward as one observation whose null timestamp sorts first.
        sources = load_runs.select("source_id").distinct()
        open_defects = skew_join(
            existing.filter("status = 'open'"), sources, ["source_id"], "semi"
        )
        observations = observations.unionByName(
            open_defects.drop("closed_run_id", "status"), allowMissingColumns=True
        )
    timeline = Timeline(DEFECT_KEY, RUN_ORDER)
    intervals = (
        timeline.last_before(
            timeline.slice(observations), opening=F.col("opened_run_id")
        )
        .groupBy(
            *DEFECT_KEY, F.coalesce("opened_run_id", "opening").alias("opened_run_id")
        )
        .agg(
            F.expr("max(if(load_count = 0, run_id, NULL)) AS closed_run_id"),
            F.sum("load_count").alias("load_count"),
            F.sum("finding_count").alias("finding_count"),
        )
    )
    present_processes = audit_results.filter("check_name IS NULL").selectExpr(
        "struct(run_id AS closed_run_id, process_id) AS ending", "true AS is_present"
    )
    keyed_intervals = intervals.withColumn(
        "ending", F.struct("closed_run_id", "process_id")
    )
    return skew_join(keyed_intervals, present_processes, ["ending"]).selectExpr(
        *intervals.columns,
        "CASE WHEN closed_run_id IS NULL THEN 'open' WHEN is_present THEN 'fixed'"
        " ELSE 'withdrawn' END AS status",
    )
