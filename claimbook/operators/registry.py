"""Per-process records, status and lineage derived from the registry.

A process can have several rows. Its *record* is the one with the highest fid. It is *live* if it
has at least one active row and all of its active rows have a request type.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.operators.graphs import resolve_chains
from claimbook.operators.skew import skew_join

# Flag value that marks a row as active. It must match exactly.
ACTIVE_FLAG = "S"

RECORD_COLUMNS = (
    "active_flag",
    "request_type_id",
    "phase_id",
    "regional_office_id",
    "filing_office_id",
    "filed_at",
    "parent_process_id",
)


def is_active() -> Column:
    return F.col("active_flag").eqNullSafe(ACTIVE_FLAG)


def filter_active_rows(registry: DataFrame) -> DataFrame:
    """Return the active rows, using a predicate that is pushed down to the scan."""
    return registry.filter(F.col("active_flag") == ACTIVE_FLAG)


def get_active_processes(
    registry: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return active processes; ``untyped_rows`` counts their active rows with no request type."""
    return (
        filter_active_rows(registry)
        .filter("process_id IS NOT NULL")
        .groupBy(*group_cols, "process_id")
        .agg(F.count_if(F.isnull("request_type_id")).alias("untyped_rows"))
    )


def live_processes(registry: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the distinct keys of live processes."""
    return (
        get_active_processes(registry, group_cols)
        .filter("untyped_rows = 0")
        .drop("untyped_rows")
    )


def get_process_records(
    registry: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per process, with ``is_live`` and the columns of its record."""
    all_have_request_type = F.bool_and(
        F.when(is_active(), F.isnotnull("request_type_id"))
    )
    return (
        registry.filter("process_id IS NOT NULL")
        .groupBy(*group_cols, "process_id")
        .agg(
            F.coalesce(all_have_request_type, F.lit(False)).alias("is_live"),
            *(F.max_by(column, "fid").alias(column) for column in RECORD_COLUMNS),
        )
    )


def get_code_labels(
    code_lists: DataFrame, list_name: str, code_col: str, label_col: str | None = None
) -> DataFrame:
    """Return one code list as ``code_col`` and ``label_col`` (default ``<list_name>_label``)."""
    return code_lists.filter(F.col("list_name") == list_name).selectExpr(
        f"code_id AS {code_col}", f"code_label AS {label_col or list_name + '_label'}"
    )


def with_label(
    df: DataFrame,
    code_lists: DataFrame,
    list_name: str,
    code_col: str,
    label_col: str | None = None,
) -> DataFrame:
    """Add a label column by looking up ``code_col`` in the named code list."""
    return skew_join(
        df, get_code_labels(code_lists, list_name, code_col, label_col), [code_col]
    )


def find_conflicts(registry: DataFrame) -> DataFrame:
    """Return processes whose rows disagree on active flag, request type or phase."""
    active = is_active()
    has_request_type = F.isnotnull("request_type_id")
    return (
        registry.filter("process_id IS NOT NULL")
        .groupBy("process_id", "active_flag", "request_type_id", "phase_id")
        .agg(F.count("*").alias("row_count"), F.max("fid").alias("latest_fid"))
        .groupBy("process_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("variant_count"),
            F.max("latest_fid").alias("latest_fid"),
            (F.bool_or(active) & F.bool_or(~active)).alias("flag_conflict"),
            (
                F.bool_or(active & has_request_type)
                & F.bool_or(active & ~has_request_type)
            ).alias("lost_to_conflict"),
        )
        .filter("variant_count > 1")
    )


def trace_ancestry(registry: DataFrame) -> DataFrame:
    """Follow each process's parent links to the root process it was originally split from."""
    parents = get_process_records(registry).selectExpr(
        "process_id AS node", "parent_process_id AS target"
    )
    return resolve_chains(parents).selectExpr(
        "node AS process_id",
        "status",
        "last_node AS root_process_id",
        "int(steps) AS depth",
    )
