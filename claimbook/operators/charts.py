"""Totals and rankings of the live processes, for dashboard cards and charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.operators.holders import get_current_holders
from claimbook.operators.marts import (
    distinct_links,
    linked_municipalities,
    process_areas,
)
from claimbook.operators.registry import live_processes, get_process_records, with_label
from claimbook.operators.skew import skew_join, top_n_per_group
from claimbook.sources.tables import Tables


def cadastre_rollup(registry: DataFrame, retained_features: DataFrame) -> DataFrame:
    """Aggregate live process count and area by office, phase and filing year, with all subtotals."""
    dimensions = ("regional_office_id", "phase_id", "filed_year")
    return (
        get_process_records(registry)
        .filter("is_live")
        .withColumn("filed_year", F.year("filed_at"))
        .join(process_areas(retained_features), "process_id", "left")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.count("*").alias("process_count"),
            F.count("feature_count").alias("mapped_count"),
            F.sum(F.zeroifnull("area_ha")).alias("area_ha"),
        )
        .select("rolled_up", *dimensions, "process_count", "mapped_count", "area_ha")
    )


def substance_summary(tables: Tables, retained_features: DataFrame) -> DataFrame:
    """Return live process count, area and share of the state's processes by state and substance."""
    process_states = _live_processes_by_state(tables)
    substances = distinct_links(tables["process_substances"], "substance_id")
    totals = _totals_by_state(
        process_states, retained_features, substances, "substance_id"
    )
    state_counts = process_states.groupBy("state_code").agg(
        F.count("*").alias("state_processes")
    )
    totals = with_label(totals, tables["code_lists"], "substance", "substance_id")
    return skew_join(totals, state_counts, ["state_code"]).selectExpr(
        "state_code",
        "substance_id",
        "substance_label",
        "process_count",
        "area_ha",
        "process_count / state_processes AS state_share",
    )


def top_holders_by_state(
    tables: Tables, retained_features: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` current holders in each state, ranked by live process area."""
    holders = get_current_holders(tables["process_holders"])
    totals = _totals_by_state(
        _live_processes_by_state(tables), retained_features, holders, "person_id"
    )
    totals = totals.withColumn("area_ha", F.round("area_ha", 2))
    top_holders = top_n_per_group(
        totals, ["state_code"], [F.desc("area_ha"), "person_id"], top_n, "holder_rank"
    )
    return top_holders.join(tables["holders"], "person_id", "left").select(
        "state_code",
        "holder_rank",
        "person_id",
        "holder_name",
        "process_count",
        "area_ha",
    )


def _live_processes_by_state(tables: Tables) -> DataFrame:
    states = distinct_links(linked_municipalities(tables), "state_code")
    return states.join(live_processes(tables["process_registry"]), "process_id")


def _totals_by_state(
    process_states: DataFrame,
    retained_features: DataFrame,
    links: DataFrame,
    group_key: str,
) -> DataFrame:
    """Aggregate by state and ``group_key``, counting a process's full area in each of its groups."""
    areas = process_states.join(process_areas(retained_features), "process_id", "left")
    return (
        skew_join(links, areas, ["process_id"], "inner")
        .groupBy("state_code", group_key)
        .agg(
            F.count("*").alias("process_count"),
            F.sum(F.zeroifnull("area_ha")).alias("area_ha"),
        )
    )
