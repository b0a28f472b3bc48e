"""The three data marts that serve the dashboard's charts and map.

Links and events are aggregated to one row per process before joining, so join fan-out never
duplicates areas or features. Each mart is sorted by process id for efficient lookups.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.functions.scalars import concat_sorted_distinct, total
from claimbook.operators.events import process_status
from claimbook.operators.holders import get_current_holders, get_open_holdings
from claimbook.operators.registry import (
    get_code_labels,
    get_process_records,
    with_label,
)
from claimbook.operators.skew import (
    broadcast_if_small,
    cluster_by_keys,
    skew_join,
    skew_join_and_cluster,
)
from claimbook.schemas import BOUNDS, FEATURE_KEY, LAYERS
from claimbook.sources.tables import Tables


def process_areas(retained_features: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the count and total declared area of retained features per process."""
    return retained_features.groupBy(*scope, "process_id").agg(
        F.count("*").alias("feature_count"), total("area_ha").alias("area_ha")
    )


def distinct_links(
    links: DataFrame, id_col: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct non-null pairs of ``process_id`` and ``id_col``."""
    return links.select(*scope, "process_id", id_col).dropna().distinct()


def linked_municipalities(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Return the municipalities declared for each process, with their state code if known."""
    links = distinct_links(tables["process_municipalities"], "municipality_id", scope)
    state_codes = tables["municipalities"].select("municipality_id", "state_code")
    return skew_join(links, state_codes, ["municipality_id"])


def cadastre_mart(
    tables: Tables, retained_features: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Build one row per registered process, with its labels, retained area and link counts."""
    keys = [*scope, "process_id"]
    holders = get_current_holders(tables["process_holders"], scope)
    substances = distinct_links(tables["process_substances"], "substance_id", scope)
    mart = _side_by_side(
        keys,
        get_process_records(tables["process_registry"], scope),
        process_areas(retained_features, scope),
        holders.groupBy(*keys).agg(F.count("*").alias("holder_count")),
        substances.groupBy(*keys).agg(F.count("*").alias("substance_count")),
        linked_municipalities(tables, scope)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("municipality_count"),
            concat_sorted_distinct("state_code").alias("state_codes"),
        ),
    )
    code_lists = ("phase", "regional_office", "filing_office")
    for name in code_lists:
        mart = with_label(mart, tables["code_lists"], name, f"{name}_id")
    measures = (
        "feature_count",
        "area_ha",
        "holder_count",
        "substance_count",
        "municipality_count",
    )
    return cluster_by_keys(mart, *keys).selectExpr(
        *keys,
        "is_live",
        "year(filed_at) AS filed_year",
        *(f"{name}_label" for name in code_lists),
        *(f"zeroifnull({measure}) AS {measure}" for measure in measures),
        "state_codes",
    )


def process_event_mart(tables: Tables, scope: Sequence[str] = ()) -> DataFrame:
    """Build one row per event, with its label and the state of its process.

    Events are already shuffled for the process join and the sort. That co-locates duplicates, so
    deduplication needs no extra shuffle.
    """
    keys = [*scope, "process_id"]
    code_lists = tables["code_lists"]
    processes = with_label(
        get_process_records(tables["process_registry"], scope),
        code_lists,
        "phase",
        "phase_id",
    )
    labels = broadcast_if_small(get_code_labels(code_lists, "event", "event_type_id"))
    events = tables["process_events"].select(*scope, *LAYERS["process_events"])
    events = skew_join(events, labels, ["event_type_id"])
    mart = skew_join(
        events, processes.select(*keys, "is_live", "phase_label"), keys
    ).selectExpr(
        *scope,
        "event_id",
        "process_id",
        "event_type_id",
        "event_label",
        "event_ts",
        "remark",
        "is_live IS NOT NULL AS is_registered",
        "is_live IS TRUE AS is_live",
        "phase_label",
    )
    sort_keys = [*keys, "event_id"]
    return (
        mart.repartitionByRange(*sort_keys).distinct().sortWithinPartitions(*sort_keys)
    )


def active_map_mart(
    tables: Tables, cleaned: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Enrich each cleaned feature with its process's phase, holders, minerals and last event.

    ``cleaned`` should be materialized. Holders are looked up only for processes on the map.
    """
    keys = [*scope, "process_id"]
    code_lists = tables["code_lists"]
    map_processes = cleaned.select(*keys).distinct()
    phases = with_label(
        get_process_records(tables["process_registry"], scope),
        code_lists,
        "phase",
        "phase_id",
    )
    holder_names = tables["holders"].select(*scope, "person_id", "holder_name")
    holdings = skew_join(
        get_open_holdings(tables["process_holders"]), map_processes, keys, "semi"
    )
    holders = skew_join(holdings, holder_names, [*scope, "person_id"])
    minerals = with_label(
        tables["process_substances"], code_lists, "substance", "substance_id"
    )
    minerals = with_label(minerals, code_lists, "substance_use", "use_id", "use_label")
    status = process_status(tables["process_events"], scope)
    status = with_label(
        status, code_lists, "event", "last_event_type_id", "last_event_label"
    )
    details = _side_by_side(
        keys,
        map_processes,
        phases.select(*keys, "phase_label"),
        holders.groupBy(*keys).agg(
            concat_sorted_distinct("holder_name").alias("holder_names")
        ),
        minerals.groupBy(*keys).agg(
            concat_sorted_distinct("substance_label").alias("substance_labels"),
            concat_sorted_distinct("use_label").alias("use_labels"),
        ),
        status.select(*keys, "last_event_ts", "last_event_label"),
    )
    return skew_join_and_cluster(cleaned, details, keys, FEATURE_KEY).select(
        *scope,
        *FEATURE_KEY,
        "process_id",
        "area_ha",
        "surface_ha",
        *details.columns[len(keys) :],
        "shape",
        *BOUNDS,
    )


def _side_by_side(join_keys: list[str], *dfs: DataFrame) -> DataFrame:
    """Left join the other DataFrames to the first. Each has unique keys, so there is no skew."""
    return reduce(lambda left, right: left.join(right, join_keys, "left"), dfs)
