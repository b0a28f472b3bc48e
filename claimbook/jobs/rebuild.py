"""Full rebuild of every published table from one complete export."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.operators import audits, cleaning, marts
from claimbook.operators.cards import set_card_dates
from claimbook.operators.skew import cluster_by_keys
from claimbook.operators.statistics import profile_columns
from claimbook.schemas import LAYERS
from claimbook.session import map_concurrently
from claimbook.sources.tables import Tables, conform_to_schema, create_names_df
from claimbook.storage.folders import checkpoint_as_parquet
from claimbook.storage.store import Release, Store

MARTS = ("cadastre_mart", "process_event_mart", "active_map_mart")
MAIN_TABLES = (*LAYERS, "audit_report", "clean_features", *MARTS)


def get_sort_keys(scope: Sequence[str] = ()) -> dict[str, list[str]]:
    """Return the sort keys for each layer, the cleaned features and each mart."""
    names = (*LAYERS, "clean_features", *MARTS)
    return {
        name: [*scope, "person_id" if name == "holders" else "process_id"]
        for name in names
    }


def build_cleaning_tables(
    features_df: DataFrame, registry: DataFrame, scope: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build ``clean_features`` and ``unreadable_shapes`` from features with canonical shapes."""
    deduplicated_df = cluster_by_keys(
        cleaning.filter_and_deduplicate(features_df, registry, scope),
        *scope,
        "process_id",
    )
    return {
        "clean_features": cleaning.repair_shapes(deduplicated_df),
        "unreadable_shapes": cleaning.get_unreadable_features(features_df),
    }


def build_mart_tables(
    tables: Tables, cleaned_df: DataFrame, scope: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build the three marts, keyed by name and each clustered for lookup by process."""
    return {
        "cadastre_mart": marts.cadastre_mart(tables, cleaned_df, scope),
        "process_event_mart": marts.process_event_mart(tables, scope),
        "active_map_mart": marts.active_map_mart(tables, cleaned_df, scope),
    }


def decode_features(tables: Tables) -> DataFrame:
    """Merge the layers and canonicalize their shapes, checkpointing to avoid repeated decoding."""
    return checkpoint_as_parquet(cleaning.load_features(tables), "features")


def rebuild_clean_features(tables: Tables, store: Store) -> Release:
    """Publish ``clean_features``, and write shapes that fail to decode to ``unreadable_shapes``."""
    draft = store.draft()
    registry = tables["process_registry"]
    draft.replace_all(
        build_cleaning_tables(decode_features(tables), registry), get_sort_keys()
    )
    return draft.publish()


def rebuild(tables: Tables, store: Store, run_date: date | None = None) -> Release:
    """Load, audit, clean, refresh the marts and set the card dates, then publish atomically."""
    layers = map_concurrently(
        store.spark, LAYERS, lambda name: conform_to_schema(tables[name], name)
    )
    draft = store.draft()
    registry = layers["process_registry"]
    features_df = decode_features(layers)
    sort_keys = get_sort_keys()
    cleaned_df = draft.replace_all(
        {
            **build_cleaning_tables(features_df, registry),
            "audit_report": audits.audit_report(features_df, registry),
            **{
                name: cluster_by_keys(layer_df, *sort_keys[name])
                for name, layer_df in layers.items()
            },
        },
        sort_keys,
    )["clean_features"]
    statistics = {"clean_features_statistics": profile_columns(cleaned_df)}
    draft.replace_all(build_mart_tables(tables, cleaned_df) | statistics, sort_keys)
    draft.replace("code_lists", set_card_dates(tables["code_lists"], run_date))
    return draft.publish()


def compute_table_totals(
    release: Release, table_names: Sequence[str] = MAIN_TABLES
) -> DataFrame:
    """Compute each table's row count, process count and declared area, to reconcile a rebuild."""
    combined_df = create_names_df(release.store.spark, "table_name", table_names)
    for name in table_names:
        df = release[name]
        available_columns = [
            column for column in ("process_id", "area_ha") if column in df.columns
        ]
        projected_df = df.selectExpr(
            f"'{name}' AS table_name", "true AS is_row", *available_columns
        )
        combined_df = combined_df.unionByName(projected_df, allowMissingColumns=True)
    return combined_df.groupBy("table_name").agg(
        F.count("is_row").alias("row_count"),
        F.count_distinct("process_id").alias("process_count"),
        F.sum("area_ha").alias("area_ha"),
    )
