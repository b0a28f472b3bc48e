"""Cadastre table definitions: table names, required columns and data types."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Schemas of the nine layers in an export.
LAYERS = {
    "process_registry": {
        "fid": "bigint",
        "process_id": "string",
        "active_flag": "string",
        "request_type_id": "int",
        "phase_id": "bigint",
        "regional_office_id": "bigint",
        "filing_office_id": "bigint",
        "filed_at": "timestamp_ntz",
        "parent_process_id": "string",
    },
    "process_events": {
        "event_id": "bigint",
        "process_id": "string",
        "event_type_id": "bigint",
        "event_ts": "timestamp_ntz",
        "recorded_at": "timestamp_ntz",
        "remark": "string",
    },
    "holders": {
        "person_id": "bigint",
        "holder_name": "string",
        "holder_kind": "string",
        "tax_id": "string",
    },
    "process_holders": {
        "process_id": "string",
        "person_id": "bigint",
        "link_kind": "string",
        "start_date": "date",
        "end_date": "date",
    },
    "process_substances": {
        "process_id": "string",
        "substance_id": "bigint",
        "use_id": "bigint",
    },
    "process_municipalities": {
        "process_id": "string",
        "municipality_id": "bigint",
    },
    "active_areas": {
        "fid": "bigint",
        "process_id": "string",
        "area_ha": "double",
        "shape": "binary",
        "edited_at": "timestamp_ntz",
    },
    "available_areas": {
        "fid": "bigint",
        "auction_round": "int",
        "area_ha": "double",
        "process_id": "string",
        "shape": "binary",
    },
    "leased_areas": {
        "fid": "bigint",
        "process_id": "string",
        "lessor_process_id": "string",
        "lease_end": "date",
        "shape": "binary",
        "area_ha": "double",
    },
}

# Layers with a geometry column. A layer's index in this tuple is its ``layer_no``.
AREA_LAYERS = ("active_areas", "available_areas", "leased_areas")

TABLES = {
    **LAYERS,
    "snapshot_runs": {
        "run_id": "bigint",
        "source_id": "bigint",
        "started_at": "timestamp_ntz",
        "http_status": "int",
        "interrupted": "boolean",
        "payload": "binary",
    },
    "municipalities": {
        "municipality_id": "bigint",
        "municipality_name": "string",
        "state_code": "string",
        "shape": "binary",
    },
    "code_lists": {
        "code_id": "bigint",
        "list_name": "string",
        "code_label": "string",
        "reference_date": "date",
    },
}

# Unique key and sort order of a feature (a row of an area layer).
FEATURE_KEY = ("layer_no", "fid")

BOUNDS = ("min_x", "min_y", "max_x", "max_y")

SQUARE_METRES_PER_HECTARE = 10_000.0


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def ddl(table: str) -> str:
    """Return the schema of ``table`` as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in TABLES[table].items())


def require_columns(df: DataFrame, columns: Iterable[str], name: str) -> None:
    """Raise ``MissingColumnsError`` if ``df`` is missing any of ``columns``.

    Spark fills a missing column with nulls when reading with an explicit schema, and a registry
    whose request types are all null would purge every claim from the map.
    """
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise MissingColumnsError(
            f"{name} lacks required columns: {', '.join(missing)}"
        )
