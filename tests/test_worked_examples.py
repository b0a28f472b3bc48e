"""Test query output against hand-computed results for a small synthetic cadastre."""

from datetime import date, datetime

import pytest

from claimbook.plans import all_plans
from claimbook.schemas import TABLES
from tests.support import plain, shapes
from tests.support.archives import run
from tests.support.tables import assert_same_rows, write_tables

# A is live via its older row, B is live with no features, and C has an active row with a null type.
A = "1/2000"
B = "2/2001"
C = "3/2002"
MISSPELLED = " 01-2000"
SQUARE = shapes.known("square")
SQUARE_DIGEST = plain.sha256(SQUARE)
MARCH = datetime(2000, 3, 1)
NOON = datetime(2000, 3, 2, 12)
YEAR_END = datetime(2001, 12, 31)

# Values follow the column order of the table schema; trailing columns may be omitted.
CADASTRE = {
    "process_registry": [
        (1, A, "S", 1, 1, 10, 20, MARCH),
        (2, A, "N", 1, 2, 10, 21, YEAR_END),
        (3, B, "S", 1, 9, 10, None, YEAR_END, A),
        (4, C, "S", 1, 1),
        (5, C, "S", None, 1, None, None, None, "unknown"),
        (6, None, "S", 1),
    ],
    "process_events": [
        (1, A, 1, MARCH, None, "first"),
        (1, A, 1, MARCH, None, "first"),
        (2, A, 2, NOON),
        (3, A, 1, YEAR_END),
        (4, A, 2, YEAR_END),
        (5, C, 9),
        (6, "unknown", 1, MARCH),
    ],
    "holders": [(1, "Ada Ltd"), (2, "Bo")],
    "process_holders": [
        (A, 1, "holder", date(2000, 6, 1)),
        (A, 1, "holder", date(2000, 6, 1)),
        (A, 2, "holder", date(2000, 1, 1), date(2001, 12, 31)),
        (A, 3, "holder", date(2001, 1, 1)),
        (A, 2, "agent"),
        (B, 1, "holder", date(2002, 12, 31)),
    ],
    "process_substances": [(A, 1, 1), (A, 1, None), (A, 7, 1), (B, 1, 5), (C, 2, 1)],
    "process_municipalities": [(A, 1), (A, 2), (A, 3), (B, 1), (B, 99), (None, 1)],
    "active_areas": [
        (1, A, 10.0, SQUARE),
        (2, A, 10.0, SQUARE),
        (3, A, 5.0, SQUARE),
        (4, C, 7.0, SQUARE),
        (9, MISSPELLED, 3.0, SQUARE),
    ],
    "available_areas": [(-4, 1, 2.0)],
    "leased_areas": [(1, A, "unknown", None, SQUARE)],
    "municipalities": [(1, "One", "AA"), (2, "Two", "AA"), (3, "Three", "BB")],
}
CODES = {
    "phase": {1: "Applied", 2: "Granted"},
    "regional_office": {10: "North"},
    "filing_office": {20: "Desk"},
    "event": {1: "Filed", 2: "Paid"},
    "substance": {1: "Gold", 2: "Iron"},
    "substance_use": {1: "Jewellery"},
}

# Each run ID is also its day in January 2024. Polls were scheduled for days 2, 4, 6, 9 and 11.
RUNS = [
    run(2, b"aa"),
    run(4, b"aa"),
    run(6, b"bbb", interrupted=True),
    run(9, b"c"),
    run(11, b"c"),
]
RUNS += [run(5, b"error", source_id=2, status=500)]

MERGED_FEATURES = [
    (0, 1, 1, A, 10.0, SQUARE_DIGEST),
    (0, 2, 2, A, 10.0, SQUARE_DIGEST),
    (0, 3, 3, A, 5.0, SQUARE_DIGEST),
    (0, 4, 4, C, 7.0, SQUARE_DIGEST),
    (0, 9, 5, MISSPELLED, 3.0, SQUARE_DIGEST),
    (1, -4, 2**48 + 1, None, 2.0, None),
    (2, 1, 2**49 + 1, A, None, SQUARE_DIGEST),
]

EXPECTED = {
    "cadastre_mart": [
        (A, True, 2001, "Granted", "North", None, 3, 15.0, 2, 2, 3, "AA; BB"),
        (B, True, 2001, None, "North", None, 0, 0.0, 1, 1, 2, "AA"),
        (C, False, None, "Applied", None, None, 0, 0.0, 0, 1, 0, None),
    ],
    "process_event_mart": [
        (1, A, 1, "Filed", MARCH, "first", True, True, "Granted"),
        (2, A, 2, "Paid", NOON, None, True, True, "Granted"),
        (3, A, 1, "Filed", YEAR_END, None, True, True, "Granted"),
        (4, A, 2, "Paid", YEAR_END, None, True, True, "Granted"),
        (5, C, 9, None, None, None, True, False, "Applied"),
        (6, "unknown", 1, "Filed", MARCH, None, False, False, None),
    ],
    "union_layers": MERGED_FEATURES,
    "surrogate_ids": [
        (object_id, layer_no, fid) for layer_no, fid, object_id, *_ in MERGED_FEATURES
    ],
    "feature_projection": [(*row[:2], *row[3:]) for row in MERGED_FEATURES],
    "active_filter": [(1, A, 1), (3, B, 1), (4, C, 1), (5, C, None), (6, None, 1)],
    "duplicate_survivors": [(0, 1, A, 10.0, SQUARE_DIGEST, 1)],
    "table_statistics": [
        ("layer_no", 4, 0, 3, 2, 0.0, 2.0, None, None),
        ("fid", 4, 0, 3, 2, -4.0, 3.0, None, None),
        ("process_id", 4, 1, 1, 3, None, None, A, A),
        ("area_ha", 4, 1, 3, 1, 2.0, 10.0, None, None),
    ],
    "snapshot_retention": [(2, 1, 2, 0, True), (6, 1, 3, 0, True), (9, 1, 1, 1, False)],
    "source_freshness": [
        (1, 5, 1, 1, date(2024, 1, 11), date(2024, 1, 9), 2, 3),
        (2, 1, 1, 5, None, None, None, 0),
    ],
    "registry_conflict_audit": [(A, 2, 2, 2, True, False), (C, 2, 2, 5, False, True)],
    "misspelled_process_ids": [(0, 9, MISSPELLED, A, True)],
    "referential_integrity_audit": [
        ("process_registry", "parent_process_id", 6, 4, 1, 1),
        ("process_registry", "phase_id", 6, 1, 1, 1),
        ("process_registry", "regional_office_id", 6, 3, 0, 0),
        ("process_registry", "filing_office_id", 6, 4, 1, 1),
        ("process_events", "process_id", 7, 0, 1, 1),
        ("process_events", "event_type_id", 7, 0, 1, 1),
        ("process_holders", "process_id", 6, 0, 0, 0),
        ("process_holders", "person_id", 6, 0, 1, 1),
        ("process_substances", "process_id", 5, 0, 0, 0),
        ("process_substances", "substance_id", 5, 0, 1, 1),
        ("process_substances", "use_id", 5, 1, 1, 1),
        ("process_municipalities", "process_id", 6, 1, 0, 0),
        ("process_municipalities", "municipality_id", 6, 0, 1, 1),
        ("active_areas", "process_id", 5, 0, 1, 1),
        ("available_areas", "process_id", 1, 1, 0, 0),
        ("leased_areas", "process_id", 1, 0, 0, 0),
        ("leased_areas", "lessor_process_id", 1, 0, 1, 1),
    ],
    "cadastre_rollup": [
        (0, 10, 2, 2001, 1, 1, 15.0),
        (0, 10, 9, 2001, 1, 0, 0.0),
        (1, 10, 2, None, 1, 1, 15.0),
        (1, 10, 9, None, 1, 0, 0.0),
        (2, 10, None, 2001, 2, 1, 15.0),
        (3, 10, None, None, 2, 1, 15.0),
        (4, None, 2, 2001, 1, 1, 15.0),
        (4, None, 9, 2001, 1, 0, 0.0),
        (5, None, 2, None, 1, 1, 15.0),
        (5, None, 9, None, 1, 0, 0.0),
        (6, None, None, 2001, 2, 1, 15.0),
        (7, None, None, None, 2, 1, 15.0),
    ],
    "substance_summary": [
        ("AA", 1, "Gold", 2, 15.0, 1.0),
        ("AA", 7, None, 1, 15.0, 0.5),
        ("BB", 1, "Gold", 1, 15.0, 1.0),
        ("BB", 7, None, 1, 15.0, 1.0),
    ],
    "top_holders_by_state": [
        ("AA", 1, 1, "Ada Ltd", 2, 15.0),
        ("AA", 2, 3, None, 1, 15.0),
        ("BB", 1, 1, "Ada Ltd", 1, 15.0),
        ("BB", 2, 3, None, 1, 15.0),
    ],
    "holder_at_event": [
        (1, A, 1, 2),
        (2, A, 1, 2),
        (3, A, 2, 3),
        (4, A, 2, 3),
        (5, C, 0, None),
        (6, "unknown", 0, None),
    ],
    "holder_portfolio_by_year": [
        (1, 2000, 1, 1, 0),
        (1, 2001, 1, 0, 0),
        (1, 2002, 2, 1, 0),
        *((1, year, 2, 0, 0) for year in range(2003, 2024)),
        (2, 2000, 1, 1, 0),
        (2, 2001, 0, 0, 1),
        (3, 2001, 1, 1, 0),
        *((3, year, 1, 0, 0) for year in range(2002, 2024)),
    ],
    "event_transition_times": [
        (1, 2, 2, 0.75, 0.75, 1.5),
        (2, 1, 1, 668.5, 668.5, 668.5),
    ],
}


@pytest.fixture(scope="module")
def cadastre(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("cadastre"),
        **{
            name: [dict(zip(TABLES[name], row)) for row in rows]
            for name, rows in CADASTRE.items()
        },
        code_lists=[
            {"list_name": name, "code_id": code, "code_label": label}
            for name, labels in CODES.items()
            for code, label in labels.items()
        ],
        snapshot_runs=RUNS,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, cadastre, name):
    assert_same_rows(all_plans()[name](spark, cadastre), EXPECTED[name])
