"""Helpers for writing, reading and comparing small test tables."""

import math
from contextlib import contextmanager
from datetime import date

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from claimbook.schemas import TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(name, rows):
    """Convert dicts to an Arrow table with the named cadastre schema; missing columns are null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_dataframe(spark, name, rows):
    return spark.createDataFrame(to_arrow_table(name, rows))


def write_tables(folder, **rows):
    """Write every cadastre table as Parquet; tables are empty unless rows are given."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            to_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df):
    return [tuple(row.values()) for row in collect_dicts(df)]


def run_sql(folder, query):
    """Run a DuckDB query over the tables in a folder and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = conn.sql(query)
        return result.columns, result.fetchall()


def _sort_key(row):
    exact = [
        (v is None, str(v) if isinstance(v, date) else v)
        for v in row
        if type(v) is not float
    ]
    floats = [math.inf if math.isnan(v) else v for v in row if type(v) is float]
    return repr(exact), floats


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected):
    """Compare a DataFrame or tuples with expected tuples, ignoring order, with float tolerance."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_tuples(actual), key=_sort_key
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
