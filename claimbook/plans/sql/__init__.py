"""Reference implementations of the queries in DuckDB SQL, over views named after the tables."""

from datetime import date
from importlib.resources import files

SHARED_CTES_NAME = "shared_terms"


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        {name.removesuffix(".sql") for name in names if name.endswith(".sql")}
        - {SHARED_CTES_NAME}
    )


def with_shared_ctes(query: str) -> str:
    """Wrap ``query`` in a statement that includes the CTEs defined in ``shared_terms.sql``."""
    return f"{_read_sql(SHARED_CTES_NAME)}SELECT * FROM (\n{query}\n)"


def build_statement(name: str, today: date | None = None) -> str:
    """Build the named query's full SQL, replacing ``current_date`` with ``today`` if given."""
    query = (
        _read_sql(name).replace("current_date", f"DATE '{today}'")
        if today
        else _read_sql(name)
    )
    return with_shared_ctes(query)
