"""DuckDB SQL equivalents of the queries, used to verify the Spark results.

Each statement is stored in the ``sql`` directory of its query's package and named after the query.
It reads the raw tables as views and may use the common table expressions in SHARED_CTES.
"""

from collections.abc import Callable
from importlib import resources


def _read_sql(package: str, name: str) -> str | None:
    sql_file = resources.files("tallyweave") / package / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8").strip() if sql_file.is_file() else None


SHARED_CTES = f"{_read_sql('silver', 'cleansed_tables')},\n{_read_sql('bronze', 'screened_events')}"


def get_sql_statement(query: Callable) -> str | None:
    """Return the full SQL statement equivalent to a query, or None if it has no SQL equivalent."""
    body = _read_sql(query.__module__.split(".")[1], query.__name__)
    return body and f"WITH {SHARED_CTES}\nSELECT * FROM (\n{body}\n)"
