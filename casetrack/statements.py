"""Plain SQL statements of what the ready-made queries return.

A query's statement lies in the `sql` folder beside its code. It is written for DuckDB, over views
named after the delivered tables, and may use the common table expressions of `common.sql`. The
tests run both and compare them.
"""

from collections.abc import Callable
from importlib.resources import files


def get_query_sql(query: Callable) -> str | None:
    """The complete SQL text for a query, or None if SQL cannot state its result."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    body = files(package) / "sql" / f"{query.__name__}.sql"
    if not body.is_file():
        return None
    common = files("casetrack") / "common.sql"
    return f"{common.read_text('utf-8')}\nSELECT * FROM (\n{body.read_text('utf-8')})"
