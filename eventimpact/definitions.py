"""Reference SQL definitions of the queries.

Each package stores them in its ``sql`` directory. They are written for DuckDB and favour clarity
over scalability. The tests validate the Spark results against them.
"""

from collections.abc import Callable
from importlib import resources


def get_sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or None if it has no SQL equivalent."""
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
