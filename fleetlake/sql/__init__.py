"""Reference DuckDB SQL for the queries, written for clarity and used to test their results.

Each query's SQL file is named after it and stored in the ``sql`` directory next to its module. It reads the
input tables and the shared CTEs in ``common_steps.sql``.
"""

from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def _get_sql_file(query: Callable) -> Traversable:
    package, _, _ = query.__module__.rpartition(".")
    return resources.files(package) / "sql" / f"{query.__name__}.sql"


def has_sql_statement(query: Callable) -> bool:
    """Return whether the query has reference SQL. Models, samples and estimates have no SQL equivalent."""
    return "." in query.__module__ and _get_sql_file(query).is_file()


def read_sql_statement(query: Callable) -> str:
    """Return the query's SQL with the shared CTEs prepended. It expects views named after the input tables."""
    shared_ctes = (resources.files(__package__) / "common_steps.sql").read_text(
        encoding="utf-8"
    )
    return f"WITH\n{shared_ctes}SELECT * FROM (\n{_get_sql_file(query).read_text(encoding='utf-8')})"
