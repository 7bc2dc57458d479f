"""Look up queries and their SQL definitions by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from gridtide.queries import (
    alerts,
    anomalies,
    batches,
    dashboard,
    features,
    ingestion,
    investigation,
    learning,
    maps,
    records,
    risk,
    streams,
    usage,
    warehouse,
)

QUERY_MODULES = (
    ingestion,
    records,
    batches,
    usage,
    maps,
    warehouse,
    dashboard,
    alerts,
    anomalies,
    features,
    learning,
    risk,
    investigation,
    streams,
)

_SQL_DIR = resources.files(__package__) / "sql"


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _collect_sql_dependencies(sql: str, ctes: dict[str, str]) -> None:
    """Recursively add the shared CTEs referenced by ``sql`` to ``ctes`` in dependency order."""
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        cte_file = _SQL_DIR / "steps" / f"{name}.sql"
        if name not in ctes and cte_file.is_file():
            _collect_sql_dependencies(cte_file.read_text(), ctes)
            ctes[name] = cte_file.read_text()


def sql_definition(name: str) -> str | None:
    """Return a query's reference implementation in DuckDB SQL, or None if it has no SQL equivalent.

    The definitions in ``sql/`` use brute force, such as self-joins for medians, and share no code with the
    Spark plans. Tests compare the results of both implementations.
    """
    sql_file = _SQL_DIR / f"{name}.sql"
    if not sql_file.is_file():
        return None
    sql, ctes = sql_file.read_text(), {}
    _collect_sql_dependencies(sql, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})" for cte_name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{sql})" if ctes else sql
