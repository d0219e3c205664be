"""Look up jobs and their reference SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from terrace.jobs import (
    analytics,
    backfills,
    feed_loads,
    feed_setup,
    flattening,
    ingestion,
    operations,
    profiling,
    reconciliation,
    staging_writes,
    streams,
    validation,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    flattening,
    feed_setup,
    feed_loads,
    staging_writes,
    backfills,
    reconciliation,
    validation,
    streams,
    operations,
    profiling,
    analytics,
)
_SQL_DIR = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def all_jobs() -> dict[str, Job]:
    """Return the public functions of all job modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def result_sql() -> dict[str, str]:
    """Return the available DuckDB reference queries, which compute job results from input tables, by job name."""
    sql_files = (file for file in _SQL_DIR.iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(file.read_text())
        for file in sql_files
    }


def with_shared_ctes(query: str) -> str:
    """Prepend the CTEs from ``sql/shared`` listed in the ``-- Uses:`` line of ``query``.

    An entry such as ``raw_orders AS raw`` aliases a CTE or input table for use in later CTEs.
    """
    uses_match = _USES_PATTERN.search(query)
    if uses_match is None:
        return query
    ctes = ",\n".join(map(_step, uses_match[1].split(", ")))
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _step(use: str) -> str:
    name, _, alias = use.partition(" AS ")
    file = _SQL_DIR / "shared" / f"{name}.sql"
    body = file.read_text() if file.is_file() else f"SELECT * FROM {name}"
    return f"{alias or name} AS (\n{body})"
