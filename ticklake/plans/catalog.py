"""Registry of named queries, with reference SQL for most of them."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from ticklake.plans import (
    ingest,
    layers,
    learning,
    live,
    markets,
    prices,
    quality,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = resources.files("ticklake.plans") / "sql"


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (ingest, layers, upkeep, quality, prices, markets, live, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def defining_sql() -> dict[str, str]:
    """Return the reference DuckDB statements over the input tables, keyed by query name.

    They favour clarity over speed, and tests check that the Spark queries return the same rows.
    Each can use the tables defined in ``sql/shared_tables.sql``.
    """
    statements = {
        file.name.removesuffix(".sql"): file.read_text() for file in _SQL_DIR.iterdir()
    }
    shared_sql = statements.pop("shared_tables")
    return {
        name: f"{shared_sql}SELECT * FROM (\n{sql})"
        for name, sql in sorted(statements.items())
    }
