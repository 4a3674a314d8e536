"""Registry of named queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

A query whose result can be specified exactly also has a DuckDB statement in the ``sql`` folder next to
its module. The statement is the reference implementation that the tests compare the query against.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function as a named query and return it unchanged."""
    _QUERIES[function.__name__] = function
    return function


def named_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, keyed by name."""
    for package in ("wattwarden.plans", "wattwarden.streaming"):
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))


def equivalent_sql(function: Query) -> str | None:
    """Return a query's equivalent DuckDB SQL, if any. The SQL reads views named after the stored tables."""
    sql_path = (
        Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"
    )
    if not sql_path.exists():
        return None
    shared_sql_path = Path(__file__).parent / "plans" / "cleaned_inputs.sql"
    return f"{shared_sql_path.read_text('utf-8')}SELECT * FROM (\n{sql_path.read_text('utf-8')})"
