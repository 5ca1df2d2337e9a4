"""Predefined queries, grouped by subject. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables. Queries that stream or write data use a new scratch workspace
and return the output written there. Most queries have a DuckDB SQL file of the same name in their
package: a simple reference implementation that the tests compare their results against.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    packages = (
        module_info.name
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if module_info.ispkg
    )
    return {
        name: function
        for module in map(importlib.import_module, packages)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def expected_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has none."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
