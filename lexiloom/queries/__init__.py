"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A data directory holds the Parquet tables defined in ``lexiloom.sources.tables``. Queries that run a
full job write its output to scratch space in the cluster's shared directory, where it is retained
until the session ends.

Where a query can be expressed in plain SQL, a ``*_SQL`` constant next to it holds the DuckDB
equivalent. It documents the expected result and serves as the reference in tests.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "datasets",
    "graph",
    "hierarchy",
    "labels",
    "loading",
    "models",
    "steps",
    "streams",
    "vectors",
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
