"""Predefined queries over a directory of the shop's Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that can be expressed in SQL
have a matching `<QUERY_NAME>_SQL` constant with a DuckDB reference implementation, and the tests
compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    module_names = [
        f"{__name__}.{info.name}" for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
