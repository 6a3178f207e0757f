"""Predefined queries over a directory of raw Parquet tables.

Each query is a function of `(spark, data_dir)` that runs a job with its default parameters. Queries
that write tables do so in a new directory under `spark.checkpoint.dir`.

Where a query can be expressed in plain SQL, the adjacent `<NAME>_SQL` constant holds a DuckDB reference
implementation that deliberately takes a different approach from the Spark plan. Tests check that the results match.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover all query functions in this package and return them keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
