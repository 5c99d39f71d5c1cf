"""Predefined reports and job runs over a directory of input tables.

Every query is a function of ``(spark, sf_dir)`` that returns a DataFrame. Queries that run a job use a new workspace
in shared storage and return the job's output. Where a query can be expressed in SQL, it is followed by a
``<QUERY>_SQL`` constant with a simple DuckDB reference implementation, and the tests compare the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions from all modules in this package, keyed by name."""
    return {
        name: function
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_")
        and "sf_dir" in inspect.signature(function).parameters
    }
