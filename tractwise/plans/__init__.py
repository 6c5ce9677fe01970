"""Predefined queries on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan only passes the directory's tables to library functions. It never modifies the directory:
plans that load, merge or write data use a fresh workspace under ``spark.checkpoint.dir``.

If a plan can be expressed in SQL, the equivalent DuckDB query is stored next to it as
``<name>.sql``, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def get_all_plans() -> dict[str, Plan]:
    """Discover all plans and return them keyed by name."""
    subpackages = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
        if module.ispkg
    ]
    return {
        name: plan
        for subpackage in subpackages
        for name, plan in inspect.getmembers(subpackage, inspect.isfunction)
        if plan.__module__ == subpackage.__name__ and not name.startswith("_")
    }
