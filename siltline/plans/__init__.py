"""Jobs for each domain, built from the sources, operators and streams.

Each module has two kinds of function. Job entry points take DataFrames, tables and a clock, and are called by a
scheduler. Queries take ``(spark, data_dir)``, run a job on the tables in a data directory, write its outputs to the
shared scratch directory, and return the result.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return discover_queries(
        *(
            import_module(module_info.name)
            for module_info in pkgutil.walk_packages(__path__, f"{__name__}.")
        )
    )


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions in ``modules`` with the signature ``(spark, data_dir)``, keyed by name."""
    queries = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    return dict(sorted(queries.items()))
