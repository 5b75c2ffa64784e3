"""Catalog of the predefined queries, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from obslake import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover every public function in this package whose parameters are exactly (spark, data_dir)."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module.name and not name.startswith("_")
            )
            if is_public_definition and list(
                inspect.signature(function).parameters
            ) == ["spark", "data_dir"]:
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))
