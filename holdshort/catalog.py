"""Every named query: the public functions of the packages' `queries` modules."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "quality",
    "curation",
    "analytics",
    "weather",
    "rotation",
    "ml",
    "streaming",
    "plans",
)


def named_queries() -> dict[str, Query]:
    """The queries by name; each takes a session and a folder of source tables."""
    modules = [import_module(f"holdshort.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
