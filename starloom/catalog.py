"""Catalog of built-in queries: the public `(spark, folder)` functions in the `queries` modules."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "star",
    "currency",
    "plans",
    "targets",
    "baskets",
    "graph",
    "quality",
    "streaming",
)


def get_all_queries() -> dict[str, Query]:
    """Discover all query functions and return them keyed by name."""
    modules = (
        importlib.import_module(f"starloom.{package}.queries") for package in PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
