"""Registry of the named queries in all packages, used to run a query by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "parsing",
    "provenance",
    "analysis",
    "quality",
    "matching",
    "models",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"chargebook.{package}.queries") for package in PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
