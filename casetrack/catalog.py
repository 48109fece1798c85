"""Discovery of the built-in queries defined in each subpackage's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "dashboard",
    "quality",
    "revisions",
    "streaming",
    "indicators",
    "timeseries",
    "spatial",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public query functions (those with a `data_dir` parameter), keyed by name."""
    modules = [
        import_module(f"casetrack.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if not name.startswith("_")
        and inspect.isfunction(function)
        and "data_dir" in inspect.signature(function).parameters
    }
