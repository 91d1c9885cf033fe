"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "sources",
    "quality",
    "rain",
    "reports",
    "store",
    "studies",
    "spatial",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module. Each takes a session and a table directory."""
    modules = (import_module(f"eventimpact.{package}.queries") for package in _PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
