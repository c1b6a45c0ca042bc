"""The catalogue of named queries: the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "targeting",
    "delivery",
    "tracking",
    "analytics",
    "maintenance",
    "streaming",
    "network",
    "models",
    "sources",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query by name. Each takes a session and the folder of the tables; further parameters have defaults."""
    modules = [import_module(f"latchwork.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
