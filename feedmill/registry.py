"""Registry of the predefined queries available from the command line."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "extract",
    "plans",
    "ingest",
    "backfill",
    "store",
    "quality",
    "analytics",
    "graph",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every ``queries`` module's public functions by name. Each takes (spark, data_dir)."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"feedmill.{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = member
    return queries
