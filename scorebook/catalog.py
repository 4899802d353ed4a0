"""Catalog of the built-in queries from all packages, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "documents",
    "plans",
    "quality",
    "reports",
    "ratings",
    "networks",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each `queries` module by name. Each takes a SparkSession and an input path."""
    modules = (
        importlib.import_module(f"scorebook.{package}.queries") for package in PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
