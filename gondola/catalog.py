"""Catalog of the predefined queries in all packages, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "reports",
    "quality",
    "maintenance",
    "publishing",
    "analytics",
    "matching",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module. Each takes a session and a data directory."""
    modules = [import_module(f"gondola.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
