"""Discover named queries: functions that take a Spark session and a directory of input tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "jobs",
    "quality",
    "analytics",
    "streaming",
    "graphs",
    "estimates",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return all functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for package in (
        importlib.import_module(f"ladderlens.{name}") for name in _PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and _is_query(member)
                ):
                    queries[name] = member
    return queries


def _is_query(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
