"""Discover the named queries available to the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stallbook.queries import (
    categories,
    estimates,
    landing,
    marts,
    products,
    quality,
    sellers,
    streams,
)

_QUERY_MODULES = (
    landing,
    marts,
    streams,
    quality,
    sellers,
    products,
    categories,
    estimates,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
