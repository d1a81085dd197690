"""Catalog of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spokeflow.queries import (
    dashboard,
    demand,
    polls,
    refresh,
    rides,
    stock,
    streams,
    training,
    usage,
)

QUERY_MODULES = (
    polls,
    rides,
    demand,
    stock,
    usage,
    training,
    dashboard,
    streams,
    refresh,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
