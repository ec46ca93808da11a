"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    customers,
    estimates,
    etl,
    loading,
    models,
    products,
    quality,
    reports,
    streams,
    trends,
)

_TOPIC_MODULES = (
    etl,
    reports,
    loading,
    quality,
    trends,
    products,
    customers,
    streams,
    estimates,
    models,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in _TOPIC_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
