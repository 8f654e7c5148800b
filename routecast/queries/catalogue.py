"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from routecast.queries import (
    current,
    fetching,
    grids,
    histories,
    roads,
    runs,
    skill,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions that take ``spark`` and ``folder``, by name."""
    return {
        name: function
        for module in (roads, fetching, histories, current, grids, runs, skill, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
