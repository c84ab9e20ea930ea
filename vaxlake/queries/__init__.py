"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries call the library's functions on the input tables with default settings. Those that wrap a
job run it end to end on an empty scratch lake that exists for the lifetime of the application.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vaxlake.queries import (
    catalog,
    cleaning,
    coverage,
    files,
    people,
    population,
    risk,
    segments,
    statistics,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    catalog,
    files,
    population,
    cleaning,
    coverage,
    people,
    statistics,
    streams,
    segments,
    risk,
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
