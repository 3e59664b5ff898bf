"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tenderflow.plans import (
    cleaning,
    history,
    learning,
    linking,
    market,
    profiling,
    prospecting,
    publishing,
    quality,
    searching,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    profiling,
    cleaning,
    publishing,
    market,
    searching,
    prospecting,
    quality,
    history,
    linking,
    streams,
    learning,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
