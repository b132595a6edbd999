"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbside.queries import (
    insights,
    live,
    processing,
    quality,
    reports,
    roads,
    routing,
    serving,
    spatial,
    uploads,
)

MODULES = (
    processing,
    uploads,
    quality,
    serving,
    reports,
    spatial,
    roads,
    routing,
    live,
    insights,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
