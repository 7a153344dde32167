"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from valuescreen.queries import (
    backtests,
    companies,
    loads,
    models,
    prices,
    reports,
    runs,
    stages,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    runs,
    stages,
    loads,
    reports,
    backtests,
    companies,
    prices,
    models,
    streams,
    steps,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
