"""Query registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries import (
    baskets,
    customers,
    dashboard,
    demand,
    lines,
    operations,
    serving,
    stock,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    lines,
    baskets,
    demand,
    stock,
    customers,
    streams,
    dashboard,
    serving,
    operations,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
