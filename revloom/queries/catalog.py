"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from revloom.queries import (
    articles,
    comparisons,
    contributors,
    estimates,
    graph,
    histories,
    live,
    pages,
    predictions,
    updates,
    years,
)

Query = Callable[..., DataFrame]

_MODULES = (
    pages,
    articles,
    years,
    comparisons,
    contributors,
    histories,
    updates,
    live,
    estimates,
    graph,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
