"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordweir.plans import (
    audits,
    consumers,
    counters,
    counting,
    estimates,
    jobs,
    mining,
    offsets,
    reading,
    recovery,
    running,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    jobs,
    recovery,
    reading,
    counting,
    running,
    offsets,
    consumers,
    audits,
    counters,
    estimates,
    mining,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_sql(name: str) -> str | None:
    """Return the query's equivalent SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
