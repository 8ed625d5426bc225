"""Registry for looking up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shortlens.queries import (
    analytics,
    dashboards,
    database,
    estimates,
    feeds,
    ingest,
    matching,
    quality,
    releases,
    reports,
    streams,
    views,
    wide,
)

_QUERY_MODULES = (
    ingest,
    feeds,
    views,
    reports,
    dashboards,
    wide,
    quality,
    releases,
    database,
    analytics,
    matching,
    estimates,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
