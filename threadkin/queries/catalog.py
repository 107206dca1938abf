"""Catalog of queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from threadkin.queries import (
    analytics,
    archive,
    batch,
    graph,
    learning,
    recommendations,
    reports,
    stages,
    stream_graph,
    stream_views,
)

_MODULES = (
    archive,
    batch,
    graph,
    recommendations,
    stream_graph,
    stream_views,
    reports,
    analytics,
    learning,
    stages,
)


@dataclass(frozen=True)
class Query:
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def build_catalog() -> dict[str, Query]:
    """Return the query modules' public functions by name, each with its ``<NAME>_SQL`` constant if defined."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
