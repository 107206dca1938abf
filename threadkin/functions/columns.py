"""Small helpers for building column lists."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def sort_keys(order_by: Sequence[str]) -> list[Column]:
    """Build sort expressions from strings such as ``"url"`` and ``"weight desc"``."""
    return [
        F.desc(name.removesuffix(" desc")) if name.endswith(" desc") else F.asc(name)
        for name in order_by
    ]


def descending(columns: Sequence[str]) -> list[str]:
    return [f"{name} desc" for name in columns]


def optimizer_barrier(column: Column | str) -> Column:
    """Return the same value through a generator, so that the optimizer cannot inline the expression.

    An expensive expression is then evaluated once per row, however many filters use it.
    """
    return F.explode_outer(F.array(column))
