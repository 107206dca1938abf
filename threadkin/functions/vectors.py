"""Arithmetic on low-dimensional vectors stored as array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x.cast("double") * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def l2_normalize(vector: Column | str) -> Column:
    """Scale a vector to unit L2 norm. The zero vector is returned unchanged."""
    norms = F.array_repeat(F.sqrt(dot(vector, vector)), F.size(vector))
    return F.zip_with(
        vector, norms, lambda x, norm: F.zeroifnull(F.try_divide(x, norm))
    )
