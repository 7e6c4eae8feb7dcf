"""Vector arithmetic on arrays of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, zip_with


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
