"""Operations on small dense vectors stored in array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def vector_sum(vector: str, size: int, weight: str = "1") -> Column:
    """Aggregate vectors into a weighted sum, using one ``sum`` per element to allow map-side aggregation."""
    sums = ", ".join(f"sum({weight} * {vector}[{index}])" for index in range(size))
    return expr(f"array({sums})")


def dot(left: str, right: str, size: int) -> Column:
    """Return the dot product of two vectors."""
    return expr(
        " + ".join(f"{left}[{index}] * {right}[{index}]" for index in range(size))
    )
