"""Expressions over dense vectors stored as ``array<double>`` columns.

When the dimension is known, expressions are unrolled into one term per component. Spark generates
code for these, whereas it interprets the lambdas of ``transform`` and ``aggregate``.
"""

from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit, sqrt, zip_with


def component_names(columns: Sequence[str]) -> list[str]:
    """Return the names ``c1, c2, ...`` found in ``columns``, stopping at the first missing one."""
    return list(takewhile(set(columns).__contains__, (f"c{i}" for i in count(1))))


def pack_vector(columns: Sequence[str]) -> Column:
    """Assemble numeric columns into a vector."""
    return expr(f"CAST(array({', '.join(columns)}) AS ARRAY<DOUBLE>)")


def unpack_vector(vector: str, columns: Sequence[str]) -> list[Column]:
    """Extract the leading elements of a vector into separate columns."""
    return [expr(f"{vector}[{i}] AS {name}") for i, name in enumerate(columns)]


def as_components(vector: str, width: int) -> list[Column]:
    """Expand a vector into columns ``c1`` to ``c<width>``, zero-padding if it is shorter."""
    return [expr(f"coalesce(get({vector}, {i}), 0D) AS c{i + 1}") for i in range(width)]


def elementwise_sum(vector: str, width: int, weight: str = "1") -> Column:
    """Aggregate vectors into an element-wise weighted sum, treating missing elements as zero."""
    sums = (f"sum({weight} * coalesce(get({vector}, {i}), 0))" for i in range(width))
    return expr(f"array({', '.join(sums)})")


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm of a vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two vectors of the same dimension."""
    return sqrt(squared_norm(zip_with(left, right, lambda a, b: a - b)))
