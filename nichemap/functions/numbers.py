"""Expressions for standard errors, bins and z-scores."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, sqrt, try_add, try_divide, when

# Differences below this tolerance are treated as floating-point error.
EPSILON = 1e-9


def standard_error(stddev: Column, n: Column) -> Column:
    """Return the standard error of the mean of ``n`` values, or null if ``n`` is zero."""
    return try_divide(stddev, sqrt(n))


def min_sample_size(stddev: Column, target: Column) -> Column:
    """Return the smallest positive n with a standard error strictly below ``target``, or null."""
    estimate = when(target > 0, F.pow(stddev / target, 2)).try_cast("bigint")
    # Rounding can put the square on either side of an integer, so check the adjacent sizes too.
    candidates = [try_add(estimate, lit(offset)) for offset in range(3)]
    return coalesce(*[when(standard_error(stddev, n) < target, n) for n in candidates])


def right_closed_bin(
    value: Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the ``(low, high]`` bin containing ``value``, or null if out of range."""
    bins = zip(edges[:-1], edges[1:], labels, strict=True)
    return coalesce(
        *[when((value > low) & (value <= high), label) for low, high, label in bins]
    )


def snap_to_zero(value: Column, tolerance: float = EPSILON) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with zero."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Standardize a value. If ``stddev`` is zero, centre it without scaling."""
    return snap_to_zero((value - mean) / when(stddev > 0, stddev).otherwise(1.0))
