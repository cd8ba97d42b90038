"""Helpers that control when Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to prevent re-evaluation.

    Select the result under its own alias. Spark inlines an ordinary column's expression into
    downstream filters and per-element array lambdas, but never inlines across a generator.
    """
    return explode(array(expr))
