"""Helpers for avoiding repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression in a single-row generator to block predicate pushdown.

    The optimizer inlines a column's expression into every filter that it pushes below the
    projection. Filters on a generator's output can't be pushed down, so an expensive expression
    such as a parser is evaluated only once per row.
    """
    return explode(array(expr))
