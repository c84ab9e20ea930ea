"""Numeric expressions that safely handle null, zero and infinite values."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    floor,
    lit,
    make_date,
    signum,
    stddev_pop,
    try_divide,
    when,
)


def finite(value: Column) -> Column:
    """Cast the value to double, replacing NaN and infinity with null."""
    value = value.cast("double")
    return when(F.abs(value) < math.inf, value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return when(denominator > 0, numerator / denominator)


def decimal_share(count: Column, fraction: float) -> Column:
    """Multiply `count` by `fraction` as decimals; in floating point, 0.55 * 100 exceeds 55."""
    return count.cast("decimal(19,0)") * lit(Decimal(str(fraction)))


def month_index(year: Column, month: Column) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    return year.cast("bigint") * 12 + month - 1


def month_start_date(index: Column) -> Column:
    """Convert a `month_index` to the first day of that month."""
    return make_date(floor(index / 12), index % 12 + 1, lit(1))


def has_multiple_values(value: Column) -> Column:
    """Return whether a group has more than one distinct value (aggregate).

    Compares min and max because rounding error can give a constant group a nonzero variance.
    """
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Compute Pearson's r over non-null pairs (aggregate); null if either column is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        when(F.abs(r) > 1, signum(r)).otherwise(r),
    )
