"""Helpers for array columns, such as the last few months of a time series."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per element inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def median_of_sorted(values: Column) -> Column:
    """Return the median of an array sorted in ascending order, or null if it is empty."""
    count = F.size(values)
    lower = F.get(values, F.shiftright(count - 1, 1))
    upper = F.get(values, F.shiftright(count, 1))
    return (lower + upper) * Decimal("0.5")
