"""Row predicates shared across jobs."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.schemas import REQUIRED_COLUMNS


def all_not_null(columns: Iterable[str]) -> Column:
    """True if none of the columns is null."""
    return reduce(and_, map(F.isnotnull, columns))


def is_complete() -> Column:
    """True for a staged charge that has no parse error and all required values."""
    return all_not_null(REQUIRED_COLUMNS) & F.isnull("fault")


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first matching condition, or null if none matches."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def evaluate_once(expr: Column) -> Column:
    """Prevent Spark from re-evaluating an expensive expression in each downstream filter."""
    return F.explode(F.array(expr))


def is_metered() -> Column:
    """True for a non-credit charge with a SKU and positive usage, so it has a unit price."""
    return F.isnull("credit_type") & F.isnotnull("sku_id") & (F.col("usage_amount") > 0)
