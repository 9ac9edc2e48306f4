"""Calendar month helpers. A month is represented by its first day."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def invoice_month() -> Column:
    """Truncate the invoice date to its month, aliased as `month`."""
    return F.trunc("invoice_date", "month").alias("month")


def month_number(date_col: Column | str) -> Column:
    """Return an absolute month index, so subtracting two gives a number of calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_sequence(start: Column, count: Column) -> Column:
    """Return an array of `count` consecutive months from `start`. `count` must be at least 1."""
    return F.transform(
        F.sequence(F.lit(0), count - 1), lambda offset: F.add_months(start, offset)
    )


def shift_month(base_date: date, months: int) -> date:
    """Return the first day of the month that is `months` months after `base_date`."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month + 1, 1)


def invoiced_between(first_month: date, last_month: date) -> Column:
    """Build an invoice date filter for an inclusive month range that allows predicate pushdown."""
    # Pass the dates as strings, since PySpark cannot convert a date before the year 1000.
    start, end = (
        F.lit(bound.isoformat()).cast("date") for bound in (first_month, last_month)
    )
    return F.col("invoice_date").between(F.trunc(start, "month"), F.last_day(end))
