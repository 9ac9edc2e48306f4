"""Exact arithmetic on monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spendlake.schemas import TOTAL

Threshold = Decimal | int

WHOLE_NUMBER = DecimalType(38, 0)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL)


def or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def sum_where(condition: Column, amount: str = "cost") -> Column:
    """Sum `amount` over the rows matching `condition`, returning 0 if there are none."""
    return or_zero(F.sum(F.when(condition, F.col(amount))))


def to_cents(amount: Column) -> Column:
    """Convert to integer cents, with enough precision to multiply two amounts without rounding."""
    return (amount * 100).cast(WHOLE_NUMBER)


def from_cents(cents: Column, data_type: DecimalType = TOTAL) -> Column:
    return (cents * Decimal("0.01")).cast(data_type)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient truncated toward zero, as a bigint."""
    return F.call_function("div", dividend, divisor)


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide integers exactly, rounding half away from zero. `divisor` must be positive."""
    remainder = dividend % divisor
    adjustment = (
        F.when(remainder * 2 >= divisor, 1)
        .when(remainder * 2 <= -divisor, -1)
        .otherwise(0)
    )
    return ((dividend - remainder) / divisor).cast(WHOLE_NUMBER) + adjustment


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is zero."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def percent_change(cost: Column, previous: Column) -> Column:
    """Return the integer percent change from `previous` to `cost`, rounded half away from zero.

    A null previous cost gives 0, a zero one uses a divisor of 1, and a negative one keeps its sign.
    Spark's decimal division loses too much precision to round large totals correctly, so half a
    percent is added to the magnitude of the change before truncating.
    """
    base = F.when(previous == 0, 1).otherwise(previous)
    half_percent = F.when(cost < previous, -F.abs(base)).otherwise(F.abs(base))
    return F.coalesce(
        integer_divide((cost - previous) * 200 + half_percent, base * 2), F.lit(0)
    )
