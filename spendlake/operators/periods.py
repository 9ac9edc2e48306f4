"""Per-period aggregations, the first step of every time series analysis.

Each series is reduced to one row per period regardless of its fact count, so the number of periods
bounds the size of any window or array over it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from spendlake.functions.money import total
from spendlake.functions.months import invoice_month


def collect_invoice_months(df: DataFrame) -> list[date]:
    """Collect the distinct invoice months. The list stays small regardless of input size."""
    return [row.month for row in df.select(invoice_month()).distinct().collect()]


def invoice_totals(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum cost by key and invoice date."""
    return facts.groupBy(*keys, "invoice_date").agg(total("cost").alias("cost"))


def monthly_totals(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum cost by key and invoice month."""
    return facts.groupBy(*keys, invoice_month()).agg(total("cost").alias("cost"))
