"""Sizing of committed use discounts from historical spend."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions.money import safe_divide, total
from spendlake.functions.months import shift_month
from spendlake.functions.predicates import all_not_null
from spendlake.operators.periods import monthly_totals
from spendlake.reports import defaults
from spendlake.schemas import TOTAL
from spendlake.sources import Source, facts_between, open_tables


def commitment_sizing(
    spark: SparkSession,
    source: Source,
    month: date = defaults.MONTH,
    term_months: int = 12,
    discount_percent: int = 30,
) -> DataFrame:
    """Find the monthly commitment that would have maximized savings per project and service.

    A commitment is billed at a discount in each of the `term_months` before `month`, even without
    usage, and covers the month's non-credit charges up to that amount. utilization is the fraction
    that would have been used. Services for which no commitment saves money are excluded.
    """
    if not 0 < discount_percent < 100 or term_months < 1:
        raise ValueError(
            "discount_percent must be from 1 to 99, and term_months at least 1."
        )
    keys = ["project_id", "service_id"]
    term_cost_percent = term_months * (100 - discount_percent)
    # An extra cent of commitment saves money if it is used in at least this many months.
    min_usage_months = term_cost_percent // 100 + 1
    term_bounds = shift_month(month, -term_months), shift_month(month, -1)
    charges = facts_between(open_tables(spark, source), *term_bounds).filter(
        F.isnull("credit_type") & all_not_null(keys)
    )
    cost_desc_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("cost"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    commitment = F.col("commitment")
    covered_cost = total(F.least("cost", "commitment"))
    return (
        monthly_totals(charges, keys)
        .filter(F.col("cost") > 0)
        .withColumn(
            "commitment", F.nth_value("cost", min_usage_months).over(cost_desc_window)
        )
        .filter(commitment.isNotNull())
        .groupBy(*keys, commitment)
        .agg(
            total("cost").alias("on_demand_cost"),
            (covered_cost - commitment * term_cost_percent / 100)
            .cast(TOTAL)
            .alias("saved_cost"),
            safe_divide(covered_cost, commitment * term_months).alias("utilization"),
        )
    )
