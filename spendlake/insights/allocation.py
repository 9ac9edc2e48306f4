"""Chargeback of unattributed costs to projects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.money import from_cents, integer_divide, to_cents, sum_where
from spendlake.operators.ordered import with_running_sums
from spendlake.operators.periods import monthly_totals
from spendlake.runtime.scratch import materialize
from spendlake.schemas import TOTAL
from spendlake.sources import Source, open_tables


def shared_cost_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each month's unattributed cost to projects in proportion to their direct cost.

    Only projects with a positive cost are eligible. The largest remainder method keeps the total
    exact: shares are rounded down and leftover cents go to the largest remainders, with ties broken
    by lowest project_id.
    """
    totals = materialize(
        monthly_totals(open_tables(spark, source)["cost_facts"], ["project_id"])
    )
    has_project = F.isnotnull("project_id")
    direct_cost = F.col("cost")
    # Both broadcast tables have one row per calendar month.
    cost_pools = totals.groupBy("month").agg(
        to_cents(sum_where(~has_project)).alias("pool"),
        to_cents(sum_where(has_project & (direct_cost > 0))).alias("base"),
    )
    pool = F.col("pool")
    allocation_base = F.col("base")
    numerator = F.when(direct_cost > 0, F.abs(pool) * to_cents(direct_cost))
    shares = (
        totals.filter(has_project)
        .join(F.broadcast(cost_pools), "month")
        .withColumn(
            "share", F.coalesce(integer_divide(numerator, allocation_base), F.lit(0))
        )
        .withColumn("remainder", numerator % allocation_base)
    )
    residuals = shares.groupBy("month").agg(
        (F.max(F.abs(pool)) - F.sum("share")).alias("leftover")
    )
    ranked = with_running_sums(
        shares,
        ["month"],
        [F.desc_nulls_last("remainder"), "project_id"],
        {"place": F.lit(1)},
    )
    gets_extra_cent = (direct_cost > 0) & (F.col("place") <= F.col("leftover"))
    cents = F.col("share") + gets_extra_cent.cast("int")
    allocated_cost = from_cents(F.when(pool < 0, -cents).otherwise(cents))
    return ranked.join(F.broadcast(residuals), "month").select(
        "project_id",
        "month",
        direct_cost.alias("own_cost"),
        allocated_cost.alias("allocated_cost"),
        (direct_cost + allocated_cost).cast(TOTAL).alias("total_cost"),
    )
