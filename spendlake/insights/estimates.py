"""Cost metrics that use sketches, filters and sampling to minimize shuffles of large fact tables."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions.money import integer_divide, total
from spendlake.functions.months import invoice_month
from spendlake.functions.predicates import all_not_null
from spendlake.operators.ordered import with_running_sums
from spendlake.runtime.scratch import materialize
from spendlake.runtime.session import overriding
from spendlake.schemas import TOTAL
from spendlake.sources import Source, open_tables

# 2**14 registers give a standard error of 0.8 percent, and small counts are exact.
_SKETCH_BITS = 14

# Groups per task (at most 64 MB of sketches) before falling back to sort-based aggregation.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"
}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_PERCENTILES = (50, 90, 99)

# Hash buckets per possible heavy hitter, enough that few other pairs collide with one.
_BUCKETS_PER_HEAVY_PAIR = 32

# cost_id is unique, so a block of 2**10 consecutive ids holds at most that many facts.
_BLOCK_BITS = 10


def approx_service_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each service's distinct projects and SKUs, per month and all-time (null month).

    Fixed-size HyperLogLog sketches are shuffled instead of ids. The monthly sketches are merged
    for the all-time count, so the facts are scanned once.
    """
    id_columns = {"project_count": "project_id", "sku_count": "sku_id"}

    def build_sketch(column: str) -> Column:
        # Hash first: sketches ignore empty strings, which are valid ids here.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS
        )

    monthly_sketches = (
        open_tables(spark, source)["cost_facts"]
        .filter(F.isnotnull("service_id"))
        .groupBy("service_id", invoice_month())
        .agg(
            F.count("*").alias("row_count"),
            *(build_sketch(c).alias(n) for n, c in id_columns.items()),
        )
    )
    with overriding(spark, _SKETCH_AGGREGATION_CONF):
        monthly_sketches = materialize(monthly_sketches)
    grouping_sets = [["service_id", "month"], ["service_id"]]
    return monthly_sketches.groupingSets(grouping_sets, "service_id", "month").agg(
        F.sum("row_count").alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in id_columns
        ),
    )


def approx_cost_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate cost percentiles and the maximum per service, to guide alert thresholds.

    Each percentile is an observed cost, with a rank error of at most 0.1 percent.
    """
    fractions = [percentile / 100 for percentile in _PERCENTILES]
    return (
        open_tables(spark, source)["cost_facts"]
        .filter(F.isnull("credit_type") & (F.col("cost") > 0))
        .groupBy("service_id")
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx("cost", fractions, _QUANTILE_ACCURACY).alias("costs"),
            F.max("cost").alias("max_cost"),
        )
        .select(
            "service_id",
            "row_count",
            *(
                F.col("costs")[i].alias(f"p{pct}_cost")
                for i, pct in enumerate(_PERCENTILES)
            ),
            "max_cost",
        )
    )


def heavy_spend_pairs(
    spark: SparkSession, source: Source, min_share: Decimal = Decimal("0.002")
) -> DataFrame:
    """Find the (project, SKU) pairs that account for at least `min_share` of total positive cost.

    Cost is first aggregated into a fixed number of hash buckets. A heavy hitter's bucket must also
    meet the threshold, so only the few pairs in those buckets are aggregated individually. The
    others are never shuffled, and estimated_cost is exact.
    """
    pair_keys = ["project_id", "sku_id"]
    bucket_count = int(_BUCKETS_PER_HEAVY_PAIR / min_share)
    charges = (
        open_tables(spark, source)["cost_facts"]
        .filter((F.col("cost") > 0) & all_not_null(pair_keys))
        .withColumn("bucket", F.pmod(F.hash(*pair_keys), F.lit(bucket_count)))
    )
    is_heavy_hitter = F.col("estimated_cost") >= F.col("overall_cost") * min_share
    bucket_totals = charges.groupBy("bucket").agg(total("cost").alias("estimated_cost"))
    overall_cost = F.sum("estimated_cost").over(Window.partitionBy()).cast(TOTAL)
    # At most 1 / min_share buckets can meet the threshold.
    candidate_buckets = bucket_totals.withColumn("overall_cost", overall_cost).filter(
        is_heavy_hitter
    )
    return (
        charges.join(
            F.broadcast(candidate_buckets.select("bucket", "overall_cost")), "bucket"
        )
        .groupBy(*pair_keys, "overall_cost")
        .agg(total("cost").alias("estimated_cost"))
        .filter(is_heavy_hitter)
        .select(*pair_keys, "estimated_cost", "overall_cost")
    )


def charge_audit_sample(
    spark: SparkSession, source: Source, sample_size: int = 1000
) -> DataFrame:
    """Draw a deterministic monetary unit sample of positive charges, weighting each cent equally.

    `sample_size` evenly spaced points are placed along the cumulative cost in cost_id order; hits
    counts the points that fall within a charge. Points are first assigned to blocks of ids, so
    only the facts in sampled blocks are shuffled and sorted.
    """
    charges = (
        open_tables(spark, source)["cost_facts"]
        .filter(F.col("cost") > 0)
        .select("cost_id", "project_id", "invoice_date", "cost")
        .withColumn("block", F.shiftright("cost_id", _BLOCK_BITS))
    )
    block_totals = materialize(
        charges.groupBy("block").agg(total("cost").alias("cost"))
    )
    overall_cost = block_totals.agg(total("cost")).scalar()

    def count_points_up_to(amount: Column) -> Column:
        return integer_divide(amount.cast(TOTAL) * sample_size, overall_cost)

    end = F.col("cost_so_far")
    start = F.col("cost_so_far") - F.col("cost")
    hits = (count_points_up_to(end) - count_points_up_to(start)).cast("int")
    # At most sample_size blocks contain a sample point.
    sampled_blocks = (
        with_running_sums(block_totals, [], ["block"], {"cost_so_far": F.col("cost")})
        .filter(hits > 0)
        .select("block", start.alias("cost_before"))
    )
    block_running_cost = F.sum("cost").over(
        Window.partitionBy("block").orderBy("cost_id")
    )
    return (
        charges.join(F.broadcast(sampled_blocks), "block")
        .withColumn("cost_so_far", F.col("cost_before") + block_running_cost)
        .select("cost_id", "project_id", "invoice_date", "cost", hits.alias("hits"))
        .filter(F.col("hits") > 0)
    )
