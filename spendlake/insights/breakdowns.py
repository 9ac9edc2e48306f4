"""Cost breakdowns: subtotals, hierarchy rollups, rankings and credit coverage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions.money import or_zero, safe_divide, total, sum_where
from spendlake.functions.months import invoice_month
from spendlake.operators.ordered import with_running_sums
from spendlake.operators.periods import invoice_totals, monthly_totals
from spendlake.operators.sizes import shuffle_partitions
from spendlake.runtime.scratch import materialize
from spendlake.schemas import TOTAL
from spendlake.sources import Source, facts_between, open_tables


def cost_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of row counts and cost by project, service and month, including the grand total.

    subtotal_level is a bitmask: 4 for all projects, 2 for all services and 1 for all months.
    It distinguishes a subtotal from a group with a null id.
    """
    keys = ["project_id", "service_id", "month"]
    # Levels 0 and 4: totals by service and month, per project and across all projects.
    base_totals = (
        open_tables(spark, source)["cost_facts"]
        .withColumn("month", invoice_month())
        .groupingSets([keys, keys[1:]], *keys)
        .agg(
            F.grouping_id().cast("int").alias("subtotal_level"),
            F.count("*").alias("row_count"),
            total("cost").alias("cost"),
        )
    )
    # After partitioning by project, the coarser levels need no shuffle. Rows per project are
    # bounded by services times months, regardless of skew. Each task holds both partial and final
    # aggregates, so use twice the usual number of partitions.
    by_project = base_totals.repartition(2 * shuffle_partitions(spark), "project_id")
    level = F.col("subtotal_level")
    return (
        by_project.withColumn("subtotal_level", F.explode(F.sequence(level, level + 3)))
        .groupBy(
            "subtotal_level",
            "project_id",
            F.when(level.bitwiseAND(2) == 0, F.col("service_id")).alias("service_id"),
            F.when(level.bitwiseAND(1) == 0, F.col("month")).alias("month"),
        )
        .agg(F.sum("row_count").alias("row_count"), total("cost").alias("total_cost"))
    )


def hierarchy_cost_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up all-time cost by organization and folder, both direct and including descendants."""
    tables = open_tables(spark, source)
    project_costs = (
        tables["cost_facts"].groupBy("project_id").agg(total("cost").alias("cost"))
    )
    folder_costs = (
        tables["projects"]
        .join(project_costs, "project_id", "left")
        .groupBy("project_hierarchy")
        .agg(F.count("*").alias("project_count"), total("cost").alias("cost"))
        .withColumn("pieces", F.array_remove(F.split("project_hierarchy", "/"), ""))
    )
    depth = F.col("depth")
    return (
        folder_costs.filter(F.size("pieces") > 0)
        .withColumn("depth", F.explode(F.sequence(F.lit(1), F.size("pieces"))))
        .groupBy(
            F.array_join(F.slice("pieces", 1, depth), "/").alias("node_path"), "depth"
        )
        .agg(
            F.sum("project_count").alias("project_count"),
            sum_where(depth == F.size("pieces")).alias("direct_cost"),
            or_zero(total("cost")).alias("total_cost"),
        )
        .select(
            "node_path",
            F.when(depth > 1, F.regexp_replace("node_path", r"/[^/]*\z", "")).alias(
                "parent_path"
            ),
            "depth",
            "project_count",
            "direct_cost",
            "total_cost",
        )
    )


def service_month_matrix(
    spark: SparkSession, source: Source, year: int = 2023
) -> DataFrame:
    """Pivot a year's cost per service name into columns m01 to m12, null if there is no charge."""
    tables = open_tables(spark, source)
    facts = facts_between(tables, date(year, 1, 1), date(year, 12, 1))
    month_cols = (
        total(F.when(F.month("invoice_date") == month, F.col("cost"))).alias(
            f"m{month:02d}"
        )
        for month in range(1, 13)
    )
    return (
        invoice_totals(facts, ["service_id"])
        .join(tables["services"], "service_id")
        .groupBy("service_name")
        .agg(*month_cols, total("cost").alias("year_cost"))
    )


def credit_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report gross cost, credits and net cost per project and month to show reliance on credits.

    coverage is the fraction of a positive gross cost offset by credits. main_credit_type is the
    credit type with the largest savings.
    """
    totals_by_type = monthly_totals(
        open_tables(spark, source)["cost_facts"], ["project_id", "credit_type"]
    )
    is_credit = F.isnotnull("credit_type")
    gross = F.col("gross_cost")
    credits = F.col("credit_cost")
    return (
        totals_by_type.groupBy("project_id", "month")
        .agg(
            sum_where(~is_credit).alias("gross_cost"),
            sum_where(is_credit).alias("credit_cost"),
            total("cost").alias("net_cost"),
            F.min(F.when(is_credit, F.struct("cost", "credit_type"))).alias("main"),
        )
        .withColumn("coverage", F.when(gross > 0, safe_divide(-credits, gross)))
        .withColumn("main_credit_type", F.col("main.credit_type"))
        .drop("main")
    )


def top_services_per_project(
    spark: SparkSession, source: Source, limit: int = 3
) -> DataFrame:
    """Return each project's top services by cost, with their share if its total is positive."""
    tables = open_tables(spark, source)
    # A project has at most one row per service, so the service count bounds each window partition.
    project_window = Window.partitionBy("project_id")
    rank_window = project_window.orderBy(F.desc("total_cost"), "service_id")
    project_cost = F.col("project_cost")
    return (
        tables["cost_facts"]
        .groupBy("project_id", "service_id")
        .agg(total("cost").alias("total_cost"))
        .join(tables["services"], "service_id")
        .withColumn("position", F.row_number().over(rank_window))
        .withColumn("project_cost", F.sum("total_cost").over(project_window))
        .filter(F.col("position") <= limit)
        .join(tables["projects"], "project_id")
        .select(
            "project_id",
            "position",
            "project_name",
            "service_id",
            "service_name",
            "total_cost",
            F.when(
                project_cost > 0, safe_divide(F.col("total_cost"), project_cost)
            ).alias("cost_share"),
        )
    )


def project_spend_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank projects with a positive all-time cost in descending order, with cumulative cost.

    in_top_80 flags the smallest set of projects that accounts for 80 percent of the total.
    """
    project_totals = materialize(
        open_tables(spark, source)["cost_facts"]
        .filter(F.isnotnull("project_id"))
        .groupBy("project_id")
        .agg(total("cost").alias("total_cost"))
        .filter(F.col("total_cost") > 0)
    )
    grand_total = project_totals.agg(total("total_cost")).scalar()
    cost = F.col("total_cost")
    cumulative_cost = F.col("cumulative_cost").cast(TOTAL)
    ranked = with_running_sums(
        project_totals,
        [],
        [cost.desc(), "project_id"],
        {"position": F.lit(1), "cumulative_cost": cost},
    )
    return ranked.select(
        "project_id",
        "position",
        "total_cost",
        cumulative_cost.alias("cumulative_cost"),
        safe_divide(cumulative_cost, grand_total).alias("cumulative_share"),
        ((cumulative_cost - cost) * 100 < grand_total * 80).alias("in_top_80"),
    )
