"""Integrity checks for the stored star schema, since Parquet does not enforce key constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.money import total, sum_where
from spendlake.functions.months import invoice_month
from spendlake.functions.predicates import all_not_null
from spendlake.integrity.members import aggregate_by_dimension_id
from spendlake.operators.groups import with_group_aggregates
from spendlake.operators.joins import lookup, union_all
from spendlake.runtime.scratch import materialize
from spendlake.schemas import (
    CHARGE_COLUMNS,
    CHARGE_KEY,
    DIMENSIONS,
    DIMENSION_KEYS,
    PROJECT,
    SERVICE,
    SKU,
    TOTAL,
    Dimension,
)
from spendlake.sources import Source, open_tables, write_output


def _tally(groups: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Return one row per check, summing row_count and cost over the groups that match it."""
    findings = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(F.sum(F.when(condition, F.col("row_count"))), F.lit(0)).alias(
                "row_count"
            ),
            sum_where(condition).alias("affected_cost"),
        )
        for name, condition in checks.items()
    )
    return groups.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))


def _check_dimension(
    totals_by_id: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    key, label = dimension.key, dimension.label
    fact_totals = totals_by_id.filter(F.col("dimension") == label).withColumnRenamed(
        "entity_id", key
    )
    joined = fact_totals.join(
        members.select(key, F.lit(True).alias("member")), key, "full"
    )
    return _tally(
        joined.withColumn("row_count", F.coalesce("facts", F.lit(1))),
        {
            f"null_{label}": F.isnull(key),
            f"orphan_{label}": F.isnotnull(key) & F.isnull("member"),
            f"unused_{label}": F.isnull("facts"),
        },
    )


def star_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the affected row count and cost for each of eleven star schema integrity checks.

    Each dimension is checked for null foreign keys, orphaned facts and unreferenced members. Facts
    are also checked for duplicate keys and usage periods that end before they start.
    """
    tables = open_tables(spark, source)
    facts = tables["cost_facts"]
    duplicate_totals = (
        facts.filter(all_not_null(CHARGE_KEY))
        .groupBy(*CHARGE_KEY)
        .agg(
            (F.count("*") - 1).alias("row_count"),
            (total("cost") - F.min_by("cost", "cost_id")).alias("cost"),
        )
    )
    is_reversed = F.col("usage_end_date") < F.col("usage_start_date")
    aggregates = {
        "facts": F.count("*"),
        "cost": total("cost"),
        "reversed": F.struct(
            F.count_if(is_reversed).alias("row_count"),
            sum_where(is_reversed).alias("cost"),
        ),
    }
    totals_by_id = materialize(aggregate_by_dimension_id(facts, aggregates))
    # Any one dimension's groups count every fact exactly once.
    reversed_totals = totals_by_id.filter(F.col("dimension") == SERVICE.label).select(
        "reversed.*"
    )
    return union_all(
        [
            *(_check_dimension(totals_by_id, tables[d.table], d) for d in DIMENSIONS),
            _tally(duplicate_totals, {"repeated_key": F.col("row_count") > 0}),
            _tally(reversed_totals, {"reversed_period": F.col("row_count") > 0}),
        ]
    )


def double_loaded_charges(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return facts that duplicate an earlier one except for cost_id, and write a deduplicated table.

    When an invoice is loaded twice, rows with a null in the unique key bypass deduplication. Row
    hashes are counted first, so only the few facts with a duplicate hash are compared in full. The
    output table is `cleaned_cost_facts` under `output_dir`; the source is not modified.
    """
    facts = open_tables(spark, source)["cost_facts"]
    hashed = facts.select(
        "cost_id", *CHARGE_COLUMNS, F.xxhash64(*CHARGE_COLUMNS).alias("hash")
    )
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    candidates = materialize(
        lookup(hashed, duplicate_hashes, ["hash"], "left_semi", spread_by=["cost_id"])
    )
    candidates_with_stats = with_group_aggregates(
        candidates,
        ["hash", *CHARGE_COLUMNS],
        {"kept_cost_id": F.min("cost_id"), "copies": F.count("*")},
    )
    duplicates = materialize(
        candidates_with_stats.filter(F.col("cost_id") != F.col("kept_cost_id")).select(
            "cost_id", "kept_cost_id", "copies", "project_id", "invoice_date", "cost"
        )
    )
    deduplicated = facts.join(duplicates.select("cost_id"), "cost_id", "left_anti")
    write_output(deduplicated, output_dir, "cleaned_cost_facts")
    return duplicates


def unattributed_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly cost that reports by name omit due to null or orphaned foreign keys."""
    tables = open_tables(spark, source)

    def get_member_flags(dimension: Dimension) -> DataFrame:
        flag = F.lit(True).alias(f"has_{dimension.label}")
        return tables[dimension.table].select(dimension.key, flag)

    facts = tables["cost_facts"].select(
        "cost_id", *DIMENSION_KEYS, "cost", "invoice_date"
    )
    for dimension in (SERVICE, SKU):
        facts = lookup(
            facts,
            get_member_flags(dimension),
            [dimension.key],
            "left",
            spread_by=["cost_id"],
        )
    # The project dimension may be too large to broadcast, so aggregate the facts before the join.
    project_totals = (
        facts.groupBy("project_id", "invoice_date", "has_service", "has_sku")
        .agg(F.count("*").alias("row_count"), total("cost").alias("cost"))
        .join(get_member_flags(PROJECT), "project_id", "left")
    )
    is_attributed = all_not_null(f"has_{d.label}" for d in DIMENSIONS)
    return project_totals.groupBy(invoice_month()).agg(
        total("cost").alias("total_cost"),
        *(
            sum_where(F.isnull(f"has_{d.label}")).alias(f"no_{d.label}_cost")
            for d in DIMENSIONS
        ),
        sum_where(is_attributed).alias("attributed_cost"),
        F.sum(F.when(is_attributed, 0).otherwise(F.col("row_count"))).alias(
            "unattributed_rows"
        ),
    )


def excess_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Find usage months in which a project's credits for a SKU exceed its charges for that SKU.

    Credits offset usage, so an excess suggests a charge that was rejected, has not been billed
    yet, or is missing one of its ids. Null ids are grouped as a distinct value.
    """
    is_credit = F.isnotnull("credit_type")
    excess = -F.col("credit_cost") - F.greatest("gross_cost", F.lit(0))
    return (
        open_tables(spark, source)["cost_facts"]
        .groupBy(
            *DIMENSION_KEYS, F.trunc("usage_start_date", "month").alias("usage_month")
        )
        .agg(
            sum_where(~is_credit).alias("gross_cost"),
            sum_where(is_credit).alias("credit_cost"),
        )
        .withColumn("excess_credit", excess.cast(TOTAL))
        .filter(F.col("excess_credit") > 0)
    )
