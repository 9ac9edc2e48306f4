"""Move old invoices from the live star schema to an archive that supports the same reports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.money import sum_where
from spendlake.functions.predicates import first_matching_label
from spendlake.integrity.members import aggregate_by_dimension_id
from spendlake.operators.joins import join_null_safe, union_all
from spendlake.operators.periods import collect_invoice_months
from spendlake.reports import defaults
from spendlake.runtime.concurrency import run_concurrently
from spendlake.runtime.scratch import materialize, staging_area
from spendlake.schemas import CHARGE_COLUMNS, DIMENSIONS, Dimension
from spendlake.sources import Tables, Warehouse, facts_between


def archive_invoices(
    spark: SparkSession,
    warehouse_dir: str,
    archive_dir: str,
    before: date = defaults.ARCHIVE_BEFORE,
) -> DataFrame:
    """Move facts invoiced before a date, and the dimension rows they reference, to an archive.

    A dimension row also stays in the live warehouse if a live fact references it. The archive
    commits first and inserts only missing facts, so rerunning after an interruption neither loses
    nor duplicates rows. Returns, for each dimension id, its location and its fact count and cost
    in each warehouse.
    """
    live = Warehouse(spark, warehouse_dir)
    archive = Warehouse(spark, archive_dir)
    if live.root == archive.root:
        raise ValueError("The archive needs a folder of its own.")
    live_tables = live.tables()
    archive_tables = archive.tables()
    is_old = F.col("invoice_date") < before
    old_facts = facts_between(live_tables, None, before).filter(is_old)
    if months := collect_invoice_months(old_facts):
        with staging_area(spark):
            age_flags = {"has_old": F.bool_or(is_old), "all_old": F.bool_and(is_old)}
            flags_by_id = materialize(
                aggregate_by_dimension_id(live_tables["cost_facts"], age_flags)
            )

            def filter_members(
                dimension: Dimension, flag_column: str, how: str
            ) -> DataFrame:
                ids = flags_by_id.filter(
                    (F.col("dimension") == dimension.label) & F.col(flag_column)
                )
                return live_tables[dimension.table].join(
                    ids, F.col(dimension.key) == ids.entity_id, how
                )

            with archive.change() as change:
                to_archive = {
                    d.table: filter_members(d, "has_old", "semi").join(
                        archive_tables[d.table], d.key, "anti"
                    )
                    for d in DIMENSIONS
                }
                join_keys = ["cost_id", *CHARGE_COLUMNS]
                to_archive["cost_facts"] = join_null_safe(
                    old_facts, archive_tables["cost_facts"], join_keys, "anti"
                )
                run_concurrently(
                    spark,
                    (partial(change.append, *item) for item in to_archive.items()),
                )
            with live.change() as change:
                retained_members = {
                    d.table: filter_members(d, "all_old", "anti") for d in DIMENSIONS
                }
                run_concurrently(
                    spark,
                    (
                        partial(change.replace, *item)
                        for item in retained_members.items()
                    ),
                )
                change.append(
                    "cost_facts", change.take_out("cost_facts", months).filter(~is_old)
                )
    return _summarize_entity_locations(live.tables(), archive.tables())


def _summarize_entity_locations(
    live_tables: Tables, archive_tables: Tables
) -> DataFrame:
    def union_totals_and_members(tables: Tables, side: str) -> DataFrame:
        agg_exprs = {"facts": F.count("*"), "cost": F.sum("cost")}
        member_ids = union_all(
            tables[d.table].select(
                F.lit(d.label).alias("dimension"), F.col(d.key).alias("entity_id")
            )
            for d in DIMENSIONS
        )
        combined = aggregate_by_dimension_id(
            tables["cost_facts"], agg_exprs
        ).unionByName(member_ids, allowMissingColumns=True)
        return combined.withColumn("side", F.lit(side))

    side_filters = {side: F.col("side") == side for side in ("live", "archived")}
    in_live, in_archive = (
        F.bool_or(condition & F.isnull("facts")) for condition in side_filters.values()
    )
    location = first_matching_label(
        {
            "both": in_live & in_archive,
            "live": in_live,
            "archive": in_archive,
            "none": F.lit(True),
        }
    )
    fact_count = F.coalesce("facts", F.lit(0))
    return (
        union_totals_and_members(live_tables, "live")
        .unionByName(union_totals_and_members(archive_tables, "archived"))
        .groupBy("dimension", "entity_id")
        .agg(
            location.alias("location"),
            *(
                F.sum(F.when(condition, fact_count).otherwise(0)).alias(f"{side}_rows")
                for side, condition in side_filters.items()
            ),
            *(
                sum_where(condition).alias(f"{side}_cost")
                for side, condition in side_filters.items()
            ),
        )
    )
