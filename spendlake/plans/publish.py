"""Publish reports and dashboard tables from the star schema, each as a plain Parquet folder."""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake import reports
from spendlake.functions.money import Threshold, total
from spendlake.functions.months import invoice_month
from spendlake.functions.predicates import first_matching_label
from spendlake.operators.joins import lookup, union_all
from spendlake.operators.sizes import fits_one_task, is_broadcastable
from spendlake.plans.export_load import full_refresh
from spendlake.reports import defaults
from spendlake.reports.invoice_lines import (
    build_candidate_tables,
    compute_series_totals,
)
from spendlake.runtime.concurrency import run_concurrently
from spendlake.runtime.scratch import (
    materialize,
    new_scratch_path,
    create_session_folder,
    staging_area,
)
from spendlake.runtime.session import overriding
from spendlake.schemas import (
    CHARGE_COLUMNS,
    DIMENSIONS,
    DIMENSION_KEYS,
    PROJECT,
    SERVICE,
    SKU,
)
from spendlake.sources import Source, Tables, open_tables, write_output

# Each task streams the wide table to one file per month and falls back to sorting beyond this many
# open files. Every open file buffers a row group, so these two limits bound task memory.
_OPEN_MONTHS = 32
_ROW_GROUP_BYTES = 16 * 1024**2


@dataclass(frozen=True)
class ReportSettings:
    """Parameters for the standard reports."""

    min_cost: Threshold = defaults.MIN_COST
    min_percent: int = defaults.MIN_PERCENT
    project_id: str = defaults.PROJECT_ID
    invoice_date: date = defaults.INVOICE_DATE


@dataclass(frozen=True)
class _Report:
    """A report's builder function, main measure column and inputs.

    Reports that need only totals read a shared pre-aggregate instead of the facts. `summed_by` is
    a dimension key, for its cost per invoice date, or "series", for the all-time cost per series.
    """

    build: Callable[..., DataFrame]
    measure: str
    settings: tuple[str, ...] = ()
    summed_by: str | None = None


_CHANGE_PARAMS = ("invoice_date", "min_percent")

_LINE_CHANGE_REPORT = _Report(
    reports.row_percent_change, "percent_change", ("min_percent",)
)
_SERIES_REPORTS = (
    _Report(reports.running_cost_growth, "running_cost", ("min_cost",)),
    _Report(reports.top_cost_rows, "cost"),
    _Report(reports.cost_by_service_project, "total_cost", ("min_cost",), "series"),
)
_INVOICE_REPORTS = (
    _Report(reports.cost_by_project, "total_cost", ("min_cost",), "project_id"),
    _Report(reports.monthly_cost_by_project, "total_cost", (), "project_id"),
    _Report(
        reports.project_percent_change, "percent_change", _CHANGE_PARAMS, "project_id"
    ),
    _Report(reports.credit_savings, "saved_cost", (), "service_id"),
    _Report(
        reports.monthly_cost_for_project, "total_cost", ("project_id",), "service_id"
    ),
    _Report(reports.monthly_cost, "monthly_cost", (), "service_id"),
    _Report(reports.cost_by_service, "total_cost", ("min_cost",), "service_id"),
    _Report(reports.monthly_cost_by_service, "service_cost", (), "service_id"),
    _Report(
        reports.service_percent_change, "percent_change", _CHANGE_PARAMS, "service_id"
    ),
    _Report(reports.sku_usage_cost, "total_cost", (), "sku_id"),
    _Report(reports.monthly_usage_cost_by_sku, "total_cost", (), "sku_id"),
)


def _aggregate_by_invoice(facts: DataFrame, project_id: str) -> dict[str, DataFrame]:
    """Aggregate cost and usage by invoice date for all three dimension keys in a single scan.

    The service totals are also grouped by credit type and split the given project from the rest.
    """
    grains = (
        ["project_id"],
        ["service_id", "credit_type", "chosen_project"],
        ["sku_id"],
    )
    group_keys = [key for grain in grains for key in grain]
    aggregated = (
        facts.withColumn(
            "chosen_project", F.when(F.col("project_id") == project_id, project_id)
        )
        .groupingSets(
            [[*grain, "invoice_date"] for grain in grains], *group_keys, "invoice_date"
        )
        .agg(
            first_matching_label(
                {key: F.grouping(key) == 0 for key in DIMENSION_KEYS}
            ).alias("summed_by"),
            *(total(column).alias(column) for column in ("cost", "usage_amount")),
        )
        .withColumn("project_id", F.coalesce("project_id", "chosen_project"))
        .drop("chosen_project")
    )
    # Partition by grain so that each report scans only the aggregates it needs.
    materialized = write_output(
        aggregated,
        new_scratch_path(facts.sparkSession),
        "sums",
        partition_by="summed_by",
    )
    return {
        key: materialized.filter(F.col("summed_by") == key) for key in DIMENSION_KEYS
    }


def report_suite_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Write each of the 15 standard reports to `<output_dir>/<report>`, overwriting earlier output.

    Reading a report's files in name order preserves its sort order. Returns each report's row
    count and main measure total, computed from the written files.
    """
    tables = open_tables(spark, source)
    output_dir = output_dir or create_session_folder(spark, "reports")
    facts = tables["cost_facts"]
    star_tables = {"cost_facts": facts} | {d.table: tables[d.table] for d in DIMENSIONS}

    def write_report(
        report: _Report, shared_tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        name = report.build.__name__
        fact_override = (
            {"cost_facts": shared_tables[report.summed_by]} if report.summed_by else {}
        )
        report_df = report.build(
            spark,
            ChainMap(fact_override, shared_tables, star_tables),
            **{setting: getattr(settings, setting) for setting in report.settings},
        )
        measure = F.col(report.measure).cast("decimal(28,2)")
        return write_output(report_df, output_dir, name).agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(measure), F.lit(0))
            .cast("decimal(38,2)")
            .alias("measure_total"),
        )

    def write_reports(
        specs: Sequence[_Report], shared_tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        return union_all(
            run_concurrently(
                spark,
                (partial(write_report, report, shared_tables) for report in specs),
            )
        )

    def write_series_reports() -> DataFrame:
        if fits_one_task(facts):
            return write_reports(_SERIES_REPORTS, {"series": facts})
        totals = materialize(compute_series_totals(facts, star_tables))
        return write_reports(
            _SERIES_REPORTS, {"series": totals} | build_candidate_tables(facts, totals)
        )

    def write_invoice_reports() -> DataFrame:
        return write_reports(
            _INVOICE_REPORTS, _aggregate_by_invoice(facts, settings.project_id)
        )

    with staging_area(spark):
        steps = [
            write_series_reports,
            write_invoice_reports,
            partial(write_report, _LINE_CHANGE_REPORT, {}),
        ]
        return union_all(run_concurrently(spark, steps))


def refresh_and_report(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    settings: ReportSettings = ReportSettings(),
) -> Tables:
    """Rebuild `<output_dir>/warehouse` from the exports, then write `<output_dir>/reports`.

    Returns the warehouse tables.
    """
    tables = full_refresh(spark, landing_dir, f"{output_dir}/warehouse")
    report_suite_run(spark, tables, f"{output_dir}/reports", settings)
    return tables


def dashboard_panels_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    min_cost: Threshold = defaults.MIN_COST,
) -> DataFrame:
    """Rebuild both panels in `<output_dir>/dashboard_panels`, partitioned by invoice date."""
    panels = reports.panel_history(spark, source, min_cost).hint(
        "rebalance", "invoice_date"
    )
    return write_output(
        panels, output_dir, "dashboard_panels", partition_by="invoice_date"
    )


def join_dimensions(facts: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join project, service and SKU attributes to facts; null for null or unknown ids."""
    dimensions_by_key = {
        d.key: tables[d.table].select(*d.columns) for d in (SERVICE, SKU, PROJECT)
    }
    enriched = facts
    # Run shuffle joins first so that broadcast attributes are not shuffled with every fact.
    for key in sorted(
        dimensions_by_key, key=lambda key: is_broadcastable(dimensions_by_key[key])
    ):
        enriched = lookup(
            enriched, dimensions_by_key[key], [key], "left", spread_by=["cost_id"]
        )
    return enriched.select(
        *facts.columns, *(attribute for d in DIMENSIONS for attribute in d.attributes)
    )


def _sort_free_join_conf(spark: SparkSession) -> dict[str, str]:
    """Return session settings that avoid sorting facts in joins and partitioned writes.

    AQE then uses a shuffled hash join instead of a sort-merge join, but only if no shuffle
    partition of the dimension exceeds the session's advisory partition size.
    """
    target_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": target_size,
        "spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_MONTHS),
        "parquet.block.size": str(_ROW_GROUP_BYTES),
    }


def wide_cost_table(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the denormalized facts to `<output_dir>/wide_costs`, partitioned by month.

    Only the months present in the source are overwritten.
    """
    tables = open_tables(spark, source)
    facts = tables["cost_facts"].select("cost_id", *CHARGE_COLUMNS, invoice_month())
    wide_df = join_dimensions(facts, tables)
    with overriding(spark, _sort_free_join_conf(spark)):
        return write_output(
            wide_df,
            output_dir,
            "wide_costs",
            partition_by="month",
            keep_other_partitions=True,
        )
