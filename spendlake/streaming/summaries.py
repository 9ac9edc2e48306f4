"""Streaming jobs that maintain fact summaries. Facts may be out of order or arbitrarily late."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlake.functions.money import total
from spendlake.functions.months import invoice_month
from spendlake.operators.periods import invoice_totals
from spendlake.reports.invoice_changes import with_invoice_change
from spendlake.runtime.scratch import materialize
from spendlake.runtime.session import overriding
from spendlake.sources import Source, open_tables
from spendlake.sources.warehouse import Change, get_partition_expr
from spendlake.streaming.runner import Pace, commit_batches, watch_table

# Each state partition writes files in every batch, and a few are enough for all services and dates.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

_LATEST_INVOICES_TABLE = "latest_invoices"


def track_service_months(
    spark: SparkSession,
    inbox_dir: str,
    source: Source,
    warehouse_dir: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain `service_months`, the row count and cost per service name and month.

    Names are looked up in the services table of `source`. The state has one row per service and
    invoice date, so it stays small without a watermark.
    """
    totals_df = (
        watch_table(spark, inbox_dir, "cost_facts", pace)
        .groupBy("service_id", "invoice_date")
        .agg(F.count("*").alias("row_count"), total("cost").alias("cost"))
    )

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        # Spark persists state as the batch is consumed, so read it once and in full.
        monthly_df = (
            materialize(batch_df)
            .join(open_tables(spark, source)["services"], "service_id")
            .groupBy("service_name", invoice_month())
            .agg(
                F.sum("row_count").alias("row_count"),
                total("cost").alias("service_cost"),
            )
        )
        change.replace("service_months", monthly_df)

    with overriding(spark, _SMALL_STATE_CONF):
        return commit_batches(
            "service_months", totals_df, warehouse_dir, write_batch, pace, "complete"
        )


def track_latest_invoices(
    spark: SparkSession, inbox_dir: str, warehouse_dir: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain `latest_invoices`, which compares each project's latest and previous invoices.

    An invoice date that drops out of a project's latest two can never re-enter them, so the stored
    row is the only state needed. Each batch rewrites only the buckets that contain its projects.
    """
    facts_df = watch_table(spark, inbox_dir, "cost_facts", pace).filter(
        F.isnotnull("project_id")
    )
    costs = facts_df.select("project_id", "invoice_date", "cost")
    return commit_batches(
        _LATEST_INVOICES_TABLE, costs, warehouse_dir, _update_latest_invoices, pace
    )


def _update_latest_invoices(change: Change, costs: DataFrame) -> None:
    cols = ("invoice_date", "cost")
    invoices = F.array(
        F.struct(*cols), F.struct(*(F.col(f"previous_{c}").alias(c) for c in cols))
    )
    affected_buckets = [
        bucket
        for (bucket,) in costs.select(get_partition_expr(_LATEST_INVOICES_TABLE))
        .distinct()
        .collect()
    ]
    existing_df = (
        change.take_out(_LATEST_INVOICES_TABLE, affected_buckets)
        .select("project_id", F.inline(invoices))
        .dropna()
    )
    totals_df = invoice_totals(costs.unionByName(existing_df), ["project_id"])
    project_window = Window.partitionBy("project_id").orderBy("invoice_date")
    next_date = F.lead("invoice_date").over(project_window)
    compared_df = with_invoice_change(totals_df, ["project_id"]).withColumn(
        "next_date", next_date
    )
    change.append(_LATEST_INVOICES_TABLE, compared_df.filter(F.isnull("next_date")))
