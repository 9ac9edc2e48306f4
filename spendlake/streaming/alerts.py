"""Streaming job that raises an alert when a project's monthly cost exceeds a threshold."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlake.functions.money import Threshold, total
from spendlake.functions.months import invoice_month
from spendlake.functions.predicates import all_not_null
from spendlake.operators.ordered import with_running_sums
from spendlake.operators.periods import collect_invoice_months
from spendlake.runtime.concurrency import run_concurrently
from spendlake.runtime.scratch import materialize
from spendlake.sources.warehouse import Change
from spendlake.streaming.runner import Pace, commit_batches, watch_table

_BALANCE_KEYS = ("project_id", "month")
_ARRIVAL_ORDER = ("landed_at", "file_name", "line_no")


def raise_spend_alerts(
    spark: SparkSession,
    inbox_dir: str,
    warehouse_dir: str,
    threshold: Threshold = 1000,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append to `spend_alerts` the first charge to push a project's monthly cost over `threshold`.

    Staged charges are processed in arrival order, and within a batch by landed_at, file and line.
    Credits reduce the running total, but an alert is never retracted or repeated. Totals are stored
    in `spend_balances`, where each batch reads and rewrites only the month partitions it affects.
    """
    charges = (
        watch_table(spark, inbox_dir, "staged_costs", pace)
        .filter(all_not_null(["project_id", "invoice_date", "cost"]))
        .select("project_id", "invoice_date", *_ARRIVAL_ORDER, "cost")
    )
    apply_batch = partial(_update_balances, threshold=threshold)
    return commit_batches("spend_alerts", charges, warehouse_dir, apply_batch, pace)


def _update_balances(change: Change, charges: DataFrame, threshold: Threshold) -> None:
    existing_df = change.take_out("spend_balances", collect_invoice_months(charges))
    # An existing balance has a null arrival time, so it sorts first and seeds the running total.
    entries_df = charges.select("*", invoice_month()).unionByName(
        existing_df.withColumnRenamed("balance", "cost"), allowMissingColumns=True
    )
    exceeds_threshold = F.col("running_cost") > threshold
    totals_df = materialize(
        with_running_sums(
            entries_df, _BALANCE_KEYS, _ARRIVAL_ORDER, {"running_cost": F.col("cost")}
        )
        .groupBy(*_BALANCE_KEYS)
        .agg(
            total("cost").alias("balance"),
            (F.count_if("alerted") > 0).alias("alerted_before"),
            F.min(
                F.when(exceeds_threshold, F.struct(*_ARRIVAL_ORDER, "running_cost"))
            ).alias("first_over"),
        )
    )
    breached = F.isnotnull("first_over")
    alerted_before = F.col("alerted_before")
    alerts_df = totals_df.filter(breached & ~alerted_before).select(
        *_BALANCE_KEYS, "first_over.*"
    )
    balances_df = totals_df.withColumn("alerted", breached | alerted_before)
    run_concurrently(
        change.spark,
        [
            lambda: change.append("spend_alerts", alerts_df),
            lambda: change.append("spend_balances", balances_df),
        ],
    )
