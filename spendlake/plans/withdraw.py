"""Roll back incorrectly loaded files from the fact table without a full refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.predicates import all_not_null, is_complete
from spendlake.operators.joins import lookup
from spendlake.operators.periods import collect_invoice_months
from spendlake.plans.merge import insert_facts
from spendlake.runtime.scratch import materialize, new_scratch_path
from spendlake.schemas import CHARGE_COLUMNS, CHARGE_KEY, LINEAGE_COLUMNS
from spendlake.sources import Source, Warehouse, open_tables


def withdraw_files(
    spark: SparkSession, source: Source, warehouse_dir: str, file_names: str | DataFrame
) -> DataFrame:
    """Delete the given files' facts and insert the charges that were skipped as their duplicates.

    `source` contains the staged batch that was loaded; foreign keys of restored charges are not
    validated. `file_names` is a DataFrame with a file_name column, or a comma-separated string.
    The operation is a single commit, recorded in `withdrawn_files` to make it idempotent. Other
    facts keep their cost_id. Returns each charge that was `removed` or `restored`.
    """
    if isinstance(file_names, str):
        file_name_col = F.explode(F.lit(file_names.split(","))).alias("file_name")
        file_names = spark.range(1).select(file_name_col)
    staged = open_tables(spark, source)["staged_costs"]
    report_path = new_scratch_path(spark)
    with Warehouse(spark, warehouse_dir).change() as txn:
        snapshot = txn.tables()
        requested_files = file_names.select("file_name").distinct()
        new_withdrawals = requested_files.join(
            snapshot["withdrawn_files"], "file_name", "left_anti"
        )
        new_withdrawals = txn.append("withdrawn_files", new_withdrawals)
        removed = materialize(
            _join_on_file_name(snapshot["cost_facts"], new_withdrawals, "left_semi")
        )
        affected_facts = txn.take_out("cost_facts", collect_invoice_months(removed))
        txn.append(
            "cost_facts",
            _join_on_file_name(affected_facts, new_withdrawals, "left_anti"),
        )

        removed_keys = materialize(
            removed.filter(all_not_null(CHARGE_KEY)).select(*CHARGE_KEY).distinct()
        )
        matching_charges = lookup(
            staged.filter(is_complete()),
            removed_keys,
            CHARGE_KEY,
            spread_by=list(LINEAGE_COLUMNS),
        )
        candidates = _join_on_file_name(
            matching_charges, txn.tables()["withdrawn_files"], "left_anti"
        )
        restored = insert_facts(
            txn, materialize(candidates.select(*LINEAGE_COLUMNS, *CHARGE_COLUMNS))
        )
        changes = _label_with_action(removed, "removed").unionByName(
            _label_with_action(restored, "restored")
        )
        return materialize(changes, report_path)


def _join_on_file_name(df: DataFrame, files: DataFrame, how: str) -> DataFrame:
    return lookup(df, files, ["file_name"], how, spread_by=["line_no", *CHARGE_COLUMNS])


def _label_with_action(facts: DataFrame, action: str) -> DataFrame:
    output_columns = ("project_id", "invoice_date", "cost")
    return facts.select(
        *LINEAGE_COLUMNS, F.lit(action).alias("action"), *output_columns
    )
