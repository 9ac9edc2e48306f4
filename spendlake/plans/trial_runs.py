"""Dry runs that apply a load to a working copy of the star schema to preview its result.

`batch_dir` contains the staged batch, and also the star schema unless `star_dir` points to a
warehouse or another directory. Neither location is modified.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlake.functions.predicates import is_complete
from spendlake.integrity.members import entity_columns
from spendlake.operators.joins import union_all
from spendlake.plans.merge import insert_dimensions, insert_facts
from spendlake.plans.old_invoices import archive_invoices
from spendlake.plans.restate import restate_invoices
from spendlake.plans.staged_load import load_staged
from spendlake.plans.summaries import summarize_file_loads, reconcile_row_counts
from spendlake.reports import defaults
from spendlake.runtime.scratch import create_session_folder
from spendlake.schemas import CHARGE_COLUMNS, DIMENSIONS, LINEAGE_COLUMNS
from spendlake.sources import open_folder, working_copy


def staged_batch_merge(
    spark: SparkSession, batch_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Dry-run a merge of the staged batch into all four tables and reconcile the row counts."""
    batch = open_folder(spark, batch_dir)
    warehouse = working_copy(spark, star_dir or batch_dir)
    return reconcile_row_counts(
        batch, warehouse.tables(), load_staged(spark, batch, warehouse.root)
    )


def all_or_nothing_file_load(
    spark: SparkSession, batch_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Dry-run a merge that rejects any file with an invalid charge; return one row per file."""
    warehouse = working_copy(spark, star_dir or batch_dir)
    return summarize_file_loads(
        load_staged(spark, batch_dir, warehouse.root, whole_files=True)
    )


def dimension_insert_if_absent(
    spark: SparkSession, batch_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Dry-run an insert of new staged projects, services and SKUs; return all dimension rows.

    source_file identifies the file that supplied each id's name.
    """
    batch = open_folder(spark, batch_dir)
    warehouse = working_copy(spark, star_dir or batch_dir)
    with warehouse.change() as txn:
        insert_dimensions(txn, {d: batch[d.staged_table] for d in DIMENSIONS})
    merged = warehouse.tables()
    return union_all(
        merged[d.table].select(*entity_columns(d), "source_file") for d in DIMENSIONS
    )


def fact_insert_if_absent(
    spark: SparkSession, batch_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Dry-run an insert of the complete staged charges with new keys; return the inserted rows.

    Foreign keys are not validated against the dimensions.
    """
    charges = open_folder(spark, batch_dir)["staged_costs"].filter(is_complete())
    with working_copy(spark, star_dir or batch_dir).change() as txn:
        facts = insert_facts(txn, charges.select(*LINEAGE_COLUMNS, *CHARGE_COLUMNS))
    return facts.select(*LINEAGE_COLUMNS, "cost_id", *CHARGE_COLUMNS)


def restated_invoice_upsert(
    spark: SparkSession, batch_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Dry-run the staged batch as restated invoices; report removals and additions per slice."""
    return restate_invoices(
        spark, batch_dir, working_copy(spark, star_dir or batch_dir).root
    )


def old_invoice_archive(
    spark: SparkSession, star_dir: str, before: date = defaults.ARCHIVE_BEFORE
) -> DataFrame:
    """Dry-run the archival of old invoices; report the destination of each id and its cost."""
    warehouse = working_copy(spark, star_dir)
    return archive_invoices(
        spark, warehouse.root, create_session_folder(spark, "archive"), before
    )
