"""Multi-step write jobs: loading, restatement, publishing and maintenance."""

from spendlake.plans.export_load import full_refresh, incremental_load
from spendlake.plans.landing_ledger import land_exports
from spendlake.plans.maintenance import (
    adopt_star,
    compact_warehouse,
    maintain_warehouse,
    unused_folders,
)
from spendlake.plans.old_invoices import archive_invoices
from spendlake.plans.publish import (
    ReportSettings,
    dashboard_panels_refresh,
    refresh_and_report,
    report_suite_run,
    wide_cost_table,
)
from spendlake.plans.restate import restate_invoices
from spendlake.plans.sql_clients import profile_published_star, publish_star
from spendlake.plans.staged_load import load_staged
from spendlake.plans.staging import archive_exports, stage_exports
from spendlake.plans.trial_runs import (
    all_or_nothing_file_load,
    dimension_insert_if_absent,
    fact_insert_if_absent,
    old_invoice_archive,
    restated_invoice_upsert,
    staged_batch_merge,
)
from spendlake.plans.withdraw import withdraw_files

__all__ = [
    "ReportSettings",
    "adopt_star",
    "all_or_nothing_file_load",
    "archive_exports",
    "archive_invoices",
    "compact_warehouse",
    "dashboard_panels_refresh",
    "dimension_insert_if_absent",
    "fact_insert_if_absent",
    "full_refresh",
    "incremental_load",
    "land_exports",
    "load_staged",
    "maintain_warehouse",
    "old_invoice_archive",
    "profile_published_star",
    "publish_star",
    "refresh_and_report",
    "report_suite_run",
    "restate_invoices",
    "restated_invoice_upsert",
    "stage_exports",
    "staged_batch_merge",
    "unused_folders",
    "wide_cost_table",
    "withdraw_files",
]
