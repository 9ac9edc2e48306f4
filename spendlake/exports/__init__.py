"""Pre-load validation of billing exports."""

from spendlake.exports.completeness import (
    invoice_reconciliation,
    missing_invoice_months,
    repeated_export_files,
)
from spendlake.exports.contents import (
    export_dimension_extract,
    export_file_manifest,
    export_line_audit,
    export_rejected_lines,
    read_typed_rows,
)
from spendlake.exports.revisions import export_revision_changes
from spendlake.exports.stored_charges import export_star_reconciliation

__all__ = [
    "export_dimension_extract",
    "export_file_manifest",
    "export_line_audit",
    "export_rejected_lines",
    "export_revision_changes",
    "export_star_reconciliation",
    "invoice_reconciliation",
    "missing_invoice_months",
    "read_typed_rows",
    "repeated_export_files",
]
