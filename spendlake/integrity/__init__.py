"""Key constraints of the star schema, and validation of staged and stored data against them."""

from spendlake.integrity.batch_checks import (
    fact_key_conflicts,
    project_version_history,
    staged_constraint_violations,
)
from spendlake.integrity.star_checks import (
    double_loaded_charges,
    excess_credits,
    star_integrity_audit,
    unattributed_cost,
)

__all__ = [
    "double_loaded_charges",
    "excess_credits",
    "fact_key_conflicts",
    "project_version_history",
    "staged_constraint_violations",
    "star_integrity_audit",
    "unattributed_cost",
]
