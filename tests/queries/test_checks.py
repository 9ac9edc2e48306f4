"""Tests for export, staging and star schema checks against hand-computed results."""

from datetime import date
from decimal import Decimal

from spendlake import exports, integrity
from tests.support.compare import rows_of, sorted_rows
from tests.support.tables import (
    to_export_line_rows,
    make_charge,
    make_export,
    make_export_line,
    make_staged_charge,
)


def make_footer_line(cost_type, cost):
    return f",,,,,,,,,,{cost_type},,,,,{cost},{cost}"


def test_invoice_reconciliation_includes_tax_fees_and_rounding(spark, data_set):
    lines = [
        make_export_line('"1,000.004"'),
        make_export_line("20", cost_type="Tax"),
        make_export_line("3", project_name="[Charges not specific to a project]"),
        make_footer_line("Rounding", "0.01"),
        make_footer_line("Total", "1023.01"),
    ]
    source = data_set(
        export_lines=to_export_line_rows(
            {"a": make_export(*lines), "cut": make_export(*lines[:-1])}
        )
    )
    assert sorted_rows(exports.invoice_reconciliation(spark, source)) == [
        ("a", Decimal("1023.01"), 1000, 20, 3, Decimal("0.01"), 0, 0, True),
        ("cut", None, 1000, 20, 3, Decimal("0.01"), None, 0, False),
    ]


def test_duplicate_file_check_is_order_sensitive_but_revision_diff_is_not(
    spark, data_set
):
    one = make_export_line("1")
    two = make_export_line("2")
    five = make_export_line("5")
    files = {
        "a": make_export(one, one, two),
        "b": ["Downloaded again", *make_export(one, one, two)],
        "c": make_export(two, one, make_export_line('"1.00"')),
        "d": make_export(one, two, five),
        "e": make_export(one, invoice_date="2024-04-30"),
    }
    source = data_set(export_lines=to_export_line_rows(files))
    assert rows_of(exports.repeated_export_files(spark, source)) == [("b", "a", 3)]
    changes = exports.export_revision_changes(spark, source).select(
        "file_name", "previous_file", "added_charges", "removed_charges", "cost_change"
    )
    assert sorted_rows(changes) == [
        ("b", "a", 0, 0, 0),
        ("c", "b", 0, 0, 0),
        ("d", "c", 1, 1, 4),
    ]
    missing_months = exports.missing_invoice_months(spark, source)
    assert sorted_rows(missing_months, "month") == [
        (date(2024, 2, 1),),
        (date(2024, 3, 1),),
    ]


def test_rejected_lines_are_written_with_first_validation_error(
    spark, data_set, tmp_path
):
    # Synthetic lines, deliberately corrupted for this test.
    expected_reasons = {
        make_export_line(project_name='half "quoted'): "malformed",
        make_export_line("", usage_end_date="soon"): "missing_value",
        make_export_line("free", usage_end_date="2023-02-29"): "bad_date",
        make_export_line("9999999999999.995"): "bad_amount",
    }
    excluded_lines = [
        make_export_line("free", cost_type="Tax"),
        make_export_line("free", project_id=""),
    ]
    source = data_set(
        export_lines=to_export_line_rows(
            {"a": make_export(*expected_reasons, *excluded_lines, make_export_line())}
        )
    )
    exports.export_rejected_lines(spark, source, str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/export_rejected_lines")
    assert dict(rows_of(written, "line_text", "reason")) == expected_reasons


def test_foreign_key_is_valid_from_first_file_with_complete_dimension_row(
    spark, data_set
):
    source = data_set(
        staged_skus=[("a", "new", None), ("b", "new", "New")],
        staged_costs=[
            make_staged_charge(file_name, 1, sku_id="new") for file_name in "abc"
        ],
    )
    violations = integrity.staged_constraint_violations(spark, source)
    assert rows_of(violations) == [("a", 1, "sku_id", "foreign_key", "new")]


def test_reverting_project_name_creates_new_version(spark, data_set):
    names = {"a": "Old", "b": "Old", "c": "New", "d": None, "e": "Old"}
    source = data_set(
        staged_projects=[(file, "p", name, "org") for file, name in names.items()]
    )
    history = integrity.project_version_history(spark, source).drop("project_hierarchy")
    assert sorted_rows(history) == [
        ("p", 1, "Old", "a", "b", False),
        ("p", 2, "New", "c", "c", False),
        ("p", 3, "Old", "e", "e", True),
    ]


def test_charge_deduplication_keeps_first_occurrence(
    spark, data_set, tmp_path, both_plans
):
    shifted_null_facts = [
        make_charge(5, project_id=None, service_id="p"),
        make_charge(5, service_id=None),
    ]
    source = data_set(
        cost_facts=[
            make_charge(5),
            make_charge(6),
            make_charge(5),
            make_charge(5),
            *shifted_null_facts,
        ]
    )
    duplicates = integrity.double_loaded_charges(spark, source, str(tmp_path))
    assert sorted_rows(duplicates, "cost_id", "kept_cost_id", "copies") == [
        (3, 1, 3),
        (4, 1, 3),
    ]
    deduplicated = spark.read.parquet(f"{tmp_path}/cleaned_cost_facts")
    assert sorted_rows(deduplicated, "cost_id") == [(1,), (2,), (5,), (6,)]


def test_credits_are_matched_to_usage_across_invoices(spark, data_set):
    facts = [
        make_charge(5, "2024-02-29"),
        make_charge(-5, credit_type="Promo"),
        make_charge(1, sku_id="x"),
        make_charge(-3, sku_id="x", credit_type="Promo"),
    ]
    result = integrity.excess_credits(spark, data_set(cost_facts=facts))
    assert rows_of(result, "sku_id", "excess_credit") == [("x", 2)]
