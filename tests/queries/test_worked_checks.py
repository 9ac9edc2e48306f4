"""Tests for checks and dry-run loads against hand-computed results. Invalid lines are synthetic."""

from datetime import date

from spendlake import exports, integrity, plans
from tests.support.compare import rows_of, sorted_rows
from tests.support.tables import (
    HEADER,
    to_export_line_rows,
    make_charge,
    make_export,
    make_export_line,
    make_staged_charge,
)

INVOICE_DATE = date(2024, 1, 31)


def test_manifest_uses_first_invoice_date_within_first_eight_lines(spark, data_set):
    date_line = "Invoice_date,2024-01-31"
    files = {
        "eighth": [*[""] * 7, date_line, HEADER],
        "ninth": [*[""] * 8, date_line, HEADER, HEADER],
        "indented": [date_line, " " + HEADER],
        "twice": ["Invoice date,2024-02-30", date_line, HEADER, ""],
    }
    manifest = exports.export_file_manifest(
        spark, data_set(export_lines=to_export_line_rows(files))
    )
    assert sorted_rows(manifest) == [
        ("eighth", 9, 9, 0, INVOICE_DATE, "ok"),
        ("indented", 2, None, 0, INVOICE_DATE, "no_header"),
        ("ninth", 11, 10, 1, None, "no_invoice_date"),
        ("twice", 4, 3, 1, None, "bad_invoice_date"),
    ]


def test_lines_are_classified_by_first_matching_rule(spark, data_set):
    lines = make_export(
        ",,,Charges not specific to a project,Tax,",
        ",,,Tax,",
        "short,Tax,",
        "",
        make_export_line(project_id=""),
        *[make_export_line("free", sku_name="Tax advice")] * 2,
    )
    audit = exports.export_line_audit(
        spark, data_set(export_lines=to_export_line_rows({"a": lines}))
    )
    single_line_counts = dict.fromkeys(
        ["not_project_specific", "closing", "tax", "malformed", "no_project"], 1
    )
    assert dict(rows_of(audit, "line_class", "line_count")) == single_line_counts | {
        "preamble": 3,
        "charge": 2,
    }


def test_dimension_extract_prefers_first_file_then_lowest_name(spark, data_set):
    def make_sku_lines(*names, **fields):
        return [
            make_export_line("free", project_id="", sku_name=name, **fields)
            for name in names
        ]

    files = {
        "a": make_export(*make_sku_lines("A"), invoice_date="never"),
        "b": make_export(
            *make_sku_lines("z", "Zed", '"Z,ed"', ""),
            *make_sku_lines("B", cost_type="Tax"),
        ),
        "c": make_export(*make_sku_lines("C")),
    }
    dimensions = exports.export_dimension_extract(
        spark, data_set(export_lines=to_export_line_rows(files))
    )
    assert sorted_rows(dimensions) == [
        ("service", "s", "S", None, "b", 1),
        ("sku", "k", "Zed", None, "b", 3),
    ]


def test_revision_that_only_adds_a_name_is_classified_as_correction(spark, data_set):
    files = {
        "d": make_export(make_export_line(sku_name="")),
        "c": make_export(make_export_line()),
        "b": make_export(make_export_line('"1.0"'), ",,,Total"),
        "a": make_export(make_export_line(), "cut,off"),
    }
    landing_days = dict(zip(files, range(1, 5)))
    lines = [
        row | {"landed_at": f"2024-02-0{landing_days[row['file_name']]}"}
        for row in to_export_line_rows(files)
    ]
    changes = exports.export_revision_changes(spark, data_set(export_lines=lines))
    columns = (
        "previous_file",
        "kept_file",
        "added_charges",
        "differing_lines",
        "verdict",
    )
    assert sorted_rows(changes, "file_name", *columns) == [
        ("a", "b", "a", 0, 1, "correction"),
        ("b", "c", "a", 0, 0, "copy"),
        ("c", "d", "a", 0, 2, "correction"),
    ]


def test_reconciliation_matches_exported_and_stored_charges_one_to_one(spark, data_set):
    line = make_export_line("5")
    files = {
        "same": make_export(line, line),
        "more": make_export(line, line, line),
        "new": make_export(line, invoice_date="2024-02-29"),
    }
    facts = [
        make_charge(5),
        make_charge(5, usage_unit="other"),
        make_charge(7, project_id=None),
    ]
    source = data_set(export_lines=to_export_line_rows(files), cost_facts=facts)
    reconciliation = exports.export_star_reconciliation(spark, source).drop(
        "invoice_date"
    )
    assert sorted_rows(reconciliation) == [
        (None, None, "no_export", 0, 1, 0, 0, 7),
        ("more", "p", "different", 3, 2, 2, 15, 10),
        ("new", "p", "not_stored", 1, 0, 0, 5, 0),
        ("same", "p", "equal", 2, 2, 2, 10, 10),
    ]


def test_dimension_insert_preserves_existing_row_with_null_name(spark, data_set):
    staged_skus = [
        ("a", "k", "K"),
        ("a", "n", None),
        ("b", "n", "z"),
        ("b", "n", "Z"),
        ("c", "n", "A"),
    ]
    source = data_set(skus=[("k", None)], staged_skus=staged_skus)
    merged = plans.dimension_insert_if_absent(spark, source).filter("dimension = 'sku'")
    assert sorted_rows(merged) == [
        ("sku", "k", None, None, None),
        ("sku", "n", "Z", None, "b"),
    ]


def test_only_non_null_keys_conflict_and_existing_or_first_row_is_kept(
    spark, data_set, both_plans
):
    source = data_set(
        cost_facts=[
            make_charge(-cost, credit_type="Old", cost_id=10 * cost) for cost in (1, 2)
        ],
        staged_costs=[
            make_staged_charge(
                "b", 1, -3, credit_type="New", invoice_date="2024-02-29"
            ),
            make_staged_charge("a", 1, None, credit_type="New"),
            make_staged_charge("a", 2, -4, credit_type="New"),
            make_staged_charge("a", 3, -1, credit_type="Old"),
            *(make_staged_charge("b", line_no, 5) for line_no in (2, 3)),
        ],
    )
    inserted = (
        plans.fact_insert_if_absent(spark, source)
        .filter("cost_id > 20")
        .orderBy("cost_id")
    )
    assert rows_of(inserted, "file_name", "line_no") == [("a", 2), ("b", 2), ("b", 3)]
    assert sorted_rows(integrity.fact_key_conflicts(spark, source)) == [
        ("a", 3, -1, 10, None, None, 0, True),
        ("b", 1, -3, None, "a", 2, 1, False),
    ]


def test_fact_can_fail_multiple_integrity_checks(spark, data_set):
    facts = [
        make_charge(1, project_id=None, sku_id="unknown", usage_end_date="2023-12-31"),
        *(make_charge(cost, credit_type="Promo") for cost in (2, 4, 8)),
        *[make_charge(16, service_id="S", usage_end_date="2024-01-01")] * 2,
    ]
    source = data_set(cost_facts=facts, skus=[("k", None), ("idle", "Idle")])
    audit = {
        name: metrics
        for name, *metrics in rows_of(integrity.star_integrity_audit(spark, source))
    }
    assert len(audit) == 11
    assert {name: metrics for name, metrics in audit.items() if any(metrics)} == {
        "null_project": [1, 1],
        "orphan_service": [2, 32],
        "orphan_sku": [1, 1],
        "unused_sku": [1, 0],
        "repeated_key": [2, 12],
        "reversed_period": [1, 1],
    }
    unattributed = integrity.unattributed_cost(spark, source)
    assert rows_of(unattributed) == [(date(2024, 1, 1), 47, 1, 32, 1, 14, 3)]
