"""Tests that cost subtotals match a SQL CUBE while shuffling fewer rows."""

import re

import pytest

from spendlake import insights
from spendlake.plain_sql import load_statement
from tests.support.compare import assert_matches_sql, physical_plan
from tests.support.tables import make_charge, make_monthly_charges

EDGE_CASE_FACTS = [
    *[make_charge(3, cost_id=0)] * 2,
    make_charge(-4, "2024-01-15"),
    make_charge(5, project_id="", service_id=""),
    make_charge(6, project_id="P"),
    make_charge(None, project_id="no cost"),
    *(
        make_charge(7, invoice_date, project_id=project_id, service_id=service_id)
        for project_id in ("p", None)
        for service_id in ("s", None)
        for invoice_date in ("2024-02-29", None)
    ),
]


@pytest.mark.parametrize("facts", [EDGE_CASE_FACTS, []], ids=["odd rows", "no rows"])
def test_subtotals_match_sql_cube(spark, data_set, facts):
    source = data_set(cost_facts=facts)
    assert_matches_sql(
        insights.cost_subtotals(spark, source), load_statement("cost_subtotals"), source
    )


def test_project_subtotals_are_not_shuffled(spark, data_set):
    facts = [
        fact
        for project in range(100)
        for service in ("s", "t")
        for fact in make_monthly_charges(
            [1, 2], project_id=f"p{project}", service_id=service
        )
    ]
    subtotals = insights.cost_subtotals(spark, data_set(cost_facts=facts * 3))
    finest_grain_count = sum(
        row.subtotal_level in (0, 4) for row in subtotals.collect()
    )
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)", physical_plan(subtotals)
    )
    assert 0 < sum(map(float, shuffle_row_counts)) <= 2 * finest_grain_count
