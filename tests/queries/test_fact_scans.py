"""Tests for the number of fact table scans in the large-table query plans."""

import pytest
from pyspark.sql import functions as F

from spendlake import integrity, plans, reports
from spendlake.schemas import STAR_TABLES
from spendlake.sources import open_folder
from tests.support.tables import make_monthly_charges

FACTS = [
    fact
    for n in range(9)
    for fact in make_monthly_charges(range(1, 13), project_id=f"p{n}")
]


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (integrity.star_integrity_audit, 2),
        (reports.row_percent_change, 2),
        # Five scans: two aggregations, the top rows, the row changes and their hot-key sample.
        (plans.report_suite_run, 5),
    ],
)
def test_fact_scan_count_stays_within_limit(spark, data_set, large_plans, query, most):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scan(cost_id):
        scan_count.add(cost_id == 1)
        return True

    projects = [(f"p{i}", "P", "org") for i in range(3)]
    source = open_folder(spark, data_set(cost_facts=FACTS, projects=projects))
    star_tables = {table: source[table] for table in STAR_TABLES}
    count_scan_udf = F.udf(count_scan, "boolean").asNondeterministic()
    star_tables["cost_facts"] = star_tables["cost_facts"].filter(
        count_scan_udf("cost_id")
    )
    assert query(spark, star_tables).collect()
    assert 0 < scan_count.value <= most
