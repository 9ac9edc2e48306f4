"""Tests for behavior shared by all queries, with reference SQL comparisons where possible."""

import pytest

from spendlake.llm import queries
from spendlake.plain_sql import load_statement
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, EDGE_CASE_PAGES, table
from tests.support.compare import assert_matches_sql, sorted_rows

QUERIES_WITH_SQL = [
    queries.benchmark_contamination,
    queries.archived_pages,
    queries.near_duplicate_groups,
]
QUERIES_WITHOUT_SQL = [
    queries.quality_verdicts,
    queries.language_predictions,
    queries.language_model_scores,
    queries.license_findings,
    queries.mixed_words,
    queries.main_texts,
    queries.document_tokens,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), load_statement(query.__name__), sample_dir
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases(spark, odd_corpus, large_plans, query):
    assert_matches_sql(
        query(spark, odd_corpus), load_statement(query.__name__), odd_corpus
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_returns_one_result_per_edge_case_row(spark, odd_corpus, large_plans, query):
    result_df = query(spark, odd_corpus)
    key = result_df.columns[0]
    input_table = (
        table("pages", EDGE_CASE_PAGES)
        if key == "page_id"
        else table("documents", EDGE_CASE_DOCUMENTS)
    )
    assert sorted_rows(result_df, key) == sorted_rows(input_table, key)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_returns_empty_result_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
