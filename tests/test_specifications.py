"""Check that each query with reference SQL returns the same rows and column types as that SQL."""

import pytest

from tests.support import assert_same_table, run_duckdb_query, collect_tuples
from tillwatch.queries.layers import REPORTING_DATE
from tillwatch.queries.registry import QUERIES

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
ORDERED_QUERIES = {
    "high_risk_customers",
    "low_margin_products",
    "top_profit_products",
    "risk_distribution_by_country",
    "high_revenue_high_risk_customers",
}


def assert_query_matches_sql(spark, name, data_dir):
    query_kwargs = (
        {"analysis_date": REPORTING_DATE}
        if name == "gold_revenue_leakage_summary"
        else {}
    )
    result = QUERIES[name].run(spark, data_dir, **query_kwargs)
    actual = result.toArrow()
    expected = run_duckdb_query(data_dir, QUERIES[name].sql)
    assert_same_table(actual, expected)
    if name in ORDERED_QUERIES:
        assert collect_tuples(actual) == collect_tuples(expected)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
    return actual


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, shop_dir, name):
    assert len(assert_query_matches_sql(spark, name, shop_dir)) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_salted_joins(
    spark, odd_dir, as_if_large, name
):
    assert len(assert_query_matches_sql(spark, name, odd_dir)) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name in QUERIES_WITH_SQL:
        assert_query_matches_sql(spark, name, empty_dir)
    else:
        assert collect_tuples(QUERIES[name].run(spark, empty_dir)) == []
