"""Test that every query with reference SQL matches DuckDB exactly on sample, edge-case and empty datasets."""

import pytest

from panelwise.plans.catalog import discover_queries
from tests.helpers import assert_matches_sql

pytestmark = pytest.mark.side_by_side

QUERIES = discover_queries()

# Queries that use a different code path when their intermediate tables are large.
SIZE_DEPENDENT = (
    *(
        "order_associations",
        "rules_by_location",
        "order_suggestions",
        "basket_completion",
        "integer_item_rules",
    ),
    *(
        "linked_order_groups",
        "follow_up_rules",
        "order_sequences",
        "numeric_stats_by_test",
        "test_name_variants",
    ),
    *(
        "rules_measures",
        "itemset_audit",
        "merge_result_feed",
        "refresh_result_profile",
        "stream_current_results",
    ),
)


@pytest.mark.parametrize("dataset", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql(spark, datasets, name, dataset):
    assert_matches_sql(
        QUERIES[name].run(spark, datasets[dataset]),
        datasets[dataset],
        QUERIES[name].sql,
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_large_table_code_path_matches_reference_sql(as_if_large, odd_dir, name):
    assert_matches_sql(
        QUERIES[name].run(as_if_large, odd_dir), odd_dir, QUERIES[name].sql
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not query.sql]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name].run(spark, empty_dir).collect() == []
