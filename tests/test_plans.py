"""Tests for physical plan properties needed at scale, such as column pruning, pushdown and shuffle counts."""

import re

import pytest

from panelwise.jobs.profile import run_profile
from panelwise.jobs.yearly import run_years
from panelwise.operators.baskets import group_orders
from panelwise.plans.catalog import discover_queries
from panelwise.runtime.settings import TASK_ROWS
from panelwise.sources.datasets import read_results
from tests.helpers import (
    with_row_counter,
    get_physical_plan,
    collect_sorted_rows,
    create_session,
)

QUERIES = discover_queries()
ORDER_LINE_COLUMNS = {"patient_mrn", "ordered_datetime", "battery_name", "test_name"}


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    session = create_session(spark, {"spark.sql.maxMetadataStringLength": 10_000})
    return lambda name: get_physical_plan(QUERIES[name].run(session, small_dir), capsys)


@pytest.mark.parametrize(
    ("name", "columns", "n_shuffles"),
    [
        ("split_results", {"result", "test_name"}, 0),
        ("partition_by_comment", {"result", "test_name"}, 0),
        ("classify_results", {"result", "test_name"}, 0),
        ("unclassified_results", {"result", "test_name"}, 0),
        ("flag_mentions", {"result", "test_name"}, 0),
        ("category_summary", {"result"}, 1),
        ("negation_summary", {"result"}, 1),
        ("polarity_summary_by_test", {"result", "test_name"}, 1),
        ("order_baskets", ORDER_LINE_COLUMNS, 1),
        ("group_orders", ORDER_LINE_COLUMNS, 2),
        ("order_size_histogram", {"patient_mrn", "ordered_datetime"}, 2),
        ("top_items", ORDER_LINE_COLUMNS, 2),
    ],
)
def test_plan_has_single_pruned_scan_expected_shuffles_and_no_python_udfs(
    plan_of, name, columns, n_shuffles
):
    plan = plan_of(name)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert plan.count("Exchange ") == n_shuffles
    assert "Python" not in plan


def test_filters_are_pushed_down(plan_of):
    assert "EqualTo(test_name,Influenza A PCR)" in plan_of("results_for_test")
    assert "IsNotNull(patient_mrn)" in plan_of("order_baskets")


def test_baskets_are_partially_aggregated_before_shuffle(plan_of):
    assert "partial_collect_set" in plan_of("order_baskets")


@pytest.mark.parametrize("name", ["unclassified_shapes", "review_sample"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "job",
    [
        run_profile,
        lambda df, _: group_orders(df).collect(),
        lambda df, reports: run_years(df, reports.path("years")),
    ],
    ids=["profile", "group_orders", "years"],
)
def test_job_reads_input_once(spark, small_dir, reports, job):
    results_df, row_counter = with_row_counter(read_results(spark, small_dir))
    job(results_df, reports)
    assert row_counter.value == read_results(spark, small_dir).count()


def test_repeat_testing_scales_shuffle_partitions_with_row_count(
    spark, small_dir, capsys
):
    session = create_session(
        spark, {TASK_ROWS.name: read_results(spark, small_dir).count() // 20 + 1}
    )
    repeats_df = QUERIES["repeat_testing"].run(session, small_dir)
    plan = get_physical_plan(repeats_df, capsys)
    assert re.findall(
        r"hashpartitioning\(patient_mrn#\d+, (?:slot|test_code_ordered)#\w+, (\d+)",
        plan,
    ) == ["20", "20"]
    assert collect_sorted_rows(repeats_df) == collect_sorted_rows(
        QUERIES["repeat_testing"].run(spark, small_dir)
    )
