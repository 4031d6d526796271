"""Tests for order grouping and basket construction. All patient data is synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import array_contains, avg, inline

from panelwise.functions.items import allowed_battery_or_test, battery_or_test
from panelwise.operators import baskets
from panelwise.operators.patterns import Patterns
from panelwise.operators.sampling import sample_orders, required_sample_size
from panelwise.sources.datasets import read_results
from tests.helpers import create_df, collect_sorted_rows

EIGHT = datetime(2020, 1, 1, 8)
A_SECOND_LATER = datetime(2020, 1, 1, 8, 0, 1)
ORDER_LINES = [
    ("p1", EIGHT, "1", "Complete Blood Count", "Hemoglobin"),
    ("p1", EIGHT, "1", "Complete Blood Count", "Platelets"),
    ("p1", EIGHT, "2", "Electrolytes", "Sodium"),
    ("p1", EIGHT, "2", "Electrolytes", "Potassium"),
    ("p1", A_SECOND_LATER, "2", "", "Urea"),
    ("p2", EIGHT, "3", "Liver Panel", "ALT"),
    ("p2", EIGHT, "3", "Liver Panel", "AST"),
    ("p2", EIGHT, "3", None, "Urea"),
    (None, EIGHT, "4", "Electrolytes", "Sodium"),
]


@pytest.fixture
def results(spark):
    key_schema = "patient_mrn string, ordered_datetime timestamp_ntz"
    return create_df(
        spark,
        f"{key_schema}, order_number string, battery_name string, test_name string",
        ORDER_LINES,
    )


@pytest.mark.parametrize(
    ("mapping", "first", "last"),
    [
        (
            battery_or_test,
            "Complete Blood Count::Potassium::Sodium",
            "Liver Panel::Urea",
        ),
        (
            allowed_battery_or_test,
            "Complete Blood Count::Potassium::Sodium",
            "ALT::AST::Urea",
        ),
        (
            lambda: battery_or_test([]),
            "Complete Blood Count::Electrolytes",
            "Liver Panel::Urea",
        ),
        (
            lambda: allowed_battery_or_test([]),
            "Hemoglobin::Platelets::Potassium::Sodium",
            "ALT::AST::Urea",
        ),
    ],
    ids=["usual", "allowlist", "nothing excluded", "nothing allowed"],
)
def test_orders_are_grouped_by_patient_and_exact_timestamp(
    results, mapping, first, last
):
    formatted_df = baskets.format_baskets(
        baskets.order_baskets(results, mapping())
    ).drop("n_items")
    assert set(collect_sorted_rows(formatted_df)) == {
        ("p1", EIGHT, first),
        ("p1", A_SECOND_LATER, "Urea"),
        ("p2", EIGHT, last),
    }


def test_order_baskets_accepts_custom_grouping_key(results):
    baskets_by_order = dict(
        collect_sorted_rows(baskets.order_baskets(results, key=["order_number"]))
    )
    assert (
        baskets_by_order["2"] == ("Potassium", "Sodium", "Urea")
        and len(baskets_by_order) == 4
    )


def test_counts_and_histograms(results):
    baskets_df = baskets.order_baskets(results)
    assert collect_sorted_rows(baskets.order_count(baskets_df)) == [(3,)]
    assert collect_sorted_rows(baskets.order_size_histogram(results)) == [
        (1, 1),
        (3, 1),
        (4, 1),
    ]
    assert collect_sorted_rows(baskets.basket_size_histogram(baskets_df)) == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert collect_sorted_rows(baskets.top_items(baskets_df, 2)) == [
        ("Complete Blood Count", 1, 2),
        ("Urea", 2, 1),
    ]


def test_group_orders_preserves_lines_regardless_of_order_size(spark, odd_dir):
    results_df = read_results(spark, odd_dir)
    exploded_lines = collect_sorted_rows(
        baskets.group_orders(results_df).select(
            "patient_mrn", "ordered_datetime", inline("lines")
        )
    )
    assert exploded_lines == collect_sorted_rows(baskets.select_order_lines(results_df))


def test_patterns_count_empty_baskets_and_exclude_nulls(spark):
    rows = [(["a", "b"],), (["a", "b"],), (["b"],), ([],), (None,)]
    patterns = Patterns.of(create_df(spark, "items array<string>", rows))
    assert (patterns.n_baskets, patterns.n_entries) == (4, 3)
    assert patterns.common_items(0.5).items == ["b", "a"]


def test_sampling_preserves_whole_orders_and_approximates_support(spark, medium_dir):
    results_df = read_results(spark, medium_dir)
    target_size = required_sample_size(max_error=0.05, risk=0.001)
    full_df = baskets.order_baskets(results_df)
    sample_df = baskets.order_baskets(sample_orders(results_df, target_size))
    assert sample_df.exceptAll(full_df).isEmpty()
    assert 0.8 * target_size < sample_df.count() < 1.2 * target_size

    support = avg(array_contains("items", "Sodium").cast("int"))
    assert sample_df.agg(support).first()[0] == pytest.approx(
        full_df.agg(support).first()[0], abs=0.05
    )
