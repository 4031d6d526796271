"""Tests for queries on small datasets with hand-computed results. All patients and laboratories are synthetic."""

import math
from datetime import date, datetime, timedelta

import pytest

from panelwise.plans.catalog import discover_queries
from panelwise.sources.datasets import dataset_name, table_path
from panelwise.sources.reports import ReportStore
from panelwise.sources.schemas import TABLE_SCHEMAS
from tests.helpers import assert_same_rows, create_df

pytestmark = pytest.mark.side_by_side

START = datetime(2024, 5, 1, 8)
PLACEHOLDER = "9999999999"
CATALOG = [
    {
        "test_code": "K",
        "test_name": "K",
        "ref_low": 3.0,
        "ref_high": 5.0,
        "min_repeat_hours": 6,
    }
]


def at(hours):
    return START + timedelta(hours=hours)


def order(patient_id, hours, tests="K", result="4", site="North"):
    """Build the result rows for one order, treating each character of `tests` as a test name."""
    common_fields = {
        "patient_mrn": str(patient_id),
        "ordered_datetime": at(hours),
        "order_number": "N1",
        "result": result,
    }
    return [
        common_fields
        | {"test_name": test, "test_code_ordered": test, "resulting_lab_location": site}
        for test in tests
    ]


def orders(*baskets, site="North"):
    return [
        order(f"{site} {index}", 0, tests, site=site)
        for index, tests in enumerate(baskets)
    ]


def run_named_query(spark, folder, name, lab_orders=(), options=None, **tables):
    """Write the orders, test catalog and any extra tables to Parquet, then run the named query on them."""
    for table_name, rows in {
        "lab_results": sum(lab_orders, []),
        "test_catalog": CATALOG,
        **tables,
    }.items():
        create_df(spark, TABLE_SCHEMAS[table_name], rows).coalesce(1).write.parquet(
            table_path(str(folder), table_name)
        )
    return discover_queries()[name].run(spark, str(folder), **(options or {}))


def test_new_session_starts_when_gap_exceeds_thirty_minutes(spark, tmp_path):
    lab_orders = [
        order("A", 0, "ab"),
        order("A", 0.5, "bc"),
        order("A", 1, "d"),
        order("A", 1.5 + 1 / 3600, "a"),
    ]
    expected = [("A", at(0), 3, "a::b::c::d"), ("A", at(1.5 + 1 / 3600), 1, "a")]
    assert_same_rows(
        run_named_query(spark, tmp_path, "order_sessions", lab_orders).drop(
            "session_end"
        ),
        expected,
    )


def test_repeat_is_flagged_early_only_within_min_repeat_interval(spark, tmp_path):
    lab_orders = [
        order("A", 0, "KK"),
        order("A", 5.9),
        order("A", 11.9),
        order("B", 0, "Kx"),
        order("B", 7, "Kx"),
    ]
    assert_same_rows(
        run_named_query(spark, tmp_path, "repeat_testing", lab_orders),
        [("K", 5, 3, 1, 1), ("x", 2, 1, None, None)],
    )


def test_follow_up_rules_count_only_later_orders_within_three_days(spark, tmp_path):
    lab_orders = [
        order("A", 0, "a"),
        order("A", 72, "b"),
        order("B", 0, "ab"),
        order("B", 73, "b"),
    ]
    assert_same_rows(
        run_named_query(spark, tmp_path, "follow_up_rules", lab_orders),
        [("a", "b", 2, 1, 0.5)],
    )


def test_order_sequences_count_distinct_patients(spark, tmp_path):
    lab_orders = [order("A", hours, test) for hours, test in enumerate("abb")] + [
        order("B", 0, "a"),
        order("B", 900, "b"),
    ]
    actual_df = run_named_query(
        spark,
        tmp_path,
        "order_sequences",
        [*lab_orders, *orders("ab", "c")],
        {"min_patients": 1},
    )
    assert_same_rows(
        actual_df,
        [("a", "b", None, 2, 0.5), ("b", "b", None, 1, 0.25), ("a", "b", "b", 1, 0.25)],
    )


def test_reflex_orders_flag_rare_add_ons_but_not_routine_items(spark, tmp_path):
    lab_orders = [
        order(patient_id, 0, result="9" if patient_id < 10 else "4")
        for patient_id in range(500)
    ]
    lab_orders += [
        order(
            patient_id, 2, "rx" if patient_id < 4 else "ry" if patient_id == 4 else "r"
        )
        for patient_id in range(500)
    ]
    lab_orders += [order(PLACEHOLDER, 0, result="9"), order(PLACEHOLDER, 1, "z")]
    actual_df = run_named_query(spark, tmp_path, "reflex_orders", lab_orders).select(
        "is_placeholder", "next_item", "rate", "is_prompted"
    )
    expected = [
        (False, "r", 1.0, False),
        (False, "x", 0.4, True),
        (False, "y", 0.1, False),
        (True, "z", 1.0, False),
    ]
    assert_same_rows(actual_df, expected)


def test_delta_checks_distinguish_real_and_placeholder_patients(spark, tmp_path):
    lab_orders = [
        order("A", hours, result=value)
        for hours, value in [(0, "4"), (1, "6"), (73, "9"), (146, "1")]
    ]
    lab_orders += [order(PLACEHOLDER, 0, result="8"), order(PLACEHOLDER, 1, result="3")]
    actual_df = run_named_query(spark, tmp_path, "delta_checks", lab_orders).select(
        "patient_mrn", "reading", "jump", "is_placeholder"
    )
    assert_same_rows(
        actual_df, [("A", 9.0, 1.5, False), (PLACEHOLDER, 3.0, -2.5, True)]
    )


def test_every_conflicting_value_is_listed(spark, tmp_path):
    lab_orders = [order("A", 0, result=value) for value in "1223"] + [
        order("B", 0),
        order("B", 0, result="4\\.br\\note"),
    ]
    actual_df = run_named_query(
        spark, tmp_path, "conflicting_results", lab_orders
    ).select("patient_mrn", "value", "n_rows", "n_values")
    assert_same_rows(actual_df, [("A", "1", 1, 3), ("A", "2", 2, 3), ("A", "3", 1, 3)])


def test_reporting_shift_is_detected_in_low_volume_month_but_not_for_single_outlier(
    spark, tmp_path
):
    lab_orders = [order("A", 0, "ab" * 30), order("A", 24 * 40, "aaab", result="<5")]
    score = round(2 * (3 * math.log(33 / 3) + 30 * math.log(33 / 30)), 4)
    expected = [("North", "a", date(2024, 6, 1), 3, 30, 1.0, score)]
    assert_same_rows(
        run_named_query(spark, tmp_path, "reporting_shifts", lab_orders), expected
    )


def test_abnormal_episodes_span_days_until_flag_changes(spark, tmp_path):
    readings = [(0, "6"), (1, "8"), (50, "7"), (100, "2"), (101, "4"), (102, "1")]
    actual_df = run_named_query(
        spark,
        tmp_path,
        "abnormal_episodes",
        [order("A", hours, result=value) for hours, value in readings],
    )
    expected = [
        ("high", 3, 8.0, at(100), "reversed"),
        ("low", 1, 2.0, at(101), "resolved"),
    ]
    expected.append(("low", 1, 1.0, None, "open"))
    assert_same_rows(
        actual_df.select(
            "flag", "n_readings", "worst_value", "next_datetime", "outcome"
        ),
        expected,
    )


def test_rank_correlation_uses_only_orders_with_both_tests(spark, tmp_path):
    values_by_test = {
        "a": ["1", "2", "900", "0"],
        "b": ["5", "5", "1"],
        "c": ["7", "7"],
    }
    lab_orders = [
        order(patient_id, 0, test, value)
        for test in values_by_test
        for patient_id, value in enumerate(values_by_test[test])
    ]
    expected = [
        ("a", "b", 3, -math.sqrt(3) / 2),
        ("a", "c", 2, None),
        ("b", "c", 2, None),
    ]
    assert_same_rows(
        run_named_query(spark, tmp_path, "result_correlations", lab_orders), expected
    )


def test_turnaround_time_uses_first_report(spark, tmp_path):
    messages = [("1", "new", 1), ("1", "new", 9), ("1", "correct", 0)]
    messages += [("2", "new", 2), ("3", "new", -1), ("4", "cancel", 1)]
    feed_rows = [
        order("A", 0)[0]
        | {
            "message_id": message_id,
            "order_number": order_number,
            "message_type": message_type,
            "sent_at": at(hours),
        }
        for message_id, (order_number, message_type, hours) in enumerate(messages)
    ]
    actual_df = run_named_query(
        spark, tmp_path, "turnaround_times", lab_feed=feed_rows * 2
    )
    assert_same_rows(actual_df, [("North", "K", 3, 1, 1, 0, 60.0, 120.0)])


def test_findings_are_extracted_per_clause(spark, tmp_path):
    texts = [
        "Few red cells and yeast present, no rods",
        "No yeast seen",
        "Light growth of Yeast",
        "NOT DETECTED",
    ]
    texts += [
        "No growth after 48 h",
        "4.1\\.br\\Clumps present; count may read low",
        "Not done",
        "12",
    ]
    actual_df = run_named_query(
        spark,
        tmp_path,
        "reported_findings",
        [order("A", 0, result=text) for text in texts],
    ).drop("test_name")
    expected = [
        ("red cells", 1, 0, 0),
        ("yeast", 2, 1, 0),
        ("rods", 0, 1, 0),
        ("growth", 0, 1, 0),
        ("clumps", 1, 0, 1),
    ]
    assert_same_rows(actual_df, [*expected, (None, 0, 1, 0)])


def test_narrower_negation_scope_improves_recall(spark, tmp_path):
    labels_by_text = {
        "Present\\.br\\No call made": "positive",
        "Rods present, no yeast": "positive",
        "Not detected": "negative",
    }
    reviews = [
        (review_id, text, "K", finding)
        for review_id, (text, finding) in enumerate(labels_by_text.items())
    ]
    actual_df = run_named_query(
        spark, tmp_path, "negation_scope_accuracy", result_reviews=reviews
    ).select("scope", "recall")
    expected = [
        ("whole_result", 0.0),
        ("whole_value", 0.5),
        ("result_clauses", 1.0),
        ("value_clauses", 1.0),
    ]
    assert_same_rows(actual_df, expected)


def test_numeric_stats_do_not_interpolate_percentiles(spark, tmp_path):
    lab_orders = [
        order("A", 0, result=value)
        for value in ("1", "2", " 2 ", "7\\.br\\note", "<9", "1e3")
    ]
    expected = [("K", 4, 1.0, 7.0, 3.0, math.sqrt(22 / 3), 1.0, 2.0, 7.0)]
    assert_same_rows(
        run_named_query(spark, tmp_path, "numeric_stats_by_test", lab_orders), expected
    )


def test_parse_quantities_extracts_comparator_and_validates_unit(spark, tmp_path):
    lab_orders = [
        order("A", 0, result=value)
        for value in ("<= 2.5 mmol/L", "-3mg/dL", "7", "high")
    ]
    actual_df = run_named_query(
        spark,
        tmp_path,
        "parse_quantities",
        lab_orders,
        test_catalog=[CATALOG[0] | {"unit": "mmol/L"}],
    )
    expected = [
        ("<=", 2.5, "mmol/L", True),
        ("=", -3.0, "mg/dL", False),
        ("=", 7.0, None, None),
    ]
    assert_same_rows(actual_df.drop("test_code_ordered", "value"), expected)


def test_pair_affinity_matches_two_by_two_contingency_table(spark, tmp_path):
    actual_df = run_named_query(
        spark, tmp_path, "item_pair_affinity", orders("ab", "ab", "a", "c")
    )
    assert_same_rows(actual_df, [("a", "b", 3, 2, 2, 4 / 3, 2 / 3, 2 / math.sqrt(12))])


def test_nonredundant_rule_requires_higher_confidence_than_its_subrules(
    spark, tmp_path
):
    actual_df = run_named_query(
        spark, tmp_path, "nonredundant_rules", orders("abz", "abz", "bz", "z")
    )
    assert_same_rows(actual_df, [("a", "b", 0.5, 1.0, 0.75)])


def test_rule_improving_only_on_immediate_subrules_is_redundant(spark, tmp_path):
    # Confidence for z is 80% given {a, b} and 40% given {a} or {b}, but its baseline support is 85%.
    lab_orders = orders(*["abz"] * 8, *["ab"] * 2, *["a", "b"] * 10, *["z"] * 120)
    assert (
        run_named_query(spark, tmp_path, "nonredundant_rules", lab_orders)
        .filter("consequent = 'z'")
        .collect()
        == []
    )


def test_exact_rule_is_reliable_only_with_sufficient_sample_size(spark, tmp_path):
    actual_df = run_named_query(
        spark, tmp_path, "rule_reliability", orders(*["ab"] * 36, *["xy"] * 4)
    )
    expected = [
        ("a", 36 / (36 + 1.96**2), 0.09, True),
        ("x", 4 / (4 + 1.96**2), 0.09, False),
    ]
    assert_same_rows(
        actual_df.filter("consequent IN ('b', 'y')").drop("consequent", "confidence"),
        expected,
    )


def test_site_contrast_compares_itemset_support_with_all_other_sites(spark, tmp_path):
    lab_orders = orders(*["ab"] * 10) + orders("ab", *["a"] * 39, site="South")
    expected = [(itemset, "North", 10, 1.0, 1 / 40) for itemset in ("b", "a::b")]
    assert_same_rows(
        run_named_query(spark, tmp_path, "site_contrast_itemsets", lab_orders), expected
    )


PEER_TABLES = {
    "peer_datasets": [
        (1, "East", 100),
        (2, "East", 50),
        (3, "West", -1),
        (4, "West", None),
    ],
    "peer_itemsets": [
        *[(1, ["a"], 40), (1, ["b"], 60), (1, ["b", "a"], 36)],
        *[(2, ["a"], 10), (2, ["a"], 9), (2, ["a", "b"], 4)],
        *[
            (3, ["a"], 1),
            (3, ["a", "b"], 2),
            (3, [], 5),
            (3, ["a", None], 5),
            (3, None, 5),
            (3, ["c"], 0),
        ],
        (5, ["c"], None),
    ],
}


def test_itemsets_are_pooled_across_datasets_per_peer(spark, tmp_path):
    expected = [("a", 2, 50, 150, 1 / 3, 0.2, 0.4), ("b", 1, 60, 100, 0.6, 0.6, 0.6)]
    expected.append(("a::b", 2, 40, 150, 4 / 15, 0.08, 0.36))
    assert_same_rows(
        run_named_query(spark, tmp_path, "pooled_itemsets", **PEER_TABLES).drop(
            "peer_name"
        ),
        expected,
    )


def test_local_rules_are_compared_with_valid_peer_counts(spark, tmp_path):
    actual_df = run_named_query(
        spark, tmp_path, "peer_rule_comparison", orders("ab"), **PEER_TABLES
    )
    assert_same_rows(
        actual_df, [("a", "b", 1.0, 2, 1, 0.8), ("b", "a", 1.0, 1, 0, 0.6)]
    )


def test_itemset_audit_counts_violations_and_quarantines_rows_with_reason(
    spark, tmp_path
):
    audit_df = run_named_query(
        spark,
        tmp_path,
        "itemset_audit",
        options={"output_dir": str(tmp_path)},
        **PEER_TABLES,
    )
    expected = [(1, 3, 0, 3, 0, 0, 0), (2, 3, 0, 2, 1, 1, 0), (3, 6, 4, 2, 0, 1, 1)]
    assert_same_rows(audit_df.filter("dataset_id < 4").drop("n_above_orders"), expected)
    quarantine_df = ReportStore(
        spark, str(tmp_path), dataset_name(tmp_path)
    ).read_table("itemset_quarantine")
    expected_reasons = [
        (3, "empty_itemset"),
        (3, "null_name"),
        (3, "null_itemset"),
        (3, "freq_below_one"),
        (5, "null_freq"),
    ]
    assert_same_rows(quarantine_df.select("dataset_id", "reason"), expected_reasons)


def test_datasets_without_valid_order_count_are_rejected_with_reason(spark, tmp_path):
    rules_df = run_named_query(
        spark,
        tmp_path,
        "rules_measures",
        options={"output_dir": str(tmp_path)},
        **PEER_TABLES,
    )
    assert_same_rows(
        rules_df.select("dataset_id", "antecedent", "lift"), [(1, "a", 1.5)]
    )
    rejected_df = ReportStore(spark, str(tmp_path), dataset_name(tmp_path)).read_table(
        "refused_datasets"
    )
    expected_reasons = [
        (3, "negative_order_count"),
        (4, "missing_order_count"),
        (5, "missing_order_count"),
    ]
    assert_same_rows(rejected_df.select("dataset_id", "reason"), expected_reasons)
