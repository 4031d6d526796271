"""Tests for splitting and classifying result text. All results are synthetic."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit, try_reflect

from panelwise.functions.results import CATEGORIES
from panelwise.jobs.profile import run_profile
from panelwise.operators import profiling, volumes, wording
from panelwise.sources.datasets import read_results
from tests.helpers import assert_same_rows, create_df, collect_sorted_rows
from tests.odd_tables import LINE_BREAK

SPLIT_CASES = [
    ("5.2", "5.2", None),
    (f"5.2{LINE_BREAK}note", "5.2", "note"),
    (f"a{LINE_BREAK}b{LINE_BREAK}c", "a", f"b{LINE_BREAK}c"),
    (f"a{LINE_BREAK}", "a", None),
    (f"a{LINE_BREAK}{LINE_BREAK}", "a", None),
    (f"a{LINE_BREAK}b{LINE_BREAK}", "a", "b"),
    (f"a{LINE_BREAK}{LINE_BREAK}c", "a", f"{LINE_BREAK}c"),
    (f"{LINE_BREAK}b", "", "b"),
    (f"a{LINE_BREAK} ", "a", " "),
    (f"a{LINE_BREAK}b\\Xbr\\c", "a", f"b{LINE_BREAK}c"),
    ("a.brb", "a.brb", None),
    ("a\\\nbr\\b", "a\\\nbr\\b", None),
    ("", "", None),
    (LINE_BREAK, "", None),
    (None, None, None),
]

EXAMPLES = {
    "numeric": ["12", "-3.5", "1e3", " 4.2 ", "98.6F", "NaN", "0x1p3", "١٢"],
    "posneg": ["POSITIVE", "Gram-negative", "Negative <5", "Possible clot"],
    "range": ["<0.01", ">=5 mg/L", "pH=7"],
    "unit": ["5 mmol/L", "5mg/dL"],
    "other": ["5  mg/L", "5 mg", "3-5", "1,000", "inf", "seropositive", ""],
    None: [None],
}

HYPOTHESIS_SETTINGS = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def make_texts_strategy(*fragments):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=6).map("".join),
        min_size=150,
        max_size=150,
    )


def results(spark, texts):
    return create_df(
        spark, "result string, test_name string", [(text, "Sodium") for text in texts]
    )


def test_splits_results_into_value_and_comment(spark):
    split_df = profiling.split_results(results(spark, [row[0] for row in SPLIT_CASES]))
    assert_same_rows(split_df.select("result", "value", "comment"), SPLIT_CASES)


@HYPOTHESIS_SETTINGS
@given(
    texts=make_texts_strategy(
        LINE_BREAK, LINE_BREAK, "\\", "br\\", ".", "x", " ", "\n", "\u2028", "🧪"
    )
)
def test_partition_by_comment_matches_python_reference(spark, texts):
    expected = []
    for text in texts:
        value, *comment_lines = re.split("\\\\[^\n\u2028]br\\\\", text)
        while comment_lines and not comment_lines[-1]:
            comment_lines.pop()
        expected.append((text, value, LINE_BREAK.join(comment_lines) or None))

    uncommented_df, commented_df = profiling.partition_by_comment(results(spark, texts))
    assert_same_rows(
        uncommented_df.select("result", "value", "comment"),
        [row for row in expected if row[2] is None],
    )
    assert_same_rows(
        commented_df.select("result", "value", "comment"),
        [row for row in expected if row[2]],
    )


@HYPOTHESIS_SETTINGS
@given(
    texts=make_texts_strategy(
        "1",
        "20",
        ".",
        "-",
        "+",
        "e",
        "0x",
        "p",
        "a",
        "F",
        "d",
        " ",
        "\t",
        "NaN",
        "Infinity",
        "٣",
    )
)
def test_is_numeric_matches_jvm_parsing(spark, texts):
    as_double, as_long = (
        try_reflect(lit(f"java.lang.{java_type}"), lit(f"parse{java_type}"), "value")
        for java_type in ("Double", "Long")
    )
    flagged_df = profiling.flag_values(results(spark, texts), ["is_numeric"])
    assert (
        collect_sorted_rows(
            flagged_df.filter(
                col("is_numeric") != coalesce(as_double, as_long).isNotNull()
            )
        )
        == []
    )


def test_classification_uses_first_matching_category_and_ignores_comments(spark):
    expected = [
        (value, category) for category, values in EXAMPLES.items() for value in values
    ]
    commented_texts = [
        None if value is None else f"{value}{LINE_BREAK}positive < 5 mg/L"
        for value, _ in expected
    ]
    assert_same_rows(
        profiling.classify_results(results(spark, commented_texts)).select(
            "value", "category"
        ),
        expected,
    )


def test_is_digits_accepts_unicode_digits_and_empty_string(spark):
    flagged_df = profiling.flag_values(
        results(spark, ["12", "١٢", "", "1.2", " 1", None]), ["is_digits"]
    )
    expected = [
        ("12", True),
        ("١٢", True),
        ("", True),
        ("1.2", False),
        (" 1", False),
        (None, None),
    ]
    assert_same_rows(flagged_df.select("value", "is_digits"), expected)


def test_labels_long_texts_without_truncation(spark):
    texts = [
        "x " * 200_000 + "neg",
        "1" * 200_000 + "x",
        "1" * 200_000,
        "7" + LINE_BREAK * 100_000,
        LINE_BREAK * 100_000 + "end",
    ]
    labels_df = profiling.label_results(results(spark, texts)).select("label")
    expected = [
        "resultOnly_posneg",
        "resultOnly_other",
        *["resultOnly_numeric"] * 2,
        "resultWithComment_other",
    ]
    assert_same_rows(labels_df, [(label,) for label in expected])


def test_category_summary_includes_zero_counts(spark):
    summary_df = profiling.category_summary(results(spark, ["12", "13", None]), "ward")
    assert_same_rows(
        summary_df,
        [(f"ward_{category}", 2 * (category == "numeric")) for category in CATEGORIES],
    )


def test_profile_job_returns_counts_and_unclassified_rows(spark, odd_dir, reports):
    results_df = read_results(spark, odd_dir).repartition(5)
    profile = run_profile(results_df, reports)
    counts = dict(collect_sorted_rows(profile.counts))
    assert sum(counts.values()) == results_df.filter("result IS NOT NULL").count()
    assert_same_rows(
        profile.counts, collect_sorted_rows(profiling.result_profile(results_df))
    )
    columns = ("result_group", "value", "comment", "test_name")
    assert collect_sorted_rows(profile.unclassified, *columns) == collect_sorted_rows(
        profiling.unclassified_results(results_df)
    )


def test_profile_rerun_overwrites_previous_output(spark, reports):
    run_profile(results(spark, ["odd", f"odd{LINE_BREAK}note"]), reports)
    assert collect_sorted_rows(
        run_profile(results(spark, ["12", "strange"]), reports).unclassified, "value"
    ) == [("strange",)]


def test_results_for_test_matches_exact_name(spark):
    results_df = create_df(
        spark,
        "result string, test_name string",
        [("a", "Viral PCR"), ("b", "viral pcr"), ("c", None)],
    )
    assert collect_sorted_rows(volumes.results_for_test(results_df, "Viral PCR")) == [
        ("a", "Viral PCR", "ViralPCR")
    ]


def test_review_sample_ignores_row_order_and_duplicates(spark):
    texts = [str(number) for number in range(100)]
    sampled_rows = collect_sorted_rows(wording.review_sample(results(spark, texts)))
    assert len(sampled_rows) == 20
    assert (
        collect_sorted_rows(
            wording.review_sample(
                results(spark, texts[::-1] + ["7"] * 500).repartition(3)
            )
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(wording.review_sample(results(spark, texts), seed=1))
        != sampled_rows
    )


def test_finds_frequent_values_in_high_cardinality_data(spark):
    texts = (
        ["often"] * 300 + [f"rare {number}" for number in range(2600)] + ["late"] * 100
    )
    frequent_df = wording.find_frequent_values(results(spark, texts), min_share=0.02)
    assert collect_sorted_rows(frequent_df) == [
        ("Sodium", "late", 100, 3000),
        ("Sodium", "often", 300, 3000),
    ]
    with pytest.raises(ValueError, match="min_share"):
        wording.find_frequent_values(results(spark, texts), min_share=0)
