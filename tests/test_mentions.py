"""Tests for mention, negation and polarity detection. All lab results are synthetic."""

import pytest

from panelwise.operators import mentions
from panelwise.operators.mentions import NEGATION_SUMMARY, POLARITY_SUMMARY
from tests.helpers import assert_same_rows, create_df, collect_sorted_rows
from tests.odd_tables import LINE_BREAK

# Result text, test name and expected flags (present, detect, negated, pos, neg).
EXAMPLES = [
    ("Not detected", "Viral PCR", "01100"),
    ("DETECTED, positive", "Viral PCR", "01010"),
    ("Negative, no DNA detected", "Viral PCR", "01101"),
    ("Antigen present, toxin undetectable", "Viral PCR", "11100"),
    (f"Detected{LINE_BREAK}Not confirmed", "Viral PCR", "01100"),
    ("None present", "Gram Stain", "10100"),
    ("Gram positive and negative rods present", "Gram Stain", "10011"),
    ("Representative sample, see note", "Gram Stain", "10000"),
    ("Absent", "Gram Stain", "00000"),
]


@pytest.fixture
def results(spark):
    return create_df(
        spark, "result string, test_name string", [row[:2] for row in EXAMPLES]
    )


def label_counts(prefix, summary, counts):
    return [
        (f"{prefix}_{suffix}", n) for suffix, n in zip(summary, counts, strict=True)
    ]


def test_flags_are_independent(results):
    expected = [
        (text, test_name, *(digit == "1" for digit in flags))
        for text, test_name, flags in EXAMPLES
    ]
    assert_same_rows(mentions.flag_mentions(results), expected)


def test_negation_uses_unicode_word_boundaries(spark):
    expected = {
        "cannot": False,
        "noé": False,
        "éno": False,
        "no_1": False,
        "(no)": True,
        "🧪not": True,
        None: None,
    }
    flagged_df = mentions.flag_mentions(
        create_df(spark, "note string", [(text,) for text in expected]), "note"
    )
    assert dict(collect_sorted_rows(flagged_df, "note", "is_negated")) == expected


@pytest.mark.parametrize(
    ("summary", "overall", "viral"),
    [
        (NEGATION_SUMMARY, [4, 2, 5, 4, 1, 1], [1, 1, 5, 4, 1, 1]),
        (POLARITY_SUMMARY, [4, 1, 1, 5, 1, 1, 9], [1, 0, 0, 5, 1, 1, 5]),
    ],
    ids=["negation", "polarity"],
)
def test_overall_and_single_test_summaries(results, summary, overall, viral):
    assert_same_rows(
        mentions.summarize(results, summary, "ward"),
        label_counts("ward", summary, overall),
    )
    assert_same_rows(
        mentions.summarize_test(results, summary, "Viral PCR"),
        label_counts("ViralPCR", summary, viral),
    )
    zero_counts = label_counts("viralpcr", summary, [0] * len(summary))
    assert_same_rows(
        mentions.summarize_test(results, summary, "viral pcr"), zero_counts
    )


def test_names_with_colliding_labels_are_aggregated_separately(spark):
    results_df = create_df(
        spark,
        "result string, test_name string",
        [("present", "A B"), (None, "AB"), (None, "AB")],
    )
    totals_df = mentions.summarize_by_test(results_df, POLARITY_SUMMARY).filter(
        "label = 'AB_total'"
    )
    assert collect_sorted_rows(totals_df, "test_name", "n") == [("A B", 1), ("AB", 2)]
