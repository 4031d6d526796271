"""Tests that spaced-seed matching finds exactly the same windows as a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from panelwise.llm import queries
from panelwise.llm.decontamination import (
    find_benchmark_overlaps,
    build_contamination_report,
    drop_contaminated,
)
from panelwise.llm.spaced_seeds import MatchTolerance
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_df_with_conflicting_columns,
    create_documents_df,
    generate_text,
    read_rows,
    replace_words,
)

pytestmark = pytest.mark.side_by_side

BENCHMARK_TEXT = generate_text("item", 30)


def create_benchmark_df(spark, rows):
    return create_df_with_conflicting_columns(spark, "item_id long, text string", rows)


def find_contaminated_words(text, items):
    words, matched_positions = text.split(), set()
    for item_words in (item.split() for item in items):
        width = min(len(item_words), 13)
        for doc_start in range(len(words) - width + 1 if width >= 8 else 0):
            for item_start in range(len(item_words) - width + 1):
                if (
                    sum(
                        map(
                            str.__ne__,
                            words[doc_start : doc_start + width],
                            item_words[item_start:],
                        )
                    )
                    <= 2 * width // 13
                ):
                    matched_positions.update(range(doc_start, doc_start + width))
    return matched_positions


@pytest.mark.parametrize(
    "tolerance", [MatchTolerance(), MatchTolerance(8, 0), MatchTolerance(20, 4)]
)
def test_seed_masks_tolerate_all_allowed_substitutions(tolerance):
    for width in range(tolerance.min_words, tolerance.window + 1):
        masks = tolerance.masks(width)
        for substituted_positions in map(
            set, combinations(range(width), tolerance.allowed(width))
        ):
            assert any(substituted_positions.isdisjoint(mask) for mask in masks)


def test_flags_sample_documents_containing_benchmark_items(spark, medium_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(text) for (text,) in read_rows(medium_dir, "benchmark", "text")]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.benchmark_contamination(spark, medium_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_overlaps_match_brute_force_with_substitutions(spark, as_if_large, is_large):
    session = as_if_large if is_large else spark
    rng = random.Random(3)
    items = [generate_text(f"item {size}", size) for size in (5, 8, 11, 13, 25, 40)]
    texts = []
    for seed in range(90):
        mutated_item = replace_words(
            rng.choice(items), rng.sample(range(40), rng.randint(0, 14)), seed
        )
        texts.append(
            f"{generate_text(seed, rng.randint(0, 20))} {mutated_item} {generate_text(-seed, rng.randint(0, 20))}"
        )
    overlaps_df = find_benchmark_overlaps(
        create_documents_df(session, enumerate(texts)),
        create_benchmark_df(session, enumerate(items)),
    )
    actual = [
        (row.doc_id, row.first_word + offset)
        for row in overlaps_df.collect()
        for offset in range(row.n_words)
    ]
    expected = [
        (doc_id, position)
        for doc_id, text in enumerate(texts)
        for position in find_contaminated_words(text, items)
    ]
    assert (
        sorted(actual) == sorted(expected)
        and 20 < len({doc_id for doc_id, _ in actual}) < 80
    )


def test_matching_ignores_case_and_punctuation_and_supports_cjk(spark):
    cjk_text = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    texts = [
        f"intro “{BENCHMARK_TEXT.upper().replace(' ', ',—')}”",
        f"前言{cjk_text}。",
        f"{generate_text(1, 50_000)}\n{BENCHMARK_TEXT}",
    ]
    benchmark_df = create_benchmark_df(spark, [(7, BENCHMARK_TEXT), (8, cjk_text)])
    overlaps_df = find_benchmark_overlaps(
        create_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert_same_rows(
        overlaps_df.drop("checksum"),
        [(0, 1, 30, 7, 0), (1, 2, 16, 8, 0), (2, 50_000, 30, 7, 0)],
    )


def test_evaluates_edge_case_rows_independently(spark):
    words = BENCHMARK_TEXT.split()
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (50, "clean"), (None, "clean")]
    clean_rows += [(60, " ".join(words[:7])), (61, " ".join(words[7:14]))]
    contaminated_rows = [
        (50, BENCHMARK_TEXT),
        (51, BENCHMARK_TEXT),
        (51, BENCHMARK_TEXT),
        (None, BENCHMARK_TEXT),
    ]
    documents_df = create_documents_df(spark, clean_rows + contaminated_rows)
    benchmark_df = create_benchmark_df(
        spark,
        [
            (3, BENCHMARK_TEXT),
            (3, BENCHMARK_TEXT),
            (None, BENCHMARK_TEXT),
            (4, None),
            (5, ""),
            (6, "one"),
        ],
    )
    expected = [(row[0], False, 0, 0, None) for row in clean_rows] + [
        (row[0], True, 1, 30, 3) for row in contaminated_rows
    ]
    assert_same_rows(build_contamination_report(documents_df, benchmark_df), expected)
    assert_same_rows(
        drop_contaminated(documents_df, benchmark_df),
        [(*row, *CONFLICTING_COLUMNS) for row in clean_rows],
    )


def test_handles_empty_inputs(spark):
    assert (
        build_contamination_report(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, BENCHMARK_TEXT)]),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, BENCHMARK_TEXT)]),
            create_benchmark_df(spark, []),
        ).count()
        == 1
    )
