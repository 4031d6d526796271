"""Tests that near-duplicate clusters match those from a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from panelwise.llm import queries, queries_sql
from panelwise.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from panelwise.llm.shingles import SimilarityConfig
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    replace_words,
    run_corpus_sql,
)

pytestmark = pytest.mark.side_by_side


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(texts):
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            merged_labels = {labels[i], labels[j]}
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def assert_matches_brute_force(spark, texts, **options):
    assert_same_rows(
        cluster_near_duplicates(
            create_documents_df(spark, enumerate(texts)), **options
        ),
        brute_force_clusters(texts),
    )


def test_clusters_match_brute_force_on_sample_documents(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, queries_sql.NEAR_DUPLICATES)
    assert_same_rows(queries.near_duplicates(spark, medium_dir), expected)


def test_handles_threshold_boundary_transitive_chains_and_edge_case_texts(spark):
    words = generate_text("chain", 400).split()
    long_text = generate_text("long", 60_000)
    boundary_texts = [
        generate_text("at", 104),
        generate_text("at", 79),
        generate_text("under", 104),
        generate_text("under", 78),
    ]
    chain_texts = [" ".join(words[start : start + 104]) for start in range(0, 290, 12)]
    short_texts = [
        "a b",
        "A \t B",
        "a b c",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        "a a a a a",
        "a a a a a a a",
    ]
    texts = [
        *boundary_texts,
        *chain_texts[::-1],
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, {5, 59_000}),
    ]
    assert [row[2] for row in brute_force_clusters(texts)[:29]] == [
        0,
        0,
        2,
        3,
        *[4] * 25,
    ]
    assert_matches_brute_force(spark, texts)


def test_handles_many_near_duplicates_and_shared_passage_across_blocks(spark):
    rng = random.Random(5)
    base_text = generate_text("base", 120)
    passage = generate_text("passage", 60)
    variants = [
        replace_words(base_text, rng.sample(range(120), rng.randint(1, 4)), n % 40)
        for n in range(260)
    ]
    texts_with_passage = [
        f"{generate_text(n, rng.randint(5, 30))} {passage}" for n in range(150)
    ]
    assert_matches_brute_force(
        spark, [*variants, *texts_with_passage, *variants[:1] * 100], block_members=8
    )


def test_clusters_match_brute_force_with_shuffle_joins(as_if_large):
    base_texts = [generate_text(seed, 80) for seed in range(6)]
    assert_matches_brute_force(
        as_if_large,
        [
            replace_words(base_text, {9 * n})
            for base_text in base_texts
            for n in range(8)
        ],
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_text("one", 50)
    text_b = generate_text("other", 50)
    rows = [
        (1, text_a),
        (1, text_a),
        (5, text_a),
        (5, text_b),
        (7, replace_words(text_b, {0})),
        (None, text_a),
        (8, None),
        (9, None),
    ]
    documents_df = create_documents_df(spark, rows)
    expected = [(1, 1, True)] * 2 + [(5, 1, False)] * 2 + [(7, 1, False)]
    expected += [(None, None, True), (8, 8, True), (9, 9, True)]
    assert_same_rows(cluster_near_duplicates(documents_df).drop("n_shingles"), expected)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text("one", 50)
    retained_rows = [(1, text), (None, text), (8, None), (9, "")]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(
            spark,
            [*retained_rows, (1, text), (8, None), (5, replace_words(text, {49}))],
        )
    )
    assert_same_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in retained_rows]
    )


def test_handles_empty_input_and_rejects_undersized_sketch(spark):
    assert_matches_brute_force(spark, [])
    assert SimilarityConfig().least_overlap == 10
    with pytest.raises(ValueError):
        cluster_near_duplicates(create_documents_df(spark, []), SimilarityConfig(k=4))
