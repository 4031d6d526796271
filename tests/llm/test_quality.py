"""Test the quality classifier, trained on positive and unlabelled documents and evaluated on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from panelwise.llm import queries
from panelwise.llm.pu_learning import (
    estimate_prior,
    fit_non_negative_pu,
    fit_ranker,
    sigmoid,
)
from panelwise.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    extract_document_features,
)
from panelwise.llm.text_signals import SIGNALS, compute_text_signals
from tests.helpers import create_df
from tests.llm.corpus import (
    create_documents_df,
    make_clean_edge_case_documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
)

pytestmark = pytest.mark.side_by_side


def test_predicts_held_out_labels(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir).collect()
    labels = dict(read_rows(medium_dir, "labels", "doc_id", "quality"))
    assert sorted((row.doc_id,) for row in scores) == sorted(
        read_rows(medium_dir, "documents", "doc_id")
    )
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.95


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_pu_learning_recovers_class_prior_and_decision_boundary(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(6000) < prior
    positive = rng.normal(0, 0.2, (2000, 3))
    unlabelled = rng.normal(0, 0.2, (6000, 3)) + 0.6 * ~is_positive[:, None]
    ranker = fit_ranker(positive, unlabelled)
    scores = [
        sigmoid(features @ ranker.weights + ranker.bias)
        for features in (positive, unlabelled)
    ]
    estimated_prior = estimate_prior(
        *(np.histogram(group_scores, 1000, (0, 1))[0][::-1] for group_scores in scores)
    )
    model = fit_non_negative_pu(positive, unlabelled, estimated_prior)
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    assert np.mean((unlabelled @ model.weights + model.bias > 0) == is_positive) > 0.97


def test_text_signals_are_normalised_by_text_length():
    texts = [
        "BUY!! 42 | a$ b b c b\nsame\nsame",
        "",
        "same",
        "Plain words, nothing else.",
    ]
    spam_signals, *clean_signals = (
        dict(zip(SIGNALS, row)) for row in compute_text_signals(pa.array(texts))
    )
    expected = {
        "without_letters": 0.2,
        "with_symbols": 0.2,
        "same_as_last_word": 0.2,
        "with_broken_characters": 0,
    }
    assert spam_signals == dict.fromkeys(SIGNALS, 0.1) | expected | {
        "in_repeated_lines": 4 / 29
    }
    assert clean_signals == [dict.fromkeys(SIGNALS, 0)] * 3


def test_handles_edge_cases_and_heavy_duplication(spark):
    high_quality = [(100 + i, generate_text(i, 60)) for i in range(300)]
    # Synthetic low-quality documents.
    low_quality = [
        (1000 + i, generate_text(-i, 60).upper().replace(" ", "!! "))
        for i in range(100)
    ]
    duplicates = [(2000 + i, low_quality[0][1]) for i in range(400)]
    docs_df = create_documents_df(
        spark,
        [
            *make_clean_edge_case_documents(),
            *high_quality,
            *low_quality,
            *duplicates,
            (None, low_quality[1][1]),
            (4, low_quality[2][1]),
        ],
    )
    positive_ids_df = create_df(
        spark,
        "doc_id long",
        [(doc_id,) for doc_id, _ in high_quality[::2] * 2] + [(None,)],
    )
    model = fit_quality_model(
        extract_document_features(docs_df), positive_ids_df, sample_size=120
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert (
        model.prior == pytest.approx(0.75, abs=0.02)
        and filtered_df.columns == docs_df.columns
    )
    assert sorted(
        (tuple(row[:2]) for row in filtered_df.collect()), key=repr
    ) == sorted(make_clean_edge_case_documents() + high_quality, key=repr)
    scores = (
        extract_document_features(
            create_documents_df(spark, make_edge_case_documents())
        )
        .select(model.score("features"))
        .collect()
    )
    assert [0 <= score <= 1 for (score,) in scores] == [True] * len(
        make_edge_case_documents()
    )


def test_filters_nothing_when_positive_labels_or_documents_are_empty(spark):
    empty_ids_df = create_df(spark, "doc_id long", [])
    for rows in ([], [(1, "### ###"), (2, None)]):
        docs_df = create_documents_df(spark, rows)
        assert filter_by_quality(
            docs_df, fit_quality_model(extract_document_features(docs_df), empty_ids_df)
        ).count() == len(rows)
