"""Compare sampling, sketch-based and greedy algorithms with exact results."""

import pytest

from panelwise.plans import itemsets, orders, profiling, quantities
from tests import scores

pytestmark = pytest.mark.side_by_side

parametrize_datasets = pytest.mark.parametrize("dataset", ["medium", "odd"])


@parametrize_datasets
def test_approx_item_reach_is_close_to_exact_patient_count(spark, datasets, dataset):
    data_dir = datasets[dataset]
    metrics = scores.approx_item_reach(
        data_dir, orders.approx_item_reach(spark, data_dir).toArrow()
    )
    assert metrics["n_faulty"] == 0 and metrics["share_close"] >= 0.98


@parametrize_datasets
def test_approx_quantiles_are_within_rank_tolerance(spark, datasets, dataset):
    data_dir = datasets[dataset]
    estimates = quantities.approx_value_quantiles(spark, data_dir).toArrow()
    assert scores.approx_value_quantiles(data_dir, estimates)["n_faulty"] == 0


@parametrize_datasets
def test_review_sample_draws_distinct_texts_from_every_stratum(
    spark, datasets, dataset
):
    data_dir = datasets[dataset]
    assert (
        scores.review_sample(
            data_dir, profiling.review_sample(spark, data_dir).toArrow()
        )["n_faulty"]
        == 0
    )


@parametrize_datasets
def test_sampled_itemsets_are_exact_for_small_inputs(spark, datasets, dataset):
    data_dir = datasets[dataset]
    metrics = scores.sampled_itemsets(
        data_dir, itemsets.sampled_itemsets(spark, data_dir).toArrow()
    )
    assert metrics == {"largest_error": 0, "n_faulty": 0}


def test_sampled_itemsets_are_within_error_bound(spark, medium_dir):
    estimates = itemsets.sampled_itemsets(spark, medium_dir, max_error=0.06).toArrow()
    assert 0 < scores.sampled_itemsets(medium_dir, estimates)["largest_error"] <= 0.06


@parametrize_datasets
def test_panel_proposals_match_greedy_selection(spark, datasets, dataset):
    data_dir = datasets[dataset]
    metrics = scores.panel_proposals(
        data_dir, itemsets.panel_proposals(spark, data_dir).toArrow()
    )
    assert metrics == {"n_faulty": 0, "n_picks": 10}
