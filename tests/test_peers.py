"""Tests for association rules derived from the itemset counts of peer datasets."""

from panelwise.plans import peers
from panelwise.sources.datasets import read_table
from tests.helpers import measure_shuffles


def test_rule_candidates_are_not_shuffled_for_small_datasets(
    as_if_large, small_dir, capsys
):
    n_shuffled_rows, _ = measure_shuffles(
        peers.rule_candidates(as_if_large, small_dir), capsys
    )
    assert (
        0
        < n_shuffled_rows
        <= read_table(as_if_large, small_dir, "peer_itemsets").count()
    )
