"""Tests that impact-ordered search matches brute force and terminates early when the top k is provably final."""

import numpy as np
import pytest

from panelwise.llm import queries, queries_sql
from panelwise.llm.impact_index import ImpactShard, build_segments
from panelwise.llm.impact_search import build_index, to_fixed_point, search
from tests.helpers import assert_same_rows
from tests.llm.corpus import create_df_with_conflicting_columns, run_corpus_sql

pytestmark = pytest.mark.side_by_side

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(int.__mul__, vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        top_k_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return rows


def test_search_matches_brute_force_on_sample_embeddings(spark, small_dir):
    assert_same_rows(
        queries.nearest_vectors(spark, small_dir),
        run_corpus_sql(small_dir, queries_sql.NEAREST_VECTORS),
    )


@pytest.mark.parametrize("spread", [1, 100, 10**8])
@pytest.mark.parametrize("levels", [1, 32])
def test_shard_search_is_exact_despite_ties_and_quantization(spread, levels):
    vectors = np.random.default_rng(spread).integers(-spread, spread + 1, (400, 12))
    shard = ImpactShard(vectors, *build_segments(vectors, levels))
    for query in [*vectors[:30], vectors[0] * 0]:
        expected = np.argsort(-(vectors @ query), kind="stable")[:5]
        assert shard.search(query, 5).rows.tolist() == expected.tolist()


def test_terminates_early_when_top_scores_are_well_separated():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-20, 21, (2000, 32))
    vectors[:10, :4] += 200
    segments, max_error = build_segments(vectors, 32)
    hits = ImpactShard(vectors, segments, max_error).search(vectors[0], 5)
    assert set(hits.rows) < set(range(10)) and hits.n_postings <= 0.25 * sum(
        map(len, segments.postings)
    )


def test_searches_multiple_shards_and_blocks_with_heavily_duplicated_vector(spark):
    random_vectors = np.random.default_rng(2).integers(-60, 60, (150, 8)).tolist()
    vectors = {
        vec_id: random_vectors[0 if vec_id % 3 == 0 else vec_id]
        for vec_id in range(150)
    }
    vectors_df = create_df_with_conflicting_columns(
        spark, VECTORS_SCHEMA, list(vectors.items())
    )
    index = build_index(vectors_df, shard_components=200)
    result_df = search(
        index,
        vectors_df.filter("vec_id % 20 = 0"),
        5,
        skip_own=True,
        block_components=20,
    )
    assert index.n_shards == 6
    assert_same_rows(result_df, brute_force_top_k(vectors, range(0, 150, 20), 5))


def test_handles_edge_case_vectors_and_skips_invalid_ones(spark):
    valid_vectors = {1: [256, -129], 2: [128], 3: [], 4: [0, 0, 256], 5: [-256, 256]}
    rows = [(1, [1.0, -0.501]), (1, [1.0, -0.501]), (2, [0.5]), (2, [0.25]), (3, [])]
    rows += [(4, [0.0, 0.0, 1.0]), (5, [-1, 1])]
    rows += [
        (6, None),
        (7, [None, 1.0]),
        (8, [float("nan")]),
        (9, [-float("inf")]),
        (10, [1e30]),
        (None, [9.0]),
    ]
    vectors_df = create_df_with_conflicting_columns(
        spark, "vec_id long, embedding array<float>", rows
    )
    vectors_df = vectors_df.withColumn("vector", to_fixed_point("embedding", 256))
    result_df = search(
        build_index(vectors_df, shard_components=3), vectors_df, 5, skip_own=True
    )
    assert_same_rows(result_df, brute_force_top_k(valid_vectors, valid_vectors, 5))


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = create_df_with_conflicting_columns(spark, VECTORS_SCHEMA, [])
    single_row_df = create_df_with_conflicting_columns(
        spark, VECTORS_SCHEMA, [(1, [2])]
    )
    assert (
        search(build_index(empty_df), single_row_df, 5).collect()
        == search(build_index(single_row_df), empty_df, 5).collect()
        == []
    )
