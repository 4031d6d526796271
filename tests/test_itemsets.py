"""Compare frequent itemset mining with brute-force counts and MLlib."""

import random
from datetime import date

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F
from pyspark.sql.functions import sort_array

from panelwise.operators.baskets import order_baskets
from panelwise.operators.itemsets import find_closed_itemsets, frequent_itemsets
from panelwise.operators.sparse_itemsets import mine_sparse_itemsets
from panelwise.runtime.settings import BROADCAST_LIMIT, TASK_LIMIT, TASK_ROWS
from panelwise.sources.datasets import read_results
from tests.helpers import (
    create_baskets_df,
    count_subsets,
    create_df,
    collect_sorted_rows,
    create_session,
)

pytestmark = pytest.mark.side_by_side


def collect_itemset_counts(itemsets_df):
    rows = collect_sorted_rows(itemsets_df, "items", "freq")
    assert len(rows) == len(dict(rows))
    return dict(rows)


def generate_baskets(seed, n_baskets, n_items=9):
    rng = random.Random(seed)
    return [
        rng.sample("abcdefghijklmn"[:n_items], rng.randint(0, 7))
        for _ in range(n_baskets)
    ]


def test_frequent_and_closed_itemsets_match_worked_example(spark):
    itemsets_df = frequent_itemsets(
        create_baskets_df(spark, "ABC ABC AB AB AC D CD D".split()), 0.25
    )
    expected = {"A": 5, "B": 4, "C": 4, "D": 3, "AB": 4, "AC": 3, "BC": 2, "ABC": 2}
    assert collect_itemset_counts(itemsets_df) == {
        tuple(items): freq for items, freq in expected.items()
    }
    closed = {
        "".join(items): is_maximal
        for items, is_maximal in collect_sorted_rows(
            find_closed_itemsets(itemsets_df), "items", "is_maximal"
        )
    }
    assert closed == {
        "A": False,
        "C": False,
        "D": True,
        "AB": False,
        "AC": False,
        "ABC": True,
    }


@pytest.mark.parametrize(
    ("task_limit", "max_size"), [(10**6, None), (10**6, 2), (40, None), (40, 1), (0, 3)]
)
def test_itemsets_are_independent_of_task_limit(spark, task_limit, max_size):
    baskets = generate_baskets(task_limit, 400)
    session = create_session(spark, {TASK_LIMIT.name: task_limit})
    itemsets_df = frequent_itemsets(
        create_baskets_df(session, baskets), 0.02, max_size=max_size, num_partitions=3
    )
    assert collect_itemset_counts(itemsets_df) == count_subsets(baskets, 8, max_size)


def test_matches_mllib_on_sample_orders(spark, small_dir):
    baskets_df = order_baskets(read_results(spark, small_dir))
    expected_df = (
        FPGrowth(minSupport=0.03)
        .fit(baskets_df)
        .freqItemsets.withColumn("items", sort_array("items"))
    )
    assert collect_itemset_counts(
        frequent_itemsets(baskets_df, 0.03)
    ) == collect_itemset_counts(expected_df)


def test_min_support_threshold_is_inclusive(spark):
    baskets_df = create_baskets_df(spark, ["ab"] * 7 + ["c"] * 6 + [""] * 87)
    assert collect_itemset_counts(frequent_itemsets(baskets_df, 0.07)) == {
        ("a",): 7,
        ("b",): 7,
        ("a", "b"): 7,
    }
    assert (
        collect_itemset_counts(frequent_itemsets(baskets_df, 0.07, min_count=8)) == {}
    )


def test_weights_beyond_32_bits_are_counted_exactly(spark):
    weight = 3 * 10**12 + 1
    patterns_df = create_df(
        spark,
        "items array<string>, weight bigint",
        [(["a", "b"], weight), (["a"], weight), (["b", "c"], 5)],
    )
    assert collect_itemset_counts(frequent_itemsets(patterns_df)) == {
        ("a",): 2 * weight,
        ("b",): weight + 5,
        ("a", "b"): weight,
    }


def test_support_is_relative_to_group_size(spark):
    site_baskets = {
        "large": generate_baskets(1, 200),
        None: generate_baskets(2, 20),
        "idle": [[]] * 5,
    }
    baskets_df = create_df(
        spark,
        "site string, items array<string>",
        [(site, basket) for site in site_baskets for basket in site_baskets[site]],
    )
    expected = {
        (site, items, freq, len(baskets))
        for site, baskets in site_baskets.items()
        for items, freq in count_subsets(baskets, len(baskets) / 10).items()
    }
    assert (
        set(
            collect_sorted_rows(
                frequent_itemsets(baskets_df, 0.1, by=["site"]).drop("support")
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("item_type", "low", "high"),
    [
        ("bigint", 9, 2**62),
        ("date", date(2020, 1, 1), date(2021, 1, 1)),
        ("struct<a:int,b:string>", (1, "z"), (2, "a")),
    ],
)
def test_supports_orderable_item_types(spark, item_type, low, high):
    baskets = [[high, low], [low, high, low], [low, None]]
    expected = {(low,): 3, (high,): 2, (low, high): 2}
    assert (
        collect_itemset_counts(
            frequent_itemsets(create_baskets_df(spark, baskets, item_type), 0.5)
        )
        == expected
    )
    items_df = create_df(
        spark,
        f"no int, member {item_type}",
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
    )
    assert (
        collect_itemset_counts(
            mine_sparse_itemsets(items_df, "no", "member", min_count=2, max_size=2)
        )
        == expected
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"min_support": -0.1},
        {"min_support": 1.1},
        {"min_support": float("nan")},
        {"min_count": 0},
        {"max_size": 0},
    ],
)
def test_rejects_invalid_thresholds(spark, wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        frequent_itemsets(create_baskets_df(spark, ["a"]), **wrong)


@pytest.mark.parametrize("n_wide", [1, 3])
def test_sparse_mining_is_exact_for_wide_baskets(spark, n_wide):
    rng = random.Random(n_wide)
    baskets = [rng.sample(range(40), size) for size in [25] * n_wide + [4] * 60]
    items_df = create_df(
        spark,
        "basket int, part int",
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
    )
    itemsets_df = mine_sparse_itemsets(
        items_df, "basket", "part", min_count=2, max_size=3, wide_above=10
    )
    assert collect_itemset_counts(itemsets_df) == count_subsets(baskets, 2, 3)


def test_sparse_mining_limits_rows_per_task(spark):
    session = create_session(spark, {TASK_ROWS.name: 200})
    rows = [
        (basket_id, basket_id // 2 * 5 + offset)
        for basket_id in range(400)
        for offset in range(5)
    ]
    itemsets_df = mine_sparse_itemsets(
        create_df(session, "basket int, part int", rows),
        "basket",
        "part",
        min_count=2,
        max_size=2,
    )
    pairs_df = itemsets_df.filter(F.size("items") == 2)
    task_output_dfs = [session.read.parquet(path) for path in pairs_df.inputFiles()]
    row_counts = [df.count() for df in task_output_dfs if "item_2" in df.columns]
    assert pairs_df.count() == sum(row_counts) == 2000 and max(row_counts) <= 200


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_sparse_mining_is_exact_when_skewed_items_exceed_task_row_limit(
    spark, broadcast_limit
):
    session = create_session(
        spark, {TASK_ROWS.name: 150, BROADCAST_LIMIT.name: broadcast_limit}
    )
    rng = random.Random(5)
    baskets = [[0, 250, *rng.sample(range(251, 500), 2)] for _ in range(200)] + [
        [0, 1, 2],
        [1, 2, 250],
    ]
    items_df = create_df(
        session,
        "basket int, part int",
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
    )
    assert collect_itemset_counts(
        mine_sparse_itemsets(items_df, "basket", "part", min_count=2, max_size=3)
    ) == count_subsets(baskets, 2, 3)
