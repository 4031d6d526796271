"""Tests for joins, ranking and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from panelwise.runtime import scratch
from panelwise.runtime.joins import Lookup, equi_join
from panelwise.runtime.parallel import run_concurrently
from panelwise.runtime.ranking import with_row_number, with_running_total
from panelwise.runtime.settings import BROADCAST_LIMIT
from tests.helpers import (
    with_row_counter,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    create_session,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_skewed_facts_df(session):
    """Create a skewed fact table where half the rows have key 0 and some keys are null."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 > 0, col("id") % 50)
    return session.range(4000, numPartitions=8).withColumn("key", key)


def names(session):
    return create_df(
        session,
        "key bigint, name string",
        [(0, "hot"), (0, "twin"), (3, "cold"), (None, "blank"), (99, "")],
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_broadcast_and_shuffle_joins_return_same_rows(spark, as_if_large, how):
    expected = collect_sorted_rows(
        equi_join(create_skewed_facts_df(spark), names(spark), ["key"], how)
    )
    for session in (spark, as_if_large):
        assert (
            collect_sorted_rows(
                Lookup(names(session), ["key"]).join(
                    create_skewed_facts_df(session), how
                )
            )
            == expected
        )


def test_broadcast_limit_applies_to_uncompressed_lookup_size(spark, capsys):
    session = create_session(spark, {BROADCAST_LIMIT.name: 100_000})
    for text_length, strategy in ((10, "BroadcastHashJoin"), (10_000, "SortMergeJoin")):
        lookup_df = session.range(100).select(
            col("id").alias("key"), array(repeat(lit("x"), text_length)).alias("texts")
        )
        assert strategy in get_physical_plan(
            Lookup(lookup_df, ["key"]).join(create_skewed_facts_df(session)), capsys
        )


def test_semi_and_anti_join_size_estimates_count_only_matchable_keys(spark):
    session = create_session(spark, {BROADCAST_LIMIT.name: 2000})
    wide_lookup = Lookup(
        session.range(100).select(col("id").alias("key"), lit("x" * 100).alias("text")),
        ["key"],
    )
    assert wide_lookup.is_broadcast("semi") and not wide_lookup.is_broadcast("inner")
    large_lookup = Lookup(session.range(1000).toDF("key"), ["key"])
    assert not large_lookup.is_broadcast("anti") and large_lookup.narrowed(
        col("key") < 50
    ).is_broadcast("anti")


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        Lookup(names(spark), ["key"]).join(create_df(spark, "key int", [(0,)]))


@pytest.mark.parametrize("is_adaptive", ["true", "false"])
def test_skewed_key_is_split_across_partitions_without_recomputation(
    spark, is_adaptive
):
    size_keys = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    size_conf = {f"spark.sql.adaptive.{size_key}": 1 for size_key in size_keys}
    aqe_conf = {
        "spark.sql.adaptive.enabled": is_adaptive,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    session = create_session(
        spark, {BROADCAST_LIMIT.name: 0, **NO_COALESCE_CONF, **size_conf, **aqe_conf}
    )
    facts_df, row_counter = with_row_counter(create_skewed_facts_df(session))
    joined_df = Lookup(names(session), ["key"]).join(facts_df, "semi")
    partition_ids = {
        partition_id
        for _, key, partition_id in joined_df.select(
            "id", "key", spark_partition_id()
        ).collect()
        if key == 0
    }
    assert len(partition_ids) >= 4 and row_counter.value == 4000


@pytest.mark.side_by_side
@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_total_across_partitions_matches_window_sum(spark, by):
    facts_df = create_skewed_facts_df(
        create_session(spark, NO_COALESCE_CONF)
    ).withColumn("score", col("id") * 37 % 500)
    expected_df = facts_df.withColumn(
        "total", F.sum("id").over(Window.partitionBy(*by).orderBy("score"))
    )
    actual_df = with_running_total(facts_df, "total", col("id"), ["score"], by)
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_row_numbers_are_consecutive(spark):
    ranked_df = with_row_number(
        create_session(spark, NO_COALESCE_CONF).range(100), [desc("id")]
    )
    assert set(collect_sorted_rows(ranked_df)) == {
        (row_id, 100 - row_id) for row_id in range(100)
    }


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    first_file, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in first_file


def test_rejects_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_temporary_scratch_removes_only_its_own_tables(spark):
    def write_scratch_file():
        return Path(
            scratch.materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )

    existing_path = write_scratch_file()
    with scratch.temporary_scratch(spark):
        temp_paths = run_concurrently(spark, write_scratch_file, write_scratch_file)
        assert all(path.exists() for path in temp_paths)
    assert existing_path.exists() and not any(path.exists() for path in temp_paths)
