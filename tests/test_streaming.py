"""Tests for streaming failure recovery, late data and duplicates. All patients and messages are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from panelwise.plans.catalog import discover_queries
from panelwise.sources.datasets import read_results
from panelwise.sources.schemas import LAB_FEED_SCHEMA
from panelwise.sources.store import Store
from panelwise.streaming.catalog import STREAMS
from panelwise.streaming.runner import run_available_now, read_parquet_stream
from tests.helpers import assert_matches_sql, collect_sorted_rows
from tests.odd_tables import write_table

pytestmark = pytest.mark.side_by_side

REPLAY_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith("stream_")
}
MAY = datetime(2024, 5, 1, 8)


def run_stream_with_rows(store, stream_name, rows):
    """Write rows to the stream's input directory, process all available data, and return the output table."""
    stream = STREAMS[stream_name]
    input_dir = Path(store.folder, "arrivals")
    input_dir.mkdir(exist_ok=True)
    table_name = "lab_feed" if stream.schema == LAB_FEED_SCHEMA else "lab_results"
    write_table(
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet", table_name, rows
    )
    run_available_now(
        stream.maintain(
            read_parquet_stream(store.spark, str(input_dir), stream.schema, 1), store
        )
    )
    return getattr(store, stream_name).read()


def lines(patient_ids, test_names):
    return [
        {
            "patient_mrn": str(patient_id),
            "ordered_datetime": MAY,
            "test_name": test_name,
        }
        for patient_id in patient_ids
        for test_name in test_names
    ]


def make_message(message_id, message_type, day):
    key = {"order_number": "N1", "ordered_datetime": MAY, "test_code_ordered": "UR"}
    return key | {
        "message_id": message_id,
        "sent_at": datetime(2025, 1, day),
        "message_type": message_type,
    }


@pytest.mark.parametrize("name", REPLAY_QUERIES)
def test_processing_is_exactly_once_with_failures_during_and_after_batch(
    spark, odd_dir, tmp_path, stops, name
):
    query = REPLAY_QUERIES[name]
    store_dir = str(tmp_path)
    with stops.at(store_dir, publication=2, from_version=1), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        query.run(spark, odd_dir, store_dir)
    query.run(spark, odd_dir, store_dir)

    # Delete the last batch's checkpoint commit to simulate a failure just after it wrote all its tables.
    commit_files = list(tmp_path.glob("checkpoints/*/commits/*2*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    assert_matches_sql(query.run(spark, odd_dir, store_dir), odd_dir, query.sql)


def test_multi_file_table_is_replayed_in_place(spark, odd_dir, tmp_path):
    read_results(spark, odd_dir).repartition(6).write.parquet(
        str(tmp_path / "data" / "lab_results.parquet")
    )
    query = REPLAY_QUERIES["stream_order_baskets"]
    store = Store(spark, str(tmp_path / "store"))
    assert_matches_sql(
        query.run(spark, str(tmp_path / "data"), store.folder), odd_dir, query.sql
    )
    assert (
        store.live_baskets.latest_version() == 2
        and not Path(store.folder, "replay").exists()
    )


def test_late_message_does_not_overwrite_newer_or_restore_cancelled_result(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))

    def process_messages(*messages):
        return collect_sorted_rows(
            run_stream_with_rows(store, "current_results", messages),
            "message_id",
            "n_messages",
        )

    assert process_messages(make_message(5, "correct", day=2)) == [(5, 1)]
    assert process_messages(
        make_message(9, "new", day=1),
        make_message(5, "correct", day=2),
        make_message(8, None, day=9),
    ) == [(5, 2)]
    assert process_messages(make_message(2, "cancel", day=4)) == []
    assert (
        process_messages(
            make_message(7, "correct", day=3), make_message(8, None, day=9)
        )
        == []
    )
    assert process_messages(make_message(3, "new", day=4)) == [(3, 5)]
    assert collect_sorted_rows(store.quarantine.read(), "message_id") == [(8,)]


def test_newly_frequent_itemset_includes_counts_from_earlier_batches(spark, tmp_path):
    store = Store(spark, str(tmp_path))

    def update_frequent_itemsets(rows):
        itemsets_df = run_stream_with_rows(store, "frequent_itemsets", rows)
        return {
            "".join(items): freq
            for items, freq in collect_sorted_rows(itemsets_df, "items", "freq")
        }

    assert update_frequent_itemsets(lines(range(99), "ab") + lines([99], "yz")) == {
        "a": 99,
        "b": 99,
        "ab": 99,
    }
    updated_counts = update_frequent_itemsets(
        lines(range(2), "y") + lines(range(100, 110), "yz")
    )
    assert updated_counts == {"a": 99, "b": 99, "ab": 99, "y": 13, "z": 11, "yz": 11}
    assert update_frequent_itemsets(lines(range(6), "ay")) == updated_counts | {
        "y": 17,
        "ay": 6,
        "by": 6,
        "aby": 6,
    }


def test_rule_health_stream_requires_stored_rules(spark, tmp_path):
    with pytest.raises(ValueError, match="store the rules"):
        run_stream_with_rows(Store(spark, str(tmp_path)), "rule_health", [])
