"""Tests for load and refresh jobs: idempotency, recovery and incremental feeds. All data is synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark import TaskContext

from panelwise.jobs.associations import run_associations
from panelwise.jobs.load import load_results
from panelwise.jobs.profile import run_profile
from panelwise.jobs.refresh import merge_feed, refresh_profile, refresh_rules
from panelwise.plans.catalog import discover_queries
from panelwise.sources.datasets import read_results
from panelwise.sources.schemas import LAB_FEED_SCHEMA, LAB_RESULTS_SCHEMA, SchemaError
from panelwise.sources.store import Store
from tests.helpers import (
    assert_matches_sql,
    with_row_counter,
    create_df,
    count_stored_rows,
    create_reports,
    collect_sorted_rows,
)
from tests.stops import Stopped

pytestmark = pytest.mark.side_by_side

QUERIES = discover_queries()
MAY = datetime(2024, 5, 1, 8)
JUNE = datetime(2024, 6, 1, 8)


def result(patient_mrn, test_name, ordered_at=MAY, text="1"):
    key = {
        "order_number": "N1",
        "ordered_datetime": ordered_at,
        "test_code_ordered": test_name,
    }
    return key | {"patient_mrn": patient_mrn, "test_name": test_name, "result": text}


def make_message(message_id, message_type, row):
    return {
        "message_id": message_id,
        "sent_at": datetime(2025, 1, message_id),
        "message_type": message_type,
    } | row


def get_modification_times(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize(
    ("name", "moments"),
    [
        ("merge_result_feed", [1, 3]),
        ("refresh_result_profile", [1, 2]),
        ("refresh_rule_table", [2, 3]),
        ("yearly_dataset_runs", [2]),
    ],
)
def test_job_resumes_after_interruption_and_is_idempotent(
    spark, odd_dir, tmp_path, stops, name, moments
):
    query, output_dir = QUERIES[name], str(tmp_path)
    for commit_number in moments:
        with stops.at(output_dir, commit_number), pytest.raises(Stopped):
            query.run(spark, odd_dir, output_dir)
    for _ in range(2):
        assert_matches_sql(query.run(spark, odd_dir, output_dir), odd_dir, query.sql)


def test_task_retries_do_not_double_count(spark, small_dir, tmp_path):
    reports = create_reports(spark, tmp_path)

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    results_df = (
        read_results(spark, small_dir)
        .repartition(3)
        .mapInArrow(fail_first_attempt, LAB_RESULTS_SCHEMA)
    )
    assert_matches_sql(
        run_profile(results_df, reports).counts,
        small_dir,
        QUERIES["result_profile"].sql,
    )
    run_associations(results_df, reports)
    assert_matches_sql(reports.read_rules(), small_dir, QUERIES["rule_report"].sql)


def test_completed_years_are_not_rewritten(spark, small_dir, tmp_path):
    QUERIES["yearly_dataset_runs"].run(spark, small_dir, str(tmp_path))
    initial_mtimes = get_modification_times(tmp_path)
    assert {"profile_2023", "itemsets_2023", "rules_2024"} <= {
        path.name for path in tmp_path.iterdir()
    }
    QUERIES["yearly_dataset_runs"].run(spark, small_dir, str(tmp_path))
    assert get_modification_times(tmp_path) == initial_mtimes


def test_invalid_messages_are_quarantined_once_with_reason(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    null_code_message = make_message(1, "new", result("A", None))
    feed_df = create_df(
        spark,
        LAB_FEED_SCHEMA,
        [
            null_code_message,
            null_code_message,
            make_message(2, "NEW", result("A", "Urea")),
        ],
    )
    for _ in range(2):
        assert merge_feed(
            create_df(spark, LAB_RESULTS_SCHEMA, []), feed_df, store
        ).isEmpty()
    expected_reasons = [(1, "null_test_code_ordered"), (2, "unknown_message_type")]
    assert (
        collect_sorted_rows(store.quarantine.read(), "message_id", "reason")
        == expected_reasons
    )


def test_profile_refresh_rewrites_only_affected_month_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    results_df = create_df(
        spark, LAB_RESULTS_SCHEMA, [result("A", "Urea"), result("A", "Urea", JUNE)]
    )
    feed_df = create_df(
        spark,
        LAB_FEED_SCHEMA,
        [make_message(1, "correct", result("A", "Urea", JUNE, "<1"))],
    )
    counts = collect_sorted_rows(
        refresh_profile(results_df, feed_df, store), "label", "n_before", "n_after"
    )
    assert counts == [
        ("resultOnly_numeric", 1, 0),
        ("resultOnly_numeric", 1, 1),
        ("resultOnly_range", 0, 1),
    ]
    table = store.monthly_profile
    assert (
        table.read(["2024-05-01"]).inputFiles()
        == table.read(["2024-05-01"], version=0).inputFiles()
    )


def test_late_correction_writes_one_row_and_replay_is_noop(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    results_df = create_df(
        spark, LAB_RESULTS_SCHEMA, [result("A", f"Test {i}") for i in range(500)]
    )
    feed_df = create_df(
        spark,
        LAB_FEED_SCHEMA,
        [make_message(1, "correct", result("A", "Test 7", text="2"))],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            merge_feed(results_df, feed_df, store).groupBy("result").count()
        ) == [("1", 499), ("2", 1)]
        assert (
            count_stored_rows(tmp_path) == 501 and store.results.latest_version() == 1
        )


@pytest.mark.parametrize(
    ("refresh", "extract"), [(refresh_profile, "texts"), (refresh_rules, "lines")]
)
def test_repeated_refresh_skips_unaffected_partitions_and_is_idempotent(
    spark, tmp_path, refresh, extract
):
    store = Store(spark, str(tmp_path))
    rows = [
        result("A", test_name, ordered_at)
        for test_name in ("Urea", "Sodium")
        for ordered_at in (MAY, JUNE)
    ]
    results_df, row_counter = with_row_counter(
        create_df(spark, LAB_RESULTS_SCHEMA, rows)
    )
    feed_df = create_df(
        spark, LAB_FEED_SCHEMA, [make_message(1, "cancel", result("A", "Urea", JUNE))]
    )
    initial_rows = collect_sorted_rows(refresh(results_df, feed_df, store))
    initial_versions = store.baskets.latest_version(), store.rules.latest_version()
    may_files = list(
        tmp_path.glob(f"extracted_{extract}/data/*/period=2024-05-01/*.parquet")
    )
    for path in may_files:
        path.write_text("made unreadable for the test")
    assert (
        may_files
        and collect_sorted_rows(refresh(results_df, feed_df, store)) == initial_rows
        and row_counter.value == len(rows)
    )
    assert (
        store.baskets.latest_version(),
        store.rules.latest_version(),
    ) == initial_versions


def test_refresh_removes_basket_created_by_superseded_message(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    results_df = create_df(
        spark, LAB_RESULTS_SCHEMA, [result("A", "Urea"), result("A", "Sodium")]
    )
    corrections = [
        make_message(1, "correct", result("B", "Urea")),
        make_message(2, "correct", result("C", "Urea")),
    ]
    for n_messages, expected_mrn in ((1, "B"), (2, "C")):
        refresh_rules(
            results_df,
            create_df(spark, LAB_FEED_SCHEMA, corrections[:n_messages]),
            store,
        )
        assert collect_sorted_rows(store.baskets.read(), "patient_mrn", "items") == [
            ("A", ("Sodium",)),
            (expected_mrn, ("Urea",)),
        ]


def test_load_preserves_all_rows_and_rerun_overwrites_both_outputs(
    spark, odd_dir, tmp_path
):
    reports = create_reports(spark, tmp_path)
    raw_df = read_results(spark, odd_dir)
    load_results(raw_df, reports)
    output_dfs = [
        reports.read_table(name).select(*raw_df.columns)
        for name in ("results", "quarantine")
    ]
    assert collect_sorted_rows(
        output_dfs[0].union(output_dfs[1])
    ) == collect_sorted_rows(raw_df)

    outcomes_df = load_results(
        create_df(spark, LAB_RESULTS_SCHEMA, [result("A", "Urea")]), reports
    )
    assert collect_sorted_rows(outcomes_df.filter("n > 0")) == [("accepted", 1)]
    assert [path.name for path in Path(reports.path("results")).glob("*=*")] == [
        "result_month=2024-05-01"
    ]


def test_load_rejects_input_missing_required_column(spark, tmp_path):
    reports = create_reports(spark, tmp_path)
    with pytest.raises(SchemaError, match="order_number"):
        load_results(
            create_df(spark, LAB_RESULTS_SCHEMA, []).drop("order_number"), reports
        )
