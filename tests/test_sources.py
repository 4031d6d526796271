"""Tests for schema validation, text reports and versioned tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, md5, nullif

from panelwise.jobs.associations import report_associations
from panelwise.runtime.settings import BROADCAST_LIMIT, TABLE_GRAIN
from panelwise.sources.datasets import read_results
from panelwise.sources.reports import ReportStore
from panelwise.sources.schemas import LAB_RESULTS_SCHEMA, SchemaError, conform_to_schema
from panelwise.sources.versioned import VersionedTable
from tests.helpers import (
    create_baskets_df,
    create_df,
    count_stored_rows,
    get_physical_plan,
    collect_sorted_rows,
    create_session,
    measure_shuffles,
)
from tests.stops import Stopped

JANUARY, FEBRUARY, MARCH = (date(2024, month, 15) for month in (1, 2, 3))


def read_output_lines(output_dir):
    return sorted(
        line
        for part_file in Path(output_dir).glob("part-*")
        for line in part_file.read_text("utf-8").splitlines()
    )


def test_conform_to_schema_ignores_column_case_and_order(spark):
    uppercase_df = create_df(spark, LAB_RESULTS_SCHEMA, []).select(
        *(name.upper() for name in reversed(LAB_RESULTS_SCHEMA.names))
    )
    assert (
        conform_to_schema(
            uppercase_df.withColumn("extra", lit(1)), LAB_RESULTS_SCHEMA
        ).schema
        == LAB_RESULTS_SCHEMA
    )


def test_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    invalid_df = (
        create_df(spark, LAB_RESULTS_SCHEMA, [])
        .drop("battery_name")
        .withColumn("patient_mrn", lit(7))
    )
    invalid_df.write.parquet(str(tmp_path / "lab_results.parquet"))
    with pytest.raises(
        SchemaError,
        match="patient_mrn must be string but is int; battery_name .* missing",
    ):
        read_results(spark, str(tmp_path))


@pytest.mark.parametrize("dataset", ["", "../up", "a/b", "*", None])
def test_dataset_name_validation_prevents_path_traversal(spark, dataset):
    with pytest.raises(ValueError, match="dataset name"):
        ReportStore(spark, "reports", dataset)


def test_report_line_format(spark, reports):
    report_associations(
        create_baskets_df(spark, [["É", "a,b"]] * 4 + [["É"]] + [["c"]] * 3),
        reports,
        min_support=0.5,
    )
    assert Path(reports.path("rules")).name == "rules_trial"
    assert read_output_lines(reports.path("itemsets")) == [
        "[a,b::É]\t0.5",
        "[a,b]\t0.5",
        "[É]\t0.625",
    ]
    assert read_output_lines(reports.path("rules")) == [
        "[a,b]\t==>\t[É]\t0.5\t1.0\t1.6\t-1.0",
        "[É]\t==>\t[a,b]\t0.5\t0.8\t1.6\t2.5000000000000004",
    ]


def test_reports_round_trip_and_are_overwritten_on_rerun(spark, reports):
    report_associations(create_baskets_df(spark, ["xy"]), reports)
    special_chars = ' "tab\there"\r]'
    report_associations(
        create_baskets_df(spark, [[special_chars, ""], [], []]), reports
    )
    assert dict(collect_sorted_rows(reports.read_itemsets())) == {
        "[]": 1 / 3,
        f"[{special_chars}]": 1 / 3,
        f"[::{special_chars}]": 1 / 3,
    }
    assert set(collect_sorted_rows(reports.read_rules())) == {
        ("[]", "==>", f"[{special_chars}]", 1 / 3, 1.0, 3.0, -1.0),
        (f"[{special_chars}]", "==>", "[]", 1 / 3, 1.0, 3.0, -1.0),
    }


def test_malformed_report_line_raises_on_read(reports):
    report_dir = Path(reports.path("itemsets"))
    report_dir.mkdir(parents=True)
    # Synthetic report with a truncated line.
    (report_dir / "part-0.txt").write_text("[a]\t0.5\n[b\n")
    with pytest.raises(SparkRuntimeException, match="malformed line"):
        reports.read_itemsets().collect()


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path / "table"), "day date, name string, n int", "day"
    )
    versioned_table.write(
        create_df(
            spark,
            versioned_table.schema,
            [(JANUARY, "a", 1), (FEBRUARY, "b", 2), (FEBRUARY, "c", 3), (None, "d", 4)],
        )
    )
    return versioned_table


def replace(table, keys, rows):
    changes = table.changes(
        create_df(table.spark, "day date, name string", keys), ["day", "name"]
    )
    table.upsert(changes, create_df(table.spark, table.schema, rows))


def test_upsert_inserts_updates_and_deletes_without_rewriting_other_partitions(table):
    january_files = table.read(["2024-01-01"]).inputFiles()
    replace(
        table,
        [(FEBRUARY, "b"), (MARCH, "e"), (None, "d")],
        [(FEBRUARY, "b", 20), (MARCH, "e", 5)],
    )
    assert collect_sorted_rows(table.read(), "name", "n") == [
        ("a", 1),
        ("b", 20),
        ("c", 3),
        ("e", 5),
    ]
    assert table.read(["2024-01-01"]).inputFiles() == january_files
    assert table.read(version=0).count() == 4


def test_patches_resolve_to_latest_rows_without_rewriting_large_partition(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "day date, name string, n int", "day")
    name_col = md5(col("id").cast("string"))
    table.write(
        spark.range(20_000)
        .select(lit(MARCH), name_col, lit(0))
        .toDF(*table.schema.names)
    )
    base_files = set(table.read().inputFiles())
    for version in range(1, 18):
        replace(
            table,
            [(MARCH, "x"), (MARCH, None)],
            [(MARCH, None if version % 2 else "x", version)] * 2,
        )
    assert collect_sorted_rows(table.read().filter("n > 0")) == [(MARCH, None, 17)] * 2
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) == len(base_files) + 2
    )
    assert count_stored_rows(tmp_path) < 20_100


def test_partition_is_compacted_when_patch_ratio_exceeds_threshold(table):
    base_files = set(table.read(["2024-02-01"]).inputFiles())
    for value in (20, 21):
        replace(table, [(FEBRUARY, "b")], [(FEBRUARY, "b", value)])
    [compacted_file] = table.read(["2024-02-01"]).inputFiles()
    assert compacted_file not in base_files and collect_sorted_rows(
        table.read(["2024-02-01"]), "n"
    ) == [(21,), (3,)]


def test_changes_over_broadcast_limit_shuffle_only_heavily_updated_partitions(
    spark, table, capsys
):
    table.spark = create_session(spark, {BROADCAST_LIMIT.name: 500})
    keys = [
        (JANUARY, "a"),
        (FEBRUARY, "b"),
        *((FEBRUARY, str(number)) for number in range(100)),
    ]
    matches_df = table.matching(
        table.changes(
            create_df(table.spark, "day date, name string", keys), ["day", "name"]
        )
    )
    plan = get_physical_plan(matches_df, capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    assert collect_sorted_rows(matches_df, "name") == [("a",), ("b",)]

    replace(table, keys, [(FEBRUARY, "7", 7)])
    assert collect_sorted_rows(table.read(), "name") == [("7",), ("c",), ("d",)]


def test_changes_over_broadcast_limit_avoid_shuffling_unchanged_rows(
    spark, tmp_path, capsys
):
    session = create_session(
        spark,
        {BROADCAST_LIMIT.name: 10_000, "spark.sql.autoBroadcastJoinThreshold": -1},
    )
    table = VersionedTable(
        session, str(tmp_path), "day date, name string, n bigint", "day"
    )
    name_col = md5(nullif("id", lit(0)).cast("string"))
    base_df = (
        session.range(60_000)
        .select(lit(MARCH), name_col, "id")
        .toDF(*table.schema.names)
    )
    table.write(base_df)
    changes = table.changes(base_df.filter("n % 100 = 0"), ["day", "name"])
    assert 0 < measure_shuffles(table.matching(changes), capsys)[0] < 6_000

    table.upsert(changes, changes.rows.filter("n % 200 > 0").withColumn("n", -col("n")))
    assert 0 < measure_shuffles(table.read(), capsys)[0] < 6_000
    expected = [n if n % 100 else -n for n in range(60_000) if n % 200]
    assert sorted(n for (n,) in collect_sorted_rows(table.read(), "n")) == sorted(
        expected
    )


def test_update_interrupted_before_commit_is_not_visible(table, stops):
    original_rows = collect_sorted_rows(table.read())
    with stops.at(table.folder, publication=1), pytest.raises(Stopped):
        replace(table, [(JANUARY, "a")], [(JANUARY, "a", 10)])
    assert collect_sorted_rows(table.read()) == original_rows


def test_append_skips_duplicate_version_and_rejects_version_gap(spark, table):
    for _ in range(2):
        table.append(create_df(spark, table.schema, [(MARCH, "e", 5)]), version=1)
    assert table.read().count() == 5
    with pytest.raises(RuntimeError, match="would lose updates"):
        table.append(create_df(spark, table.schema, []), version=3)


def test_repeated_appends_are_compacted_and_leave_obsolete_dirs(spark, table):
    for value in range(20):
        table.append(create_df(spark, table.schema, [(MARCH, "e", value)]))
    assert table.latest_version() == 20
    march_df = table.read(["2024-03-01"])
    assert {n for (n,) in collect_sorted_rows(march_df, "n")} == set(range(20)) and len(
        march_df.inputFiles()
    ) < 8

    obsolete_dirs = table.obsolete_folders()
    referenced_files = [
        path
        for version in (0, 19, 20)
        for path in table.read(version=version).inputFiles()
    ]
    assert len(obsolete_dirs) == 16 and not any(
        directory in path for directory in obsolete_dirs for path in referenced_files
    )


def test_keep_first_retains_initial_version(spark, table):
    for _ in range(2):
        table.write(create_df(spark, table.schema, [(MARCH, "e", 5)]))
    assert (
        len(table.obsolete_folders()) == 3
        and table.obsolete_folders(keep_first=True) == []
    )


def test_reopened_table_preserves_partition_granularity(spark, tmp_path):
    daily_table = VersionedTable(
        create_session(spark, {TABLE_GRAIN.name: "day"}),
        str(tmp_path),
        "day date",
        "day",
    )
    daily_table.write(create_df(daily_table.spark, "day date", [(JANUARY,)]))
    reopened_table = VersionedTable(spark, str(tmp_path), "day date", "day")
    reopened_table.append(create_df(spark, "day date", [(MARCH,)]))
    assert collect_sorted_rows(reopened_table.read(["2024-01-15", "2024-03-15"])) == [
        (JANUARY,),
        (MARCH,),
    ]
