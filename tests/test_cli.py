"""Tests for the command-line interface."""

import shutil
from pathlib import Path
from unittest import mock

import pytest

from panelwise.cli import main
from panelwise.jobs import associations
from panelwise.plans.catalog import discover_queries
from panelwise.sources.reports import ReportStore
from panelwise.sources.store import Store
from tests.helpers import assert_matches_sql, collect_sorted_rows, run_sql

QUERIES = discover_queries()
PATH_ARGS = ["--data-root", "data", "--output", "reports"]


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Provide a function that runs a CLI command on the sample dataset and returns its report store."""
    dataset_path = Path(small_dir)

    def run_command(*command, options=()):
        main(
            [
                *command,
                dataset_path.name,
                "--data-root",
                str(dataset_path.parent),
                "--output",
                str(tmp_path),
                *options,
            ]
        )
        return ReportStore(spark, str(tmp_path), dataset_path.name)

    return run_command


def test_profile_matches_reference_sql(run, small_dir):
    assert_matches_sql(
        run("profile").read_table("profile"), small_dir, QUERIES["result_profile"].sql
    )


def test_associations_with_default_and_allowlist_mappings(run, small_dir):
    reports = run("associations")
    assert_matches_sql(
        reports.read_itemsets(), small_dir, QUERIES["itemset_report"].sql
    )
    assert_matches_sql(reports.read_rules(), small_dir, QUERIES["rule_report"].sql)
    _, allowlist_rules = run_sql(small_dir, QUERIES["allowlist_associations"].sql)
    assert run("associations", options=["--keep-only"]).read_rules().count() == len(
        allowlist_rules
    )


def test_query_accepts_parameters(run):
    assert (
        run("query", "top_items", options=["--set", "k=3"])
        .read_table("top_items")
        .count()
        == 3
    )
    baskets_df = run(
        "query", "order_baskets", options=["--set", "excluded=[]"]
    ).read_table("order_baskets")
    assert not baskets_df.filter("basket LIKE '%::Electrolytes::%'").isEmpty()


def test_summaries_accept_test_name_or_group_label(run, small_dir):
    query_name = "polarity_summary_by_test"
    _, all_rows = run_sql(small_dir, QUERIES[query_name].sql)
    sodium_rows = collect_sorted_rows(
        run("query", query_name, options=["--set", "test_name=Sodium"]).read_table(
            query_name
        )
    )
    assert len(sodium_rows) == 7 and set(sodium_rows) == {
        row for row in all_rows if row[0] == "Sodium"
    }
    for query_name in ("category_summary", "negation_summary", "polarity_summary"):
        labels = collect_sorted_rows(
            run("query", query_name, options=["--set", "group=ward"]).read_table(
                query_name
            ),
            "label",
        )
        assert {label.partition("_")[0] for (label,) in labels} == {"ward"}


def test_mining_partitions_option_is_passed_to_frequent_itemsets(run):
    with mock.patch.object(
        associations, "frequent_itemsets", wraps=associations.frequent_itemsets
    ) as itemsets_spy:
        run("associations", options=["--mining-partitions", "3"])
    assert itemsets_spy.call_args.kwargs["num_partitions"] == 3


def test_extract_loads_specified_jdbc_driver(spark, tmp_path):
    jdbc_args = ["--jdbc-url", "jdbc:madeup:", "--jdbc-driver", "made.up.Connector"]
    with pytest.raises(Exception, match="made.up.Connector"):
        main(["extract", "fy24", "--data-root", str(tmp_path), *jdbc_args])


def test_stream_processes_available_source_files(spark, small_dir, tmp_path, capsys):
    source_dir = tmp_path / "arrivals"
    store = Store(spark, str(tmp_path / "store"))
    source_dir.mkdir()
    shutil.copy(Path(small_dir, "lab_results.parquet"), source_dir)
    main(
        [
            "stream",
            "daily_mentions",
            "--source",
            str(source_dir),
            "--store",
            store.folder,
        ]
    )
    assert_matches_sql(
        store.daily_mentions.read(), small_dir, QUERIES["stream_daily_mentions"].sql
    )
    main(["obsolete", "--store", store.folder])
    assert capsys.readouterr().out == ""


def test_list_describes_every_query(capsys):
    main(["list"])
    output_lines = capsys.readouterr().out.splitlines()
    assert len(output_lines) == len(QUERIES) and any(
        line.startswith("top_items(k): ") for line in output_lines
    )


def test_every_query_is_documented_with_its_purpose():
    documentation = (
        Path(__file__).parents[1].joinpath("docs", "queries.md").read_text("utf-8")
    )
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.purpose} |" not in documentation
    ] == []


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["profile", *PATH_ARGS],
        ["profile", "2024", "surplus", *PATH_ARGS],
        ["profile", "../2024", *PATH_ARGS],
        ["profile", "2024", "--output", "reports"],
        ["profile", "2024", *PATH_ARGS, "--slices", "0"],
        ["associations", "2024", *PATH_ARGS, "--min-support", "5"],
        ["associations", "2024", *PATH_ARGS, "--min-confidence", "nan"],
        ["query", "no_such_query", "2024", *PATH_ARGS],
        ["query", "top_items", "2024", *PATH_ARGS, "--set", "colour=red"],
        ["query", "top_items", "2024", *PATH_ARGS, "--set", "k=many"],
    ],
    ids=" ".join,
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
