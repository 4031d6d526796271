"""Profile laboratory results and mine ordering habits."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelwise.functions.items import (
    ALLOWED_BATTERIES,
    EXCLUDED_BATTERIES,
    allowed_battery_or_test,
    battery_or_test,
)
from panelwise.jobs.associations import run_associations
from panelwise.jobs.extract import run_extract
from panelwise.jobs.profile import run_profile
from panelwise.operators.itemsets import MIN_SUPPORT, validate_fraction
from panelwise.operators.rules import MIN_CONFIDENCE
from panelwise.plans.catalog import discover_queries
from panelwise.runtime import files
from panelwise.runtime.scratch import temporary_scratch
from panelwise.runtime.session import build_session
from panelwise.sources.datasets import check_dataset_name, read_results
from panelwise.sources.jdbc import TABLE_PREFIX, Database, read_database_results
from panelwise.sources.reports import ReportStore
from panelwise.sources.store import Store
from panelwise.streaming.catalog import STREAMS
from panelwise.streaming.orders import store_rules
from panelwise.streaming.runner import run_available_now, read_parquet_stream

# Credentials come from the environment, because arguments show up in process lists and job histories.
_CREDENTIAL_ENV_VARS = {
    "user": "PANELWISE_JDBC_USER",
    "password": "PANELWISE_JDBC_PASSWORD",
}
_DATA_ROOT_HELP = "folder that holds one folder of Parquet tables per dataset"
_JDBC_URL_HELP = f"database to read, with {' and '.join(_CREDENTIAL_ENV_VARS.values())}"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Exit before starting Spark if they are invalid."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}({', '.join(query.parameters)}): {query.purpose}")
        return
    if options.command == "query":
        try:
            options.parameters = _parse_query_parameters(options.name, options.set)
        except ValueError as exc:
            parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"panelwise {options.command}")
    with temporary_scratch(spark):
        options.run(spark, options)


def _build_database_config(options: argparse.Namespace) -> Database:
    properties = {
        name: os.environ[env_var]
        for name, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    if options.jdbc_driver:
        properties["driver"] = options.jdbc_driver
    return Database(options.jdbc_url, properties, options.table_prefix)


def _read_results(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.jdbc_url is None:
        return read_results(spark, files.join(options.data_root, options.dataset))
    return read_database_results(
        spark, _build_database_config(options), options.dataset, options.slices
    )


def _handle_extract(spark: SparkSession, options: argparse.Namespace) -> None:
    results = run_extract(
        spark,
        _build_database_config(options),
        options.dataset,
        options.data_root,
        options.slices,
    )
    print(
        f"{results.count()} results in {files.join(options.data_root, options.dataset)}"
    )


def _handle_profile(spark: SparkSession, options: argparse.Namespace) -> None:
    reports = ReportStore(spark, options.output, options.dataset)
    run_profile(_read_results(spark, options), reports).counts.show(truncate=False)


def _handle_associations(spark: SparkSession, options: argparse.Namespace) -> None:
    reports = ReportStore(spark, options.output, options.dataset)
    if options.keep_only is None:
        item = battery_or_test(options.split)
    else:
        item = allowed_battery_or_test(options.keep_only or ALLOWED_BATTERIES)
    thresholds = options.min_support, options.min_confidence
    outputs = run_associations(
        _read_results(spark, options),
        reports,
        *thresholds,
        item,
        options.mining_partitions,
    )
    for report_name, df in outputs._asdict().items():
        print(f"{df.count()} {report_name} in {reports.path(report_name)}")


def _handle_query(spark: SparkSession, options: argparse.Namespace) -> None:
    reports = ReportStore(spark, options.output, options.dataset)
    query = discover_queries()[options.name].run
    parameters = options.parameters
    if "output_dir" in inspect.signature(query).parameters:
        parameters["output_dir"] = reports.path(f"{options.name}_outputs")
    df = query(spark, files.join(options.data_root, options.dataset), **parameters)
    print(
        f"{reports.write_table(options.name, df).count()} rows in {reports.path(options.name)}"
    )


def _handle_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    store = Store(spark, options.store)
    stream = STREAMS[options.name]
    if options.rules_from:
        store_rules(read_results(spark, options.rules_from), store)
    writer = stream.maintain(
        read_parquet_stream(
            spark, options.source, stream.schema, options.files_per_batch
        ),
        store,
    )
    if options.every is None:
        run_available_now(writer)
    else:
        writer.trigger(
            processingTime=f"{options.every} seconds"
        ).start().awaitTermination()


def _handle_obsolete(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in Store(spark, options.store).obsolete_folders():
        print(folder)


def _parse_query_parameters(
    query_name: str, assignments: Sequence[str]
) -> dict[str, Any]:
    """Parse ``name=value`` pairs, converting each value to the type of the parameter's default. Lists use JSON."""
    defaults = discover_queries()[query_name].parameters
    parameters = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ValueError(
                f"{query_name} has no parameter {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        param_type = type(defaults[name])
        parameters[name] = {datetime: datetime.fromisoformat, tuple: json.loads}.get(
            param_type, param_type
        )(text)
    return parameters


def _make_argument_type(convert: Callable[[str], Any]) -> Callable[[str], Any]:
    """Wrap ``convert`` as an argparse type that shows its ``ValueError`` message to the user."""

    def parse_argument(text: str) -> Any:
        try:
            return convert(text)
        except ValueError as exc:
            raise argparse.ArgumentTypeError(exc) from None

    return parse_argument


@_make_argument_type
def _parse_fraction(text: str) -> float:
    return validate_fraction("a threshold", float(text))


@_make_argument_type
def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise ValueError(f"must be at least 1, got {text}")
    return int(text)


def _add_dataset_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "dataset",
        type=_make_argument_type(check_dataset_name),
        help="its name, which its reports carry",
    )


def _add_output_args(command: argparse.ArgumentParser) -> None:
    _add_dataset_args(command)
    command.add_argument("--output", required=True, help="folder for the reports")


def _add_table_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--table-prefix",
        default=TABLE_PREFIX,
        help="what precedes the dataset in its table's name",
    )
    command.add_argument(
        "--jdbc-driver",
        metavar="CLASS",
        help="JDBC class to load, if the URL alone finds none",
    )
    command.add_argument(
        "--slices",
        type=_parse_positive_int,
        default=8,
        help="parallel connections to the database",
    )


def _add_source_args(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data-root", help=_DATA_ROOT_HELP)
    source_group.add_argument("--jdbc-url", help=_JDBC_URL_HELP)
    _add_table_args(command)


def _add_extract_args(command: argparse.ArgumentParser) -> None:
    command.add_argument("--jdbc-url", required=True, help=_JDBC_URL_HELP)
    command.add_argument("--data-root", required=True, help=_DATA_ROOT_HELP)
    _add_table_args(command)


def _add_mining_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--min-support",
        type=_parse_fraction,
        default=MIN_SUPPORT,
        help="least share of all orders",
    )
    command.add_argument(
        "--min-confidence",
        type=_parse_fraction,
        default=MIN_CONFIDENCE,
        help="least confidence of a rule",
    )
    command.add_argument(
        "--mining-partitions",
        type=_parse_positive_int,
        help="mining tasks; by default those of a shuffle",
    )
    mapping_group = command.add_mutually_exclusive_group()
    mapping_group.add_argument(
        "--split",
        nargs="*",
        default=EXCLUDED_BATTERIES,
        metavar="BATTERY",
        help="count these as their single tests",
    )
    mapping_group.add_argument(
        "--keep-only",
        nargs="*",
        metavar="BATTERY",
        help="keep only these whole; without names, the usual nine",
    )


def _add_query_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the names that 'list' prints",
    )
    command.add_argument("--data-root", required=True, help=_DATA_ROOT_HELP)
    command.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )


def _add_store_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--store", required=True, help="folder of the maintained tables"
    )


def _add_stream_args(command: argparse.ArgumentParser) -> None:
    command.add_argument("name", choices=STREAMS, help="the table to maintain")
    command.add_argument(
        "--source", required=True, help="folder in which Parquet files arrive"
    )
    command.add_argument(
        "--files-per-batch",
        type=_parse_positive_int,
        default=1000,
        help="most files in one batch",
    )
    command.add_argument(
        "--every",
        type=_parse_positive_int,
        metavar="SECONDS",
        help="keep running; else stop when caught up",
    )
    command.add_argument(
        "--rules-from",
        metavar="FOLDER",
        help="dataset to mine the rules of rule_health from",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, description, handler, option_groups in (
        ("list", "name and describe all queries", None, []),
        (
            "extract",
            "copy a dataset's results out of a database",
            _handle_extract,
            [_add_dataset_args, _add_extract_args],
        ),
        (
            "profile",
            "count results by kind of value",
            _handle_profile,
            [_add_output_args, _add_source_args],
        ),
        (
            "associations",
            "report itemsets and rules",
            _handle_associations,
            [_add_output_args, _add_source_args, _add_mining_args],
        ),
        (
            "query",
            "write a named query's result as Parquet",
            _handle_query,
            [_add_query_args, _add_output_args],
        ),
        (
            "stream",
            "keep a table current as files arrive",
            _handle_stream,
            [_add_stream_args, _add_store_args],
        ),
        (
            "obsolete",
            "list a store's folders that are no longer read",
            _handle_obsolete,
            [_add_store_args],
        ),
    ):
        command = subparsers.add_parser(name, help=description, description=description)
        command.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(command)
    return parser
