"""Apply a text operator to the tables of a dataset, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from panelwise.llm import queries
from panelwise.runtime.scratch import temporary_scratch
from panelwise.runtime.session import build_session

_QUERIES = (
    queries.archived_pages,
    queries.url_verdicts,
    queries.page_texts,
    queries.quality_scores,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.token_counts,
    queries.packed_documents,
    queries.stored_token_ids,
    queries.nearest_vectors,
)

_OPTION_HELP = {
    "cache": "folder of counts that is kept from run to run",
    "folder": "where the files are stored",
    "k": "neighbours per query",
    "limit": "most tokens that a document may have without being flagged",
    "query_every": "vectors whose id is a multiple of this are the queries",
    "tokenizer_dir": "folder of tokenizer files, if not TOKENIZER_DIR",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line. Exit before starting Spark if the arguments are invalid."""
    options = vars(_build_parser().parse_args(argv))
    query = options.pop("query")
    output = options.pop("output")
    spark = build_session(f"panelwise {query.__name__}")
    with temporary_scratch(spark):
        query(spark, **options).write.parquet(output)
    print(f"{spark.read.parquet(output).count()} rows in {output}")


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and one option per query parameter.

    Queries that store files require ``--folder``, because the scratch directory is deleted after the run.
    """
    parser = argparse.ArgumentParser(
        prog="python -m panelwise.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for query in _QUERIES:
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="folder of Parquet tables")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        for name, parameter in list(inspect.signature(query).parameters.items())[2:]:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=parameter.annotation,
                default=parameter.default,
                required=name == "folder",
                help=_OPTION_HELP[name],
            )
    return parser
