"""Tests that the CLI passes options to a query and persists its results and stored files."""

import pyarrow.parquet as pq
import pytest

from panelwise.llm.archive import read_archive
from panelwise.llm.cli import main
from tests.llm.corpus import read_rows


def test_passes_options_to_query(spark, small_dir, tmp_path):
    main(
        [
            "nearest_vectors",
            small_dir,
            "--output",
            str(tmp_path / "found"),
            "--k",
            "2",
            "--query-every",
            "100",
        ]
    )
    query_ids = [
        vec_id
        for (vec_id,) in read_rows(small_dir, "embeddings", "vec_id")
        if vec_id % 100 == 0
    ]
    assert sorted(pq.read_table(tmp_path / "found")["query_id"].to_pylist()) == sorted(
        query_ids * 2
    )


def test_stored_files_persist_after_command_exits(spark, small_dir, tmp_path):
    main(
        [
            "archived_pages",
            small_dir,
            "--output",
            str(tmp_path / "report"),
            "--folder",
            str(tmp_path / "archive"),
        ]
    )
    assert read_archive(spark, str(tmp_path / "archive")).count() == len(
        read_rows(small_dir, "pages", "page_id")
    )


@pytest.mark.parametrize(
    "arguments", ["", "page_texts data", "stored_token_ids data --output report"]
)
def test_rejects_missing_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
