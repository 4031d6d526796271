"""Test atomic publishing: partial output is unreadable, failed writes can be retried, and commits are immutable."""

from unittest import mock

import pytest

from panelwise.llm.archive import archive_records, read_archive
from panelwise.llm.impact_search import ImpactIndex, build_index, search
from panelwise.llm.token_store import read_token_store, write_token_store
from panelwise.llm.tokenizing import TokenizerModel
from panelwise.runtime import files
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import (
    create_documents_df,
    serialize_token_ids,
    get_tokenizer_path,
)
from tests.stops import Stopped


def an_archive(spark, folder):
    records_df = create_df(spark, "record binary", [(b"head\r\n\r\nbody",)])
    expected = [(b"head\r\n\r\nbody", b"body")]
    return (
        lambda: archive_records(records_df, folder),
        lambda: read_archive(spark, folder),
        expected,
    )


def a_token_store(spark, folder):
    docs_df = create_documents_df(spark, [(5, "")])
    tokenizer = TokenizerModel(spark, get_tokenizer_path("piece_bpe_32k.model"))
    expected = [(5, 0, serialize_token_ids([2]))]
    return (
        lambda: write_token_store(docs_df, folder, tokenizer, 2),
        lambda: read_token_store(spark, folder),
        expected,
    )


def an_index(spark, folder):
    vectors_df = create_df(
        spark, "vec_id long, vector array<long>", [(1, [2, 1]), (2, [3, -1])]
    )
    expected = [(1, 1, 1, 5), (2, 1, 2, 10)]
    index = build_index(vectors_df)
    return (
        lambda: index.save(folder),
        lambda: search(ImpactIndex.load(spark, folder), vectors_df, 1),
        expected,
    )


@pytest.mark.parametrize("stored", [an_archive, a_token_store, an_index])
def test_interrupted_write_is_unreadable_and_can_be_retried(spark, tmp_path, stored):
    write, read, expected = stored(spark, str(tmp_path))
    with mock.patch.object(files, "publish_text", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        write()
    with pytest.raises(FileNotFoundError):
        read()
    orphaned_paths = set(tmp_path.rglob("*"))
    write()
    with pytest.raises(FileExistsError):
        write()
    assert_same_rows(read(), expected)
    assert orphaned_paths and orphaned_paths < set(tmp_path.rglob("*"))
