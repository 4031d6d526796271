"""Test that the token store round-trips token IDs in order and supports random access."""

from itertools import accumulate

import pytest

from panelwise.llm import queries
from panelwise.llm.token_shards import TokenShard
from panelwise.llm.token_store import read_token_store, write_token_store
from panelwise.llm.tokenizing import TokenizerModel
from tests.helpers import create_session
from tests.llm.corpus import (
    compute_token_checksum,
    create_documents_df,
    serialize_token_ids,
    make_edge_case_documents,
    load_reference_encoder,
    generate_text,
    read_rows,
    get_tokenizer_path,
)

pytestmark = pytest.mark.side_by_side

TOKENIZER_NAME = "word_bpe_49k.json"


def write(spark, rows, store_dir, **options):
    write_token_store(
        create_documents_df(spark, rows),
        str(store_dir),
        TokenizerModel(spark, get_tokenizer_path(TOKENIZER_NAME)),
        2,
        **options
    )


def test_sample_documents_round_trip_in_order(spark, small_dir):
    encode = load_reference_encoder(TOKENIZER_NAME)
    documents = sorted(read_rows(small_dir, "documents", "doc_id", "text"))
    id_lists = [[*encode(text), 2] for _, text in documents]
    offsets = accumulate(map(len, id_lists), initial=0)
    expected = [
        (row[0], start, len(ids), compute_token_checksum(ids))
        for row, start, ids in zip(documents, offsets, id_lists)
    ]
    assert sorted(queries.stored_token_ids(spark, small_dir).collect()) == expected


def test_edge_case_rows_have_contiguous_offsets_across_shards(spark, tmp_path):
    session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rows = make_edge_case_documents()
    encode = load_reference_encoder(TOKENIZER_NAME)
    write(session, rows, tmp_path / "a store", shard_tokens=1)
    stored_rows = sorted(
        read_token_store(session, str(tmp_path / "a store")).collect(),
        key=lambda row: row.start,
    )
    assert len(list((tmp_path / "a store").rglob("*.pfor"))) > 3
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows[:-1]),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.token_ids) // 4 for row in stored_rows[:-1]),
    ]
    expected = [
        (doc_id, serialize_token_ids([*encode(text), 2])) for doc_id, text in rows
    ]
    assert sorted(
        ((row.doc_id, row.token_ids) for row in stored_rows), key=repr
    ) == sorted(expected, key=repr)


def test_task_rolls_over_to_new_shard_at_token_limit(spark, tmp_path):
    session = create_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    write(
        session, [(doc_id, "one two") for doc_id in range(6)], tmp_path, shard_tokens=5
    )
    assert len(list(tmp_path.rglob("*.pfor"))) == 3
    assert sorted(
        row[:2] for row in read_token_store(session, str(tmp_path)).collect()
    ) == [(doc_id, 3 * doc_id) for doc_id in range(6)]


def test_shard_supports_random_access_and_rejects_truncated_file(spark, tmp_path):
    text = generate_text("stored", 400)
    write(spark, [(1, text)], tmp_path)
    ids, [path] = [*load_reference_encoder(TOKENIZER_NAME)(text), 2], tmp_path.rglob(
        "*.pfor"
    )
    with TokenShard(str(path)) as shard:
        for start, stop in [(0, 0), (0, 1), (127, 129), (128, 256), (300, len(ids))]:
            assert shard.ids(start, stop).tolist() == ids[start:stop]
        with pytest.raises(IndexError):
            shard.ids(0, len(ids) + 1)
    (tmp_path / "cut").write_bytes(path.read_bytes()[:-1])
    with pytest.raises(ValueError):
        TokenShard(str(tmp_path / "cut"))


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    write(spark, [], tmp_path)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write(spark, [(1, "text")], tmp_path)
