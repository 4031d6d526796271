"""Test that token counts match the reference tokenizer and that the cache is checked before encoding."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import trim

from panelwise.llm import queries
from panelwise.llm.token_counts import count_tokens
from panelwise.llm.tokenizing import TokenizerModel
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    load_reference_encoder,
    read_rows,
    get_tokenizer_path,
)

pytestmark = pytest.mark.side_by_side

TOKENIZER_NAME = "byte_bpe_50k.json"


def collect_token_counts(
    spark, rows, cache_dir, tokenizer_name=TOKENIZER_NAME, **options
):
    tokenizer = TokenizerModel(spark, get_tokenizer_path(tokenizer_name))
    return Counter(
        map(
            tuple,
            count_tokens(
                create_documents_df(spark, rows), tokenizer, str(cache_dir), **options
            ).collect(),
        )
    )


def expected(rows, tokenizer_name=TOKENIZER_NAME):
    encode = load_reference_encoder(tokenizer_name)
    return Counter(
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    )


def n_entries(cache_dir):
    return sum(pq.read_metadata(path).num_rows for path in cache_dir.rglob("*.parquet"))


def test_counts_sample_documents_without_truncation(spark, small_dir):
    counts = expected(read_rows(small_dir, "documents", "doc_id", "text"))
    assert sorted(queries.token_counts(spark, small_dir).collect()) == sorted(
        (*row, row[2] > 512) for row in counts
    )


def test_counts_edge_case_rows_and_caches_each_distinct_text_once(spark, tmp_path):
    rows = make_edge_case_documents()
    assert collect_token_counts(spark, rows, tmp_path) == expected(rows)
    assert n_entries(tmp_path) == len({text or "" for _, text in rows})


def test_rerun_reuses_cached_counts_and_appends_only_misses(spark, tmp_path):
    collect_token_counts(spark, [(1, "old text")], tmp_path)
    # Seed the cache with a fake count that only a cache hit could return.
    [entry] = [
        table
        for table in map(pq.read_table, tmp_path.rglob("*.parquet"))
        if table.num_rows
    ]
    seeded_cache_dir = tmp_path / "planted" / entry["tokenizer"][0].as_py()
    seeded_cache_dir.mkdir(parents=True)
    pq.write_table(
        entry.set_column(2, "n_tokens", pa.array([99])),
        seeded_cache_dir / "entries.parquet",
    )

    rows = [(2, "old text"), (3, "new"), (4, "new")]
    for _ in range(2):
        assert collect_token_counts(spark, rows, seeded_cache_dir.parent) == Counter(
            [(2, 8, 99), (3, 3, 1), (4, 3, 1)]
        )
        assert n_entries(seeded_cache_dir) == 2


def test_cache_is_isolated_per_tokenizer(spark, tmp_path):
    rows = [(1, "UPPER   CASE\n\n\nand gaps")]
    assert expected(rows) != expected(rows, "word_bpe_49k.json")
    for tokenizer_name in (TOKENIZER_NAME, "word_bpe_49k.json"):
        assert collect_token_counts(spark, rows, tmp_path, tokenizer_name) == expected(
            rows, tokenizer_name
        )


def test_texts_equal_after_normalisation_share_a_cache_entry(spark, tmp_path):
    assert collect_token_counts(
        spark, [(1, "word"), (2, "  word ")], tmp_path, normalise=trim
    ) == Counter([(1, 4, 1), (2, 7, 1)])
    assert n_entries(tmp_path) == 1


def test_empty_input_does_not_write_to_cache(spark, tmp_path):
    assert not collect_token_counts(spark, [], tmp_path) and not list(
        tmp_path.iterdir()
    )
