"""Tests that sequence packing emits every token exactly once, respects all three limits and needs little padding."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array

from panelwise.llm import queries
from panelwise.llm.packing import (
    SequenceLimits,
    ExampleChunk,
    pack_chunks,
    pack_examples,
    part,
)
from panelwise.llm.tokenizing import TOKEN_ID_DTYPE, TokenizerModel
from tests.llm.corpus import (
    create_df_with_conflicting_columns,
    compute_token_checksum,
    create_documents_df,
    make_edge_case_documents,
    load_reference_encoder,
    read_rows,
    get_tokenizer_path,
)

pytestmark = pytest.mark.side_by_side

TOKENIZER_NAME = "byte_bpe_50k.json"
EXAMPLES_SCHEMA = "doc_id long, parts array<struct<text: string, bears_loss: boolean>>"


def collect_packed_sequences(examples_df, limits=SequenceLimits()):
    return pack_examples(
        examples_df,
        TokenizerModel(examples_df.sparkSession, get_tokenizer_path(TOKENIZER_NAME)),
        1,
        limits,
    ).collect()


def validate_and_count_packed_tokens(sequences, limits):
    """Assert that sequences have unique IDs and fit the limits, and count each (doc_id, position, token ID, loss flag)."""
    token_counts = Counter()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.token_ids, TOKEN_ID_DTYPE).tolist()
        loss_mask = np.unpackbits(
            np.frombuffer(sequence.loss_mask, np.uint8),
            count=len(token_ids),
            bitorder="little",
        )
        assert np.all(
            np.array([len(token_ids), len(sequence.pieces), loss_mask.sum()]) <= limits
        )
        positions = [
            (chunk.doc_id, chunk.start + offset)
            for chunk in sequence.pieces
            for offset in range(chunk.length)
        ]
        token_counts.update(
            (*position, *token)
            for position, *token in zip(
                positions, token_ids, loss_mask.tolist(), strict=True
            )
        )
    return token_counts


def count_example_tokens(examples):
    encode = load_reference_encoder(TOKENIZER_NAME)
    token_counts = Counter()
    for doc_id, parts in examples:
        flagged_tokens = [
            (token_id, bool(loss_flag))
            for text, loss_flag in parts or []
            for token_id in encode(text)
        ]
        flagged_tokens.append((1, bool(parts and parts[-1][1])))
        token_counts.update(
            (doc_id, position, *token) for position, token in enumerate(flagged_tokens)
        )
    return token_counts


def test_packs_sample_documents_completely_with_little_padding(spark, small_dir):
    encode = load_reference_encoder(TOKENIZER_NAME)
    chunks = queries.packed_documents(spark, small_dir).collect()
    tokens_by_doc = {
        doc_id: [*encode(text), 1]
        for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text")
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks):
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(tokens_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == compute_token_checksum(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        doc_offsets[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.97 * 2048 * len(sequence_lengths)


def test_preserves_conversation_loss_masks_under_all_limits(spark, small_dir):
    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(
        read_rows(small_dir, "conversations", "conv_id", "turn", "role", "text")
    ):
        turns_by_conv[conv_id].append((text, role == "assistant"))
    limits = SequenceLimits(tokens=512, segments=3, loss_tokens=200)
    examples = list(turns_by_conv.items())
    assert validate_and_count_packed_tokens(
        collect_packed_sequences(
            create_df_with_conflicting_columns(spark, EXAMPLES_SCHEMA, examples), limits
        ),
        limits,
    ) == count_example_tokens(examples)


def test_packs_edge_case_texts_and_duplicate_rows(spark):
    examples_df = create_documents_df(spark, make_edge_case_documents()).withColumn(
        "parts", array(part("text"))
    )
    expected = count_example_tokens(
        [(doc_id, [(text, True)]) for doc_id, text in make_edge_case_documents()]
    )
    assert (
        validate_and_count_packed_tokens(
            collect_packed_sequences(examples_df), SequenceLimits()
        )
        == expected
    )


def test_handles_null_or_empty_parts_and_empty_input(spark):
    # Synthetic chat turns.
    examples = [
        (1, None),
        (2, []),
        (3, [(None, True)]),
        (4, [("Hello?", None), ("Hi.", True), ("Bye", False)]),
    ]
    assert validate_and_count_packed_tokens(
        collect_packed_sequences(
            create_df_with_conflicting_columns(spark, EXAMPLES_SCHEMA, examples)
        ),
        SequenceLimits(),
    ) == count_example_tokens(examples)
    assert (
        collect_packed_sequences(
            create_df_with_conflicting_columns(spark, EXAMPLES_SCHEMA, [])
        )
        == []
    )


def test_dot_product_heuristic_pairs_complementary_chunks():
    def make_chunk(n_tokens, n_loss_tokens):
        return ExampleChunk(
            0, 0, n_tokens, np.zeros(n_tokens), np.arange(n_tokens) < n_loss_tokens
        )

    # Packing by token count alone would pair the chunks with few loss tokens, leaving each of the rest in its own sequence.
    chunks = [make_chunk(50, 5)] * 20 + [make_chunk(50, 45)] * 20
    sequences = list(
        pack_chunks(
            chunks, SequenceLimits(tokens=100, segments=4, loss_tokens=50), pool_size=64
        )
    )
    assert [
        sum(chunk.bears_loss.sum() for chunk in sequence) for sequence in sequences
    ] == [50] * 20
