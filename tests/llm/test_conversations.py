"""Tests for building examples from ordered turns, with loss on assistant turns only. All chat turns are synthetic."""

import pytest

from panelwise.llm.conversations import build_conversation_examples
from panelwise.llm.packing import SequenceLimits, pack_examples
from panelwise.llm.tokenizing import TokenizerModel
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    create_df_with_conflicting_columns,
    load_reference_encoder,
    read_rows,
    get_tokenizer_path,
)

pytestmark = pytest.mark.side_by_side

TOKENIZER_NAME = "byte_bpe_50k.json"
TURNS_SCHEMA = "conv_id long, turn int, role string, text string"


def turns_to_parts(*turns):
    return [
        part
        for role, text in turns
        for part in [(f"{role}:", False), (f" {text}\n", role == "assistant")]
    ]


def test_loss_mask_covers_only_assistant_tokens_on_sample_data(spark, small_dir):
    examples_df = build_conversation_examples(
        spark.read.parquet(f"{small_dir}/conversations.parquet")
    )
    limits = SequenceLimits(tokens=1024, segments=4, loss_tokens=512)
    encode = load_reference_encoder(TOKENIZER_NAME)
    sequences = pack_examples(
        examples_df,
        TokenizerModel(spark, get_tokenizer_path(TOKENIZER_NAME)),
        1,
        limits,
    ).collect()
    turns = sorted(
        read_rows(small_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    n_assistant_tokens = sum(
        len(encode(f" {text}\n")) for _, _, role, text in turns if role == "assistant"
    )
    last_roles = list({conv_id: role for conv_id, _, role, _ in turns}.values())
    loss_token_counts = [
        int.from_bytes(sequence.loss_mask, "little").bit_count()
        for sequence in sequences
    ]
    assert (
        sum(loss_token_counts) == n_assistant_tokens + last_roles.count("assistant")
        and max(loss_token_counts) == limits.loss_tokens
    )


def test_handles_edge_case_turns_and_empty_input(spark):
    long_text = "and on " * 100_000
    rows = [
        (1, 1, "assistant", "Hi."),
        (1, 0, "user", "Hello?"),
        (1, 0, "user", "Hello?"),
        (1, 0, "system", None),
    ]
    rows += [
        (1, None, None, "Psst"),
        (2, 5, "assistant", long_text),
        (None, 0, "user", ""),
    ]
    first_conv_parts = turns_to_parts(
        ("unknown", "Psst"), ("system", ""), ("user", "Hello?"), ("assistant", "Hi.")
    )
    expected = [
        (1, 0, first_conv_parts),
        (2, 0, turns_to_parts(("assistant", long_text))),
        (None, 0, turns_to_parts(("user", ""))),
    ]
    assert_same_rows(
        build_conversation_examples(
            create_df_with_conflicting_columns(spark, TURNS_SCHEMA, rows)
        ),
        expected,
    )
    assert (
        build_conversation_examples(
            create_df_with_conflicting_columns(spark, TURNS_SCHEMA, [])
        ).collect()
        == []
    )


def test_splits_long_conversation_into_sections(as_if_large):
    turns = [(["user", "assistant"][i % 2], f"line {i}") for i in range(250)]
    rows = [(7, 3 * i, *turn) for i, turn in enumerate(turns)] * 2 + [(8, 0, *turns[0])]
    expected = [
        (7, section, turns_to_parts(*turns[100 * section :][:100]))
        for section in range(3)
    ]
    result_df = build_conversation_examples(
        create_df_with_conflicting_columns(as_if_large, TURNS_SCHEMA, rows),
        example_turns=100,
    )
    assert_same_rows(result_df, [*expected, (8, 0, turns_to_parts(turns[0]))])
