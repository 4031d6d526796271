"""Test that chunked encoding matches the reference tokenizer on full texts and that PFOR encoding is lossless."""

import json
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelwise.llm import pfor, tokenizing
from panelwise.llm.tokenizing import TOKEN_ID_DTYPE, TokenizerModel
from tests.llm.corpus import EDGE_CASE_TEXTS, load_reference_encoder, get_tokenizer_path

FRAGMENTS = [
    *" \n\t.,'aZé×ß1<\u00a0\u2003\u0301\x1c",
    "  ",
    "'s",
    "'ll",
    "word",
    "İ",
    "Σ",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join), max_size=4
)


def encode_texts(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(spark, name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 20_000)
    tokenizer = TokenizerModel(spark, get_tokenizer_path(name))
    encode = load_reference_encoder(name)

    @settings(max_examples=400, deadline=None, database=None)
    @given(EDGE_CASE_TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        assert encode_texts(tokenizer, texts) == list(map(encode, texts))

    assert_matches_reference()
    latin_texts = [
        f"a{chr(code)}b {chr(code)} {chr(code)}{chr(code)}." for code in range(0x250)
    ]
    latin_texts += [
        f"Z{chr(code)}s\n{chr(code)} \n\n{chr(code)}a" for code in range(0x250)
    ]
    assert encode_texts(tokenizer, latin_texts) == list(map(encode, latin_texts))
    boundary_texts = list(
        map(
            "".join, product([*"a1 \n\r'!\u00a0\u0301", "s", "<|endoftext|>"], repeat=4)
        )
    )
    assert encode_texts(tokenizer, boundary_texts) == list(map(encode, boundary_texts))


def test_context_sensitive_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(get_tokenizer_path("byte_bpe_50k.json").read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    text = "first, second. third"
    expected = (
        Tokenizer.from_str(json.dumps(config))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert encode_texts(TokenizerModel(spark, tmp_path / "prefixed.json"), [text]) == [
        expected
    ]


def test_loads_sentencepiece_models_and_rejects_unsupported_formats(spark):
    path = get_tokenizer_path("piece_bpe_32k.model")
    texts = EDGE_CASE_TEXTS[1:9]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert encode_texts(TokenizerModel(spark, path), texts) == expected
    with pytest.raises(ValueError):
        TokenizerModel(spark, get_tokenizer_path("byte_bpe_50k.tiktoken"))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 40) | st.integers(0, 2**32 - 1) | st.just(2**32 - 1), max_size=60
    ),
    st.integers(1, 9),
    st.sampled_from([0.1, 50, 90, 100]),
)
def test_pfor_round_trips_arbitrary_ids(values, repeats, percentile):
    ids = np.array(values * repeats, TOKEN_ID_DTYPE)
    encoded, offsets = pfor.encode_blocks(ids, percentile)
    assert (
        pfor.decode_blocks(encoded, offsets[:-1])[: len(ids)].tolist() == ids.tolist()
    )


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    ids = np.array([1000 + n % 8 for n in range(128)], TOKEN_ID_DTYPE)
    ids[5] = 1000 + (300 << 3)
    encoded, _ = pfor.encode_blocks(ids, 90)
    header = (1000).to_bytes(4, "little") + bytes([3, 1, 2])
    packed_size = 3 * 128 // 8
    exception = bytes([5, 44, 1])
    assert (
        bytes(encoded[:7]) == header and bytes(encoded[7 + packed_size :]) == exception
    )
    assert len(pfor.encode_blocks(np.full(128, 7, TOKEN_ID_DTYPE), 90)[0]) == len(
        header
    )
