"""Encode full texts with a pretrained tokenizer.

Tokenizers spend most of their time on repeated words. If a tokenizer never merges across certain
boundaries, the text is split at those boundaries and each distinct piece is encoded once and cached.
The token ids are identical to those from encoding the whole text.
"""

import hashlib
import json
import re
import struct
from importlib.metadata import version
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from panelwise.llm.batches import to_binary_array, flatten_strings, lengths_to_offsets

# Token ids are always stored as little-endian unsigned 32-bit integers, including in binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_FILE_BYTES = 64 << 20
_MEMO_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 130

# Pipeline steps, as serialized in tokenizer files, that process each side of a split point independently.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_PRE_TOKENIZERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
)
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Byte class flags, set only when unambiguous: letter, start of a non-whitespace character, word terminator.
_LETTER, _OPENS_WORD, _CLOSES_WORD = 1, 2, 4

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# Text that the pipeline steps above keep as a single word and only transform character by character.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


class TokenizerModel:
    """A ``tokenizers`` (.json) or ``sentencepiece`` (.model) file, read on the driver and broadcast to executors.

    ``version`` is a digest of everything that determines the token ids: the file, the library and its version.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        path = Path(path)
        library = {".json": "tokenizers", ".model": "sentencepiece"}.get(path.suffix)
        if library is None or path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is not a .json or .model file of at most {_MAX_FILE_BYTES} bytes"
            )
        definition = path.read_bytes()
        self.version = hashlib.sha256(
            f"{library} {version(library)}\n".encode() + definition
        ).hexdigest()
        self._shared = spark.sparkContext.broadcast(
            {"library": library, "definition": definition}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and offsets for non-null texts, without special tokens, padding or truncation."""
        # Workers reuse broadcast values across tasks, so storing the encoder there also preserves its cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            encoder_cls = (
                _CachingEncoder
                if worker_state["library"] == "tokenizers"
                else _SentencePieceEncoder
            )
            worker_state["encoder"] = encoder_cls(worker_state["definition"])
        return worker_state["encoder"].encode(texts)


class _SentencePieceEncoder:
    """Encodes each text in full with ``sentencepiece``."""

    def __init__(self, definition: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = self._processor.encode(texts.to_pylist(), num_threads=1)
        return np.fromiter(
            chain.from_iterable(id_lists), TOKEN_ID_DTYPE
        ), lengths_to_offsets(list(map(len, id_lists)))


class _CachingEncoder:
    """Encodes with ``tokenizers``, using a size-bounded cache of encoded pieces."""

    def __init__(self, definition: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._byte_kinds = _byte_kinds(json.loads(definition))
        self._spellings = (
            []
            if self._byte_kinds is None
            else [self._spelling(chr(code)) for code in range(256)]
        )
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, offsets = flatten_strings(texts)
        splits = self._cuts(content, offsets)
        pieces = to_binary_array(content, splits).view(pa.string()).dictionary_encode()
        encoded = self._recall(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_bytes, piece_offsets = flatten_strings(encoded.take(pieces.indices))
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            piece_offsets[np.searchsorted(splits, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _cuts(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which it is safe to split.

        These are text boundaries and positions before a word's leading space, around its leading newline
        and after its last letter.
        """
        is_split = np.zeros(len(content) + 1, bool)
        is_split[offsets] = True
        if self._byte_kinds is not None:
            flags = self._byte_kinds.take(content)
            in_same_text = ~is_split[1:-1]
            precedes_word = (flags[1:] & _OPENS_WORD > 0) & in_same_text
            starts_line = (content[:-1] == ord("\n")) & precedes_word
            is_split[:-2] |= starts_line | ((content[:-1] == ord(" ")) & precedes_word)
            is_split[1:-1] |= starts_line | (
                (flags[:-1] & _LETTER > 0) & (flags[1:] & _CLOSES_WORD > 0)
            )
        return np.flatnonzero(is_split)

    def _recall(self, pieces: list[str]) -> pa.BinaryArray:
        if self._memo_bytes > _MEMO_BYTES:
            self._forget_latest()
        encoded = list(map(self._memo.get, pieces))
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            piece = pieces[index]
            encoded[index] = self._memo[piece] = ids = self._encode_piece(piece)
            self._memo_bytes += len(piece) + len(ids) + _CACHE_ENTRY_BYTES
        return pa.array(encoded, pa.binary())

    def _forget_latest(self) -> None:
        """Evict down to half the cache limit, newest entries first, since frequent pieces tend to be cached early."""
        while self._memo_bytes > _MEMO_BYTES // 2:
            piece, ids = self._memo.popitem()
            self._memo_bytes -= len(piece) + len(ids) + _CACHE_ENTRY_BYTES

    def _encode_piece(self, piece: str) -> bytes:
        """Encode one piece. Plain words go directly to the model, which is four times as fast as the full pipeline."""
        if self._spellings and _PLAIN_WORD_PATTERN.fullmatch(piece):
            ids = [
                token.id
                for token in self._model.tokenize(piece.translate(self._spellings))
            ]
        else:
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _spelling(self, character: str) -> str:
        """Apply the normalizer and pre-tokenizer to a single character."""
        normalizer = self._tokenizer.normalizer
        normalized = (
            character if normalizer is None else normalizer.normalize_str(character)
        )
        return "".join(
            word
            for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )


def _byte_kinds(definition: dict) -> np.ndarray | None:
    """Return class flags per byte value so that no split touches a special token, or None if splitting is unsafe."""
    added_tokens = definition.get("added_tokens") or []
    pre_tokenizers = _get_pipeline_steps(
        definition.get("pre_tokenizer"), "pretokenizers"
    )
    normalizers = _get_pipeline_steps(definition.get("normalizer"), "normalizers")
    if pre_tokenizers not in _LOCAL_PRE_TOKENIZERS or any(
        step not in _LOCAL_NORMALISERS for step in normalizers
    ):
        return None
    if any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    ):
        return None
    if any(set(token["content"]) & set(" \n") for token in added_tokens):
        return None
    codes = np.arange(256)
    specials = [token["content"].encode() for token in added_tokens]
    is_letter = np.isin(codes, list(ascii_letters.encode()))
    starts_word = (codes > ord(" ")) & ~np.isin(
        codes, _UNICODE_SPACE_LEAD_BYTES + [special[0] for special in specials]
    )
    ends_word = (codes < 128) & ~is_letter & ~np.isin(codes, list(b"".join(specials)))
    return (
        is_letter * _LETTER | starts_word * _OPENS_WORD | ends_word * _CLOSES_WORD
    ).astype(np.uint8)


def _get_pipeline_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []
