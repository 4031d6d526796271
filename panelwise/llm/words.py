"""Compute 64-bit word hashes for batches of texts. Each distinct word is normalized and hashed once per batch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from panelwise.llm.batches import to_list_array, flatten_lists, lengths_to_offsets

# 2^64 divided by the golden ratio: the usual odd multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened non-empty words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    return words.dictionary_encode().filter(is_word), offsets


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word without normalization and return the hashes and per-text offsets."""
    words, offsets = split_words(texts)
    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return hashes[words.indices.to_numpy()], offsets


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_words``, but insensitive to case, punctuation and Unicode normalization form.

    A word is a run of letters and digits, or a single character of a script that is written without spaces.
    """
    words, offsets = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(words.dictionary, "NFKC"))
    segmented = pc.replace_substring_regex(
        normalized, r"[^\pL\pN\pM]+|([\p{Han}\p{Hiragana}\p{Katakana}])", r" \1 "
    )
    hashes, word_offsets = flatten_lists(
        to_list_array(*hash_words(segmented)).take(words.indices)
    )
    return hashes, word_offsets[offsets]


def combine_hashes(hash_arrays: list[np.ndarray], salt: int = 0) -> np.ndarray:
    """Combine equal-length hash arrays element-wise. The result depends on the order of the arrays."""
    combined = np.full(len(hash_arrays[0]), salt, np.uint64)
    for hashes in hash_arrays:
        combined ^= hashes
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined
