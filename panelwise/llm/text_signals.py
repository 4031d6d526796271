"""Heuristic signals for detecting non-prose text, each expressed as a fraction (0 to 1) of the full text.

The signals use no vocabulary, so they apply equally to any language with space-delimited words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelwise.llm.batches import lengths_to_offsets, sum_segments
from panelwise.llm.words import split_words

# Regular expressions that categorise words by the characters they contain.
_WORD_CATEGORY_PATTERNS = {
    "without_letters": r"^[^\pL]+$",
    "with_digits": r"\pN",
    "with_symbols": r"[\pS#%&*@\\_/]",
    "with_stacked_marks": r"[\pS#%&*@!?_]{2}",
    "exclaimed": r"!",
    "in_capitals": r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$",
    "with_broken_characters": r"[\x{FFFD}\p{Cc}\p{Co}]",
}

SIGNALS = (
    *_WORD_CATEGORY_PATTERNS,
    "same_as_last_word",
    "same_as_last_but_one",
    "in_repeated_lines",
)


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of ``SIGNALS`` per text. All signals are 0 for a text without words."""
    words, offsets = split_words(texts)
    word_ids = words.indices.to_numpy()
    n_words = np.diff(offsets)
    text_indices = np.repeat(np.arange(len(texts)), n_words)

    # Most words are plain lowercase or title case, so filter them out with one check before running the regexes.
    stripped = pc.utf8_rtrim(words.dictionary, ".,")
    is_plain = pc.and_(
        pc.utf8_is_alpha(stripped),
        pc.or_(pc.utf8_is_lower(stripped), pc.utf8_is_title(stripped)),
    )
    is_candidate = ~is_plain.to_numpy(zero_copy_only=False)
    candidates = words.dictionary.filter(is_candidate)
    positions = np.flatnonzero(is_candidate[word_ids])
    candidate_indices = (np.cumsum(is_candidate) - 1)[word_ids[positions]]
    counts = []
    for pattern in _WORD_CATEGORY_PATTERNS.values():
        is_match = pc.match_substring_regex(candidates, pattern).to_numpy(
            zero_copy_only=False
        )
        counts.append(
            np.bincount(
                text_indices[positions[is_match[candidate_indices]]],
                minlength=len(texts),
            )
        )
    for lag in (1, 2):
        is_repeat = (word_ids[lag:] == word_ids[:-lag]) & (
            text_indices[lag:] == text_indices[:-lag]
        )
        counts.append(np.bincount(text_indices[lag:][is_repeat], minlength=len(texts)))
    return np.column_stack(
        [
            *(count / np.maximum(n_words, 1) for count in counts),
            _repeated_line_fraction(texts),
        ]
    )


def _repeated_line_fraction(texts: pa.Array) -> np.ndarray:
    """Return the fraction of each text's bytes in lines that duplicate an earlier line of the same text."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    n_lines = lines_by_text.value_lengths().to_numpy()
    keys = (
        np.repeat(np.arange(len(texts)), n_lines) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    sizes = pc.binary_length(lines).to_numpy()
    offsets = lengths_to_offsets(n_lines)
    repeated_sizes = sizes.copy()
    repeated_sizes[np.unique(keys, return_index=True)[1]] = 0
    return sum_segments(repeated_sizes, offsets) / np.maximum(
        sum_segments(sizes, offsets), 1
    )
