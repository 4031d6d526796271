"""Suffix array construction and detection of long token sequences repeated across pages."""

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Tokens must be in ``[0, len(tokens))``.

    Uses prefix doubling, where each step sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    n = len(tokens)
    suffix_array = np.arange(n)
    ranks = np.zeros(n + 1, np.int64)
    tied_indices = np.arange(n)
    keys = tokens
    prefix_length = 1
    while len(tied_indices):
        sort_order = np.argsort(keys)
        suffix_array[tied_indices] = suffixes = suffix_array[tied_indices][sort_order]
        is_group_start = np.diff(keys[sort_order], prepend=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(tied_indices * is_group_start) + 1
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            ranks[suffixes] * (n + 1) + ranks[np.minimum(suffixes + prefix_length, n)]
        )
        prefix_length *= 2
    return suffix_array


def count_pages_per_token(
    tokens: np.ndarray, page_indices: np.ndarray, ngram_size: int
) -> np.ndarray:
    """For each token, return the maximum number of distinct pages sharing an n-gram that covers it (at least 1).

    Pages must be separated by unique sentinel tokens. Suffixes with a common prefix are adjacent in the suffix array.
    """
    suffix_array = build_suffix_array(tokens)
    padded = np.append(tokens, -1)
    matches = np.arange(len(tokens) - 1)
    for shift in range(ngram_size):
        matches = matches[
            padded[suffix_array[matches] + shift]
            == padded[suffix_array[matches + 1] + shift]
        ]
    run_ids = np.tile(np.cumsum(np.diff(matches, prepend=-2) > 1), 2)
    starts = np.concatenate([suffix_array[matches], suffix_array[matches + 1]])
    n_pages = page_indices.max(initial=0) + 1
    pages_per_ngram = np.bincount(
        np.unique(run_ids * n_pages + page_indices[starts]) // n_pages
    )[run_ids]
    pages_per_token = np.ones(len(tokens), np.int64)
    for shift in range(ngram_size):
        pages_per_token[starts + shift] = np.maximum(
            pages_per_token[starts + shift], pages_per_ngram
        )
    return pages_per_token
