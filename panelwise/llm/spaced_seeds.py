"""Spaced seeds (Ma et al., 2002): hashes of word windows that skip fixed positions."""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np

from panelwise.llm.words import combine_hashes


class MatchTolerance(NamedTuple):
    """Match criteria: ``window`` consecutive words with at most ``substitutions`` mismatches.

    Items shorter than the window must match over their full length, with proportionally fewer substitutions. Items
    with fewer than ``min_words`` words never match because they are indistinguishable from common phrases.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def allowed(self, width: int) -> int:
        """Return the maximum number of substitutions allowed in a window of ``width`` words."""
        return self.substitutions * width // self.window

    def masks(self, width: int) -> list[list[int]]:
        """Return the positions hashed by each seed. For any allowed set of substitutions, some mask avoids them all.

        Positions are assigned round-robin to ``allowed(width) + 2`` groups, and each mask covers two groups.
        """
        n_groups = self.allowed(width) + 2
        return [
            [pos for pos in range(width) if pos % n_groups in pair]
            for pair in combinations(range(n_groups), 2)
        ]


def window_start_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Flag the positions in a flattened word array where a window can start without crossing a text boundary."""
    return np.arange(offsets[-1]) + width <= np.repeat(offsets[1:], np.diff(offsets))


def iter_seed_hashes(
    word_hashes: np.ndarray, width: int, tolerance: MatchTolerance
) -> Iterator[np.ndarray]:
    """Yield one array per mask, containing the seed hash of the window starting at each word."""
    padded = np.pad(word_hashes, (0, width))
    for mask_index, mask in enumerate(tolerance.masks(width)):
        selected_hashes = [padded[pos : pos + len(word_hashes)] for pos in mask]
        yield combine_hashes(selected_hashes, salt=width << 32 | mask_index).view(
            np.int64
        )
