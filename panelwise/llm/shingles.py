"""Word shingle sets, bottom-k sketches (Cohen and Kaplan, 2007), and near-duplicate detection within a block.

Each set is a sorted array of 64-bit hashes from a single hash function, so its sketch is its first k values.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelwise.llm.batches import flatten_lists, lengths_to_offsets, sum_segments
from panelwise.llm.words import combine_hashes, hash_words


class SimilarityConfig(NamedTuple):
    """Near-duplicate criteria: a Jaccard similarity of at least ``percent`` percent over shingles of ``words`` words.

    ``k`` is the sketch size. ``miss_chance`` bounds the false negative probability for a pair exactly at the
    threshold. The probability drops sharply for more similar pairs and is zero if the union has at most k shingles.
    """

    words: int = 5
    percent: int = 75
    k: int = 32
    miss_chance: float = 1e-7

    @property
    def least_overlap(self) -> int:
        """Minimum overlap of near-duplicates in their union's bottom-k sketch, at confidence ``1 - miss_chance``."""
        threshold = self.percent / 100
        pmf = (
            math.comb(self.k, n) * threshold**n * (1 - threshold) ** (self.k - n)
            for n in range(self.k + 1)
        )
        min_overlap = sum(cdf <= self.miss_chance for cdf in accumulate(pmf))
        if not (0 < threshold <= 1 and min_overlap and self.words >= 1):
            raise ValueError(
                f"{self} is out of range, or its sketch is too small for its miss chance"
            )
        return min_overlap


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    word_hashes, offsets = hash_words(pc.ascii_lower(texts))
    n_windows = max(len(word_hashes) - width + 1, 0)
    shingles = combine_hashes(
        [word_hashes[shift : shift + n_windows] for shift in range(width)]
    ).view(np.int64)
    shingle_sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start >= width:
            sorted_shingles = np.sort(shingles[start : stop - width + 1])
            shingle_sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
        elif stop > start:
            shingle_sets.append(
                combine_hashes(list(word_hashes[start:stop, None])).view(np.int64)
            )
        else:
            shingle_sets.append(shingles[:0])
    return shingle_sets


def find_spanning_edges(
    block: pa.Table, config: SimilarityConfig, min_overlap: int
) -> Iterator[tuple[int, int]]:
    """Yield verified doc_id pairs that span the block's near-duplicate components.

    Each ``is_probe`` row is compared with the ``is_target`` rows, skipping pairs that have the same ``label`` or
    are already connected. A block of mutual near-duplicates therefore needs one probe rather than one per pair.
    """
    hashes, offsets = flatten_lists(block["shingles"])
    unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    shingle_sets = np.split(shingle_ids, offsets[1:-1])
    sizes = np.diff(offsets)
    rank = np.arange(config.k)
    sketches = np.where(
        rank < sizes[:, None],
        shingle_ids.take(offsets[:-1, None] + rank, mode="clip"),
        len(unique_hashes),
    )
    doc_ids, labels, is_target = (
        block[name].to_numpy().copy() for name in ("doc_id", "label", "is_target")
    )
    rank_in_probe = np.full(len(unique_hashes) + 1, -1)

    for probe in np.flatnonzero(block["is_probe"]):
        is_target[probe] = False
        candidates = np.flatnonzero(is_target & (labels != labels[probe]))
        if not len(candidates):
            continue
        rank_in_probe[shingle_sets[probe]] = np.arange(sizes[probe])

        # The union's k smallest values are a uniform sample of it, and the two sketches show which are shared.
        probe_ranks = rank_in_probe[sketches[candidates]]
        is_shared = (probe_ranks >= 0) & (probe_ranks < config.k)
        is_sampled = probe_ranks + rank + 1 - is_shared.cumsum(axis=1) < config.k
        sample_size = np.minimum(
            config.k, sizes[probe] + sizes[candidates] - is_shared.sum(axis=1)
        )
        candidates = candidates[
            (is_shared & is_sampled).sum(axis=1) * config.k >= min_overlap * sample_size
        ]

        candidate_shingles = np.concatenate(
            [shingle_ids[:0], *(shingle_sets[candidate] for candidate in candidates)]
        )
        intersection_sizes = sum_segments(
            rank_in_probe[candidate_shingles] >= 0,
            lengths_to_offsets(sizes[candidates]),
        )
        union_sizes = sizes[probe] + sizes[candidates] - intersection_sizes
        for match_index in np.flatnonzero(
            100 * intersection_sizes >= config.percent * union_sizes
        ):
            if (label := labels[candidates[match_index]]) != labels[probe]:
                labels[labels == label] = labels[probe]
                yield doc_ids[probe], doc_ids[candidates[match_index]]
        rank_in_probe[shingle_sets[probe]] = -1
