"""Mine the frequent itemsets that extend a prefix, using depth-first bitmap intersection (Zaki, 2000)."""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_WORD_BITS = 64
_SETS_PER_BATCH = 50_000


class Thresholds(NamedTuple):
    """Support, count and size limits that an itemset must satisfy to be reported."""

    min_support: float
    min_count: int
    max_size: float

    def reached(self, freq, n_baskets):
        """Return whether ``freq`` meets the minimum count and support. Accepts scalars, arrays and Spark columns."""
        return (freq >= self.min_count) & (freq / n_baskets >= self.min_support)


def mine_prefix_extensions(
    branches: pa.Table, thresholds: Thresholds
) -> Iterator[pa.RecordBatch]:
    """Mine all branches of one prefix, producing one row per frequent itemset that starts with it.

    In the output, ``rest`` holds the items added to the prefix and ``weight`` holds the itemset's support count.
    """
    n_baskets = branches["n_baskets"][0].as_py()
    max_suffix_size = thresholds.max_size - len(branches["prefix"][0])
    suffixes = branches["rest"].combine_chunks()
    weights = branches["weight"].to_numpy()
    if not thresholds.reached(weights.sum(), n_baskets):
        return
    item_bitmaps, word_weights = _build_weighted_bitmaps(suffixes, weights)

    def extend_itemset(
        suffix: list[int], freq: int, items: np.ndarray, bitmaps: np.ndarray, mask
    ) -> Iterator[tuple]:
        yield suffix, freq
        if len(suffix) < max_suffix_size and len(items):
            bitmaps = bitmaps & mask
            counts = np.bitwise_count(bitmaps) @ word_weights
            is_frequent = thresholds.reached(counts, n_baskets)
            items = items[is_frequent]
            bitmaps = bitmaps[is_frequent]
            for offset, (item, count) in enumerate(
                zip(items.tolist(), counts[is_frequent].tolist()), start=1
            ):
                yield from extend_itemset(
                    [*suffix, item],
                    count,
                    items[offset:],
                    bitmaps[offset:],
                    bitmaps[offset - 1],
                )

    group_key = branches.drop_columns(["rest", "weight"]).slice(0, 1)
    itemsets = extend_itemset(
        [],
        int(weights.sum()),
        np.arange(len(item_bitmaps)),
        item_bitmaps,
        ~np.uint64(0),
    )
    while batch := list(islice(itemsets, _SETS_PER_BATCH)):
        extensions, freqs = zip(*batch)
        rows = group_key.take(np.zeros(len(batch), dtype=int)).append_column(
            "rest", pa.array(extensions, suffixes.type)
        )
        yield from rows.append_column(
            "weight", pa.array(freqs, pa.int64())
        ).to_batches()


def _build_weighted_bitmaps(
    suffixes: pa.ListArray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bitmap of the branches containing each item ID, and the per-bit weight of each 64-bit word.

    A branch gets one bit for each power of two in its weight, so weighted counts can be computed with popcounts.
    """
    items = suffixes.flatten().to_numpy()
    branch_indices = suffixes.value_parent_indices().to_numpy()
    bit_planes, word_weights = [], []
    for power in range(int(weights.max()).bit_length()):
        has_bit = (weights >> power) & 1 == 1
        item_mask = has_bit[branch_indices]
        word, bit = np.divmod(
            np.cumsum(has_bit)[branch_indices[item_mask]] - 1, _WORD_BITS
        )
        bit_plane = np.zeros(
            (items.max(initial=0) + 1, word.max(initial=0) + 1), dtype=np.uint64
        )
        np.bitwise_or.at(
            bit_plane, (items[item_mask], word), np.uint64(1) << bit.astype(np.uint64)
        )
        bit_planes.append(bit_plane)
        word_weights += [1 << power] * bit_plane.shape[1]
    return np.hstack(bit_planes), np.array(word_weights)
