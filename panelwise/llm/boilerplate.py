"""Separate a site's template from its article text by comparing its pages.

The pages are concatenated into one token stream, with a slot token at the start of each block. A long substring
shared by different pages is classified as template if its slot contains mostly repeated text, or if it appears
on nearly all pages. Quotations and duplicated articles meet neither condition, so they are kept.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from panelwise.llm.batches import lengths_to_offsets, sum_segments
from panelwise.llm.html_blocks import ARTICLE, FURNITURE, HIDDEN, UNMARKED, Block
from panelwise.llm.suffix_array import count_pages_per_token

# Minimum fraction of a slot's tokens, or of the site's pages, for repeated text to count as template.
TEMPLATE_THRESHOLD = 0.8

# Text marked up as article content is only removed if it appears on at least this many pages.
_MIN_PAGES_TO_OVERRIDE_MARKUP = 5

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def remove_boilerplate(pages: list[list[Block]], min_repeat: int) -> list[str]:
    """Return each page's main text, one line per block. Repeats shorter than ``min_repeat`` tokens are ignored."""
    stream = TokenStream(pages, min_repeat)
    page_counts = stream.spread()
    slots, n_repeated, n_tokens = stream.slot_totals(page_counts)
    return stream.texts(
        page_counts, slots[n_repeated / n_tokens >= TEMPLATE_THRESHOLD], len(pages)
    )


class TokenStream:
    """The tokens of some or all of a site's pages. A window is ``min_repeat`` consecutive tokens within a page.

    Each page starts with an empty sentinel block in a unique slot, so repeats do not depend on page order.
    """

    def __init__(self, pages: list[list[Block]], min_repeat: int):
        self._pages, self._min_repeat = pages, min_repeat
        self._blocks = [
            block
            for i, page in enumerate(pages)
            for block in (Block("", -1 - i, HIDDEN, False), *page)
        ]
        self._slots = np.array([block.slot for block in self._blocks])
        self._sizes = np.array([block.text.count(" ") + 2 for block in self._blocks])
        self._offsets = lengths_to_offsets(self._sizes)
        self._page_offsets = lengths_to_offsets([len(page) + 1 for page in pages])

    def spread(self) -> np.ndarray:
        """Return each token's page count: the most pages in this stream sharing a window that covers it (at least 1)."""
        return count_pages_per_token(
            self._tokens().indices.to_numpy(), self._page_of(), self._min_repeat
        )

    def distinct_windows(self) -> np.ndarray:
        """Return the distinct window hashes in ascending order."""
        hashes = np.sort(self._windows()[1])
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def pages_per_window(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``distinct_windows`` and the number of pages in this stream that contain each."""
        starts, unique_hashes, window_ids = self._numbered_windows
        window_page_keys = np.sort(
            window_ids * len(self._pages) + self._page_of()[starts]
        )
        return unique_hashes, np.bincount(
            window_page_keys[np.diff(window_page_keys, prepend=-1) > 0]
            // len(self._pages)
        )

    def spread_from(self, window_counts: np.ndarray) -> np.ndarray:
        """Compute the site-wide ``spread`` from the site-wide page count of each of the ``distinct_windows``."""
        starts, _, window_ids = self._numbered_windows
        counts_at_start = np.ones(self._offsets[-1], np.int64)
        counts_at_start[starts] = window_counts[window_ids]
        page_counts = counts_at_start.copy()
        for shift in range(1, self._min_repeat):
            np.maximum(
                page_counts[shift:], counts_at_start[:-shift], out=page_counts[shift:]
            )
        return page_counts

    def slot_totals(self, page_counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the distinct slots with their repeated and total token counts."""
        slots, slot_indices = np.unique(self._slots, return_inverse=True)
        totals = [
            np.bincount(slot_indices, sizes)
            for sizes in (sum_segments(page_counts > 1, self._offsets), self._sizes)
        ]
        return tuple(values[slots >= 0].astype(np.int64) for values in (slots, *totals))

    def texts(
        self, page_counts: np.ndarray, template_slots: Sequence[int], n_site_pages: int
    ) -> list[str]:
        """Return each page's main text, given the slots that are mostly repeats across all ``n_site_pages`` pages."""
        blocks, offsets = self._blocks, self._offsets
        thresholds = np.where(
            np.isin(self._slots, template_slots), 0, TEMPLATE_THRESHOLD * n_site_pages
        )
        thresholds = np.maximum(
            thresholds,
            [
                _MIN_PAGES_TO_OVERRIDE_MARKUP if block.zone == ARTICLE else 2
                for block in blocks
            ],
        )
        is_repeated = page_counts >= np.repeat(thresholds, self._sizes)

        cleaned_texts = [block.text for block in blocks]
        for i in np.flatnonzero(sum_segments(is_repeated, offsets)):
            if blocks[i].zone > FURNITURE:
                word_mask = is_repeated[offsets[i] + 1 : offsets[i + 1]]
                cleaned_texts[i] = _remove_repeated_runs(
                    blocks[i], word_mask, self._min_repeat
                )
        min_page_counts = np.minimum.reduceat(page_counts, offsets[:-1]).tolist()
        spans = [slice(start + 1, stop) for start, stop in pairwise(self._page_offsets)]
        return [
            _build_page_text(page, cleaned_texts[span], min_page_counts[span])
            for page, span in zip(self._pages, spans)
        ]

    def _tokens(self) -> pa.DictionaryArray:
        lines = pa.array(
            [f"\n{block.slot} {block.text}" for block in self._blocks],
            pa.large_string(),
        )
        return pc.split_pattern(lines, " ").flatten().dictionary_encode()

    def _page_of(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self._pages)), np.diff(self._offsets[self._page_offsets])
        )

    @cached_property
    def _numbered_windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The window start offsets, the distinct hashes, and each window's index into those hashes."""
        starts, hashes = self._windows()
        return starts, *np.unique(hashes, return_inverse=True)

    def _windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start offset and a hash that is stable across streams."""
        tokens = self._tokens()
        vocabulary = tokens.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        token_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
        )[tokens.indices.to_numpy()]
        hashes = np.zeros(max(len(tokens) - self._min_repeat + 1, 0), np.uint64)
        for shift in range(self._min_repeat):
            hashes ^= hashes >> 29
            hashes *= _HASH_FACTOR
            hashes += token_hashes[shift : shift + len(hashes)]
        page_bounds = pairwise(self._offsets[self._page_offsets])
        starts = np.concatenate(
            [
                np.arange(start + 1, stop - self._min_repeat + 1)
                for start, stop in page_bounds
            ]
        )
        return starts, hashes[starts]


def _remove_repeated_runs(
    block: Block, is_repeated: np.ndarray, min_repeat: int
) -> str:
    """Strip long repeated runs from a block's text, along with short gaps in them such as names and dates."""
    bounds = [0, *(np.flatnonzero(np.diff(is_repeated)) + 1), len(is_repeated)]
    # Ignore short runs: a preceding repeat can extend into the block's first words by chance.
    template_runs = [
        run
        for run in pairwise(bounds)
        if is_repeated[run[0]] and run[1] - run[0] >= min_repeat
    ]
    gaps = np.reshape(
        [0, *(bound for run in template_runs for bound in run), len(is_repeated)],
        (-1, 2),
    )
    unique_spans = [(start, stop) for start, stop in gaps if stop - start >= min_repeat]
    if not unique_spans:
        return "" if is_repeated.mean() > 0.5 else block.text
    if block.zone == ARTICLE:
        return block.text
    words = block.text.split(" ")
    return " ".join(word for start, stop in unique_spans for word in words[start:stop])


def _build_page_text(
    page: list[Block], cleaned_texts: list[str], min_page_counts: list[int]
) -> str:
    """Join the cleaned blocks of the page's highest-ranked zone, adding headlines from outside it if it has none."""
    best_zone = max([UNMARKED, *(block.zone for block in page)])
    lacks_headline = not any(
        block.is_headline for block in page if block.zone == best_zone
    )
    selected = [
        i
        for i, block in enumerate(page)
        if block.zone == best_zone
        or (lacks_headline and block.is_headline and block.zone > FURNITURE)
    ]
    lines = [
        (
            page[i].text
            if page[i].is_headline and page[i].zone == ARTICLE
            else cleaned_texts[i]
        )
        for i in selected
    ]
    # Treat a page with little unique text as a duplicated article rather than pure boilerplate.
    if not any(lines) or (
        best_zone == ARTICLE
        and 2 * sum(map(len, lines)) < sum(len(page[i].text) for i in selected)
    ):
        n_copies = min((min_page_counts[i] for i in selected), default=0)
        lines = [
            page[i].text
            for i in selected
            if best_zone == ARTICLE or min_page_counts[i] == n_copies
        ]
    return "\n".join(filter(None, lines))
