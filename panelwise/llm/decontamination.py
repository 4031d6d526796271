"""Detect benchmark text in training documents, allowing for word substitutions.

Each window of words is hashed into a few spaced seeds. Documents are joined to the benchmark on these seeds, and
each candidate window is then verified word by word. A size-capped Bloom filter first drops seeds that cannot be
in the benchmark, so very few are shuffled.

Word comparison ignores case, punctuation and Unicode normalization form.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    get,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from panelwise.llm.batches import to_list_array, map_in_arrow_bounded
from panelwise.llm.spaced_seeds import (
    MatchTolerance,
    iter_seed_hashes,
    window_start_mask,
)
from panelwise.llm.tables import select_document_texts, sanitize_text
from panelwise.llm.words import hash_normalized_words
from panelwise.runtime.joins import Lookup, equi_join, lookup_join
from panelwise.runtime.scratch import materialize

# Key rows by id and text checksum, so rows with null or duplicate ids are still evaluated independently.
_ROW_KEY_COLUMNS = ["doc_id", "checksum"]

# The Bloom filter has 64-bit cells. A seed's low bits select a cell, and its bits at these offsets select bits in it.
_BIT_SHIFTS = (40, 46, 52)
_MAX_BITMAP_CELLS = 1 << 22

_ROWS_PER_BATCH = 1 << 16


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Return the document spans covered by windows that match a benchmark of ``item_id`` and ``text``.

    Each span has ``doc_id``, the text's ``checksum``, ``first_word`` (zero-based), ``n_words``, the smallest
    matching ``item_id`` and the minimum ``substitutions`` across its windows. Every window within the tolerance
    is found, regardless of position or text length. Null and empty texts match nothing, duplicate rows in either
    table count once, null ids are preserved, other columns are ignored, and an empty input produces no rows.
    """
    if (
        not 0 <= 2 * tolerance.substitutions < tolerance.window
        or not 2 <= tolerance.min_words <= tolerance.window
    ):
        raise ValueError(
            f"{tolerance} needs 2 <= min_words <= window, and substitutions in under half of a window"
        )
    windows = _build_benchmark_windows(benchmark, tolerance)
    seed_lookup = Lookup(
        windows, ["seed"], n=count("*"), widths=collect_set(size("item_words"))
    )
    candidates = seed_lookup.join(
        _find_candidate_windows(documents, seed_lookup, tolerance)
    )

    width = size("words")
    mismatches = [
        get("words", i) != get("item_words", i) for i in range(tolerance.window)
    ]
    substitutions = sum(when(mismatch, 1).otherwise(0) for mismatch in mismatches)
    is_match = (width == size("item_words")) & (
        substitutions * tolerance.window <= tolerance.substitutions * width
    )
    matches = candidates.filter(is_match).groupBy(
        *_ROW_KEY_COLUMNS, "start", (col("start") + width).alias("stop")
    )
    return _merge_overlapping_windows(
        matches.agg(
            F.min("item_id").alias("item_id"),
            F.min(substitutions).alias("substitutions"),
        )
    )


def build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlaps``, ``overlap_words`` and ``first_item_id`` for each input row.

    Duplicate rows are preserved, and an empty benchmark flags nothing. See ``find_benchmark_overlaps`` for edge cases.
    """
    by_row = find_benchmark_overlaps(documents, benchmark, tolerance).groupBy(
        *_ROW_KEY_COLUMNS
    )
    overlap_stats = by_row.agg(
        count("*").alias("n"),
        F.sum("n_words").alias("n_words"),
        F.min("item_id").alias("item_id"),
    )
    return equi_join(
        _select_texts_with_checksum(documents).select(*_ROW_KEY_COLUMNS),
        materialize(overlap_stats),
        _ROW_KEY_COLUMNS,
        "left",
    ).select(
        "doc_id",
        col("n").isNotNull().alias("contaminated"),
        zeroifnull("n").alias("n_overlaps"),
        zeroifnull("n_words").alias("overlap_words"),
        col("item_id").alias("first_item_id"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_overlaps``, preserving all input columns."""
    contaminated_keys = (
        find_benchmark_overlaps(documents, benchmark, tolerance)
        .select(*_ROW_KEY_COLUMNS)
        .distinct()
    )
    checksum = xxhash64(sanitize_text("text")).alias("checksum")
    keyed_rows = documents.select(
        col("doc_id").cast("long"), checksum, struct("*").alias("row")
    )
    return lookup_join(keyed_rows, contaminated_keys, _ROW_KEY_COLUMNS, "anti").select(
        "row.*"
    )


def _select_texts_with_checksum(documents: DataFrame) -> DataFrame:
    return select_document_texts(documents).withColumn("checksum", xxhash64("text"))


def _build_benchmark_windows(
    benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Return one row per distinct (seed, window) pair, so a phrase shared by many items is matched only once."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = hash_normalized_words(batch["text"])
            widths = np.minimum(np.diff(offsets), tolerance.window)
            for width in np.unique(widths[widths >= tolerance.min_words]).tolist():
                starts = np.flatnonzero(
                    window_start_mask(offsets, width)
                    & np.repeat(widths == width, np.diff(offsets))
                )
                for seeds in iter_seed_hashes(words, width, tolerance):
                    yield from _explode_windows(
                        batch, words, offsets, width, starts, seeds
                    )

    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    windows = map_in_arrow_bounded(
        items, extract_windows, "item_id long, start long, seed long, words array<long>"
    )
    return windows.groupBy("seed", col("words").alias("item_words")).agg(
        F.min("item_id").alias("item_id")
    )


def _find_candidate_windows(
    documents: DataFrame, seed_lookup: Lookup, tolerance: MatchTolerance
) -> DataFrame:
    """Return one row per document window and seed that passes the Bloom filter."""
    bloom_broadcast = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seed_lookup)
    )
    widths = seed_lookup.measures["widths"]

    def probe_bloom_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bitmap = bloom_broadcast.value
        for batch in batches:
            words, offsets = hash_normalized_words(batch["text"])
            for width in widths:
                is_start = window_start_mask(offsets, width)
                for seeds in iter_seed_hashes(words, width, tolerance):
                    cells = bitmap.take(seeds & len(bitmap) - 1)
                    starts = np.flatnonzero(
                        (cells >> (seeds >> _BIT_SHIFTS[0] & 63) & 1).astype(bool)
                        & is_start
                    )
                    for shift in _BIT_SHIFTS[1:]:
                        starts = starts[
                            (cells[starts] >> (seeds[starts] >> shift & 63) & 1).astype(
                                bool
                            )
                        ]
                    yield from _explode_windows(
                        batch, words, offsets, width, starts, seeds
                    )

    return map_in_arrow_bounded(
        _select_texts_with_checksum(documents),
        probe_bloom_filter,
        "doc_id long, checksum long, start long, seed long, words array<long>",
    )


def _build_bloom_filter(seed_lookup: Lookup) -> np.ndarray:
    """Build a Bloom filter with one or two cells per seed, capped at 32 MB.

    Beyond the cap the false positive rate rises, but there are never false negatives.
    """
    n_cells = min(1 << seed_lookup.measures["n"].bit_length(), _MAX_BITMAP_CELLS)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    cells = (
        seed_lookup.rows.groupBy(col("seed").bitwiseAND(n_cells - 1))
        .agg(bit_or(bitmask))
        .toArrow()
    )
    bitmap = np.zeros(n_cells, np.int64)
    bitmap[cells[0].to_numpy()] = cells[1].to_numpy()
    return bitmap


def _explode_windows(
    batch: pa.RecordBatch,
    words: np.ndarray,
    offsets: np.ndarray,
    width: int,
    starts: np.ndarray,
    seeds: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per window in ``starts``, keeping the source row's columns except ``text``."""
    for chunk_offset in range(0, len(starts), _ROWS_PER_BATCH):
        chunk_starts = starts[chunk_offset : chunk_offset + _ROWS_PER_BATCH]
        row_indices = np.searchsorted(offsets, chunk_starts, "right") - 1
        window_words = (
            words[chunk_starts[:, None] + np.arange(width)].ravel().view(np.int64)
        )
        rows = (
            batch.drop_columns("text")
            .take(row_indices)
            .append_column("start", pa.array(chunk_starts - offsets[row_indices]))
        )
        rows = rows.append_column("seed", pa.array(seeds[chunk_starts]))
        yield rows.append_column(
            "words",
            to_list_array(window_words, np.arange(len(chunk_starts) + 1) * width),
        )


def _merge_overlapping_windows(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans."""
    window_spec = Window.partitionBy(*_ROW_KEY_COLUMNS).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn("is_apart", col("start") > prev_max_stop)
    with_span_ids = flagged.withColumn(
        "stretch", count_if("is_apart").over(window_spec)
    )
    spans = with_span_ids.groupBy(*_ROW_KEY_COLUMNS, "stretch").agg(
        F.min("start").alias("first_word"),
        (F.max("stop") - F.min("start")).alias("n_words"),
        F.min("item_id").alias("item_id"),
        F.min("substitutions").alias("substitutions"),
    )
    return spans.drop("stretch")
