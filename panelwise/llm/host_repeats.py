"""Count repeated text across all pages of a host that is too large for a single suffix array.

Each part counts its pages per token window, identified by a 64-bit hash. Most windows occur in only one part, so
the parts first compare hash prefixes, at about two bytes per window (Sanders, Schlag and Müller, 2013). Only
windows with colliding prefixes send their full hash and count for aggregation. A false positive costs a few
bytes and does not affect the counts. Both shuffles use packed arrays, one per hash range.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    inline,
    least,
    lit,
    log2,
    sort_array,
    struct,
    zeroifnull,
)

from panelwise.llm.batches import map_in_arrow_bounded, lengths_to_offsets
from panelwise.llm.boilerplate import TEMPLATE_THRESHOLD, TokenStream
from panelwise.llm.page_parts import LOCATION_COLUMNS, iter_rows, read_part
from panelwise.runtime.joins import Lookup, lookup_join
from panelwise.runtime.parallel import get_shuffle_partitions
from panelwise.runtime.scratch import materialize

# Approximate amount of text whose windows fall in one hash bucket. Each task processes a few times as much.
_BUCKET_BYTES = 16 << 20
_TASK_BYTES = 4 * _BUCKET_BYTES

# Minimum number of possible hash prefixes per byte of a host's text, which keeps false positives to a few percent.
_SHORT_HASHES_PER_BYTE = 4

_REQUEST_SCHEMA = "host string, bucket long, part long, gaps binary, counts binary"
_RESPONSE_SCHEMA = "part long, bucket long, answer binary"
_REPEAT_STATS_SCHEMA = "host string, part long, spread binary, slots array<long>, n_repeated array<long>, n_tokens array<long>"

# Per part: window hashes in ascending order, the keys to shuffle for them, and their counts.
_HashCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


def compute_host_repeats(parts: DataFrame, min_repeat: int) -> DataFrame:
    """Return each stored part's location, ``host_pages``, packed per-token ``spread`` and ``template_slots``."""
    host_totals = parts.groupBy("host").agg(
        F.sum("n_pages").alias("host_pages"), F.sum("n_bytes").alias("host_bytes")
    )
    hosts = Lookup(host_totals, ["host"], n_bytes=zeroifnull(F.sum("host_bytes")))
    n_partitions = max(
        get_shuffle_partitions(parts.sparkSession),
        math.ceil(hosts.measures["n_bytes"] / _TASK_BYTES),
    )
    n_bits = least(ceil(log2(col("host_bytes") * _SHORT_HASHES_PER_BYTE + 2)), lit(64))
    sized_parts = hosts.join(parts).withColumns(
        {"n_buckets": ceil(col("host_bytes") / _BUCKET_BYTES), "n_bits": n_bits}
    )
    partitioned = sized_parts.repartition(n_partitions, "part")

    def join_to_parts(*dfs: DataFrame) -> DataFrame:
        # Force a sort-merge join: Spark would estimate these tables' sizes from the small table of part
        # locations they derive from, and broadcast them.
        joined = partitioned
        for df in dfs:
            joined = joined.join(
                df.repartition(n_partitions, "part").hint("merge"), "part", "left"
            )
        return joined

    def exchange_counts(
        df: DataFrame,
        tally: Callable[[int, dict], _HashCounts],
        pack_sums: Callable,
        output_col: str,
    ) -> DataFrame:
        requests = map_in_arrow_bounded(
            df,
            partial(_emit_count_requests, partial(tally, min_repeat)),
            _REQUEST_SCHEMA,
        )
        shuffled = requests.repartition(
            n_partitions, "host", "bucket"
        ).sortWithinPartitions("host", "bucket")
        responses = map_in_arrow_bounded(
            shuffled, partial(_aggregate_count_requests, pack_sums), _RESPONSE_SCHEMA
        ).repartition(n_partitions, "part")
        sorted_responses = sort_array(collect_list(struct("bucket", "answer")))[
            "answer"
        ]
        return responses.groupBy("part").agg(sorted_responses.alias(output_col))

    collision_flags = materialize(
        exchange_counts(
            partitioned, _count_hash_prefixes, _pack_collision_flags, "suspects"
        )
    )
    sums = exchange_counts(
        join_to_parts(collision_flags), _count_full_hashes, pack_numbers, "sums"
    )
    repeat_stats = materialize(
        map_in_arrow_bounded(
            join_to_parts(collision_flags, sums),
            partial(_compute_repeat_stats, min_repeat),
            _REPEAT_STATS_SCHEMA,
        )
    )

    slots = repeat_stats.select(
        "host", "part", inline(arrays_zip("slots", "n_repeated", "n_tokens"))
    )
    slots = slots.withColumnRenamed("slots", "slot")
    repeat_ratios = slots.groupBy("host", "slot").agg(
        (F.sum("n_repeated") / F.sum("n_tokens")).alias("share")
    )
    template_slots = lookup_join(
        slots,
        repeat_ratios.filter(col("share") >= TEMPLATE_THRESHOLD),
        ["host", "slot"],
        "semi",
    )
    slots_by_part = template_slots.groupBy("part").agg(
        collect_list("slot").alias("template_slots")
    )
    enriched_parts = join_to_parts(repeat_stats.select("part", "spread"), slots_by_part)
    return enriched_parts.select(
        *LOCATION_COLUMNS, "host_pages", "spread", "template_slots"
    )


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers, split into byte planes because bytes of equal significance are similar."""
    width = max(1, math.ceil(int(numbers.max(initial=0)).bit_length() / 8))
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *blocks, compressor.flush()])


def unpack_numbers(*buffers: bytes) -> np.ndarray:
    """Decompress buffers produced by ``pack_numbers`` and concatenate their values."""
    arrays = [np.empty(0, np.uint64)]
    for buffer in buffers:
        planes = np.frombuffer(zstandard.decompress(buffer[1:]), np.uint8).reshape(
            buffer[0], -1
        )
        padded = np.zeros((planes.shape[1], 8), np.uint8)
        padded[:, : len(planes)] = planes.T
        arrays.append(padded.view("<u8").ravel())
    return np.concatenate(arrays)


def _count_hash_prefixes(min_repeat: int, row: dict) -> _HashCounts:
    hashes = TokenStream(read_part(row).blocks, min_repeat).distinct_windows()
    return hashes, hashes >> (64 - row["n_bits"]), np.ones(len(hashes), np.uint8)


def _count_full_hashes(min_repeat: int, row: dict) -> _HashCounts:
    hashes, counts = TokenStream(read_part(row).blocks, min_repeat).pages_per_window()
    has_collision = _unpack_collision_flags(row["suspects"])
    return hashes[has_collision], hashes[has_collision], counts[has_collision]


def _emit_count_requests(
    tally: Callable[[dict], _HashCounts], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        hashes, keys, counts = tally(row)
        buckets, bucket_starts = np.unique(
            (hashes >> 32) * row["n_buckets"] >> 32, return_index=True
        )
        spans = [slice(*span) for span in pairwise([*bucket_starts, len(keys)])]
        packed_deltas = [
            pack_numbers(np.diff(keys[span], prepend=np.uint64(0))) for span in spans
        ]
        yield pa.record_batch(
            {
                "host": pa.repeat(row["host"], len(buckets)),
                "bucket": buckets.astype(np.int64),
                "part": pa.repeat(row["part"], len(buckets)),
                "gaps": pa.array(packed_deltas, pa.binary()),
                "counts": pa.array(
                    [pack_numbers(counts[span]) for span in spans], pa.binary()
                ),
            }
        )


def _aggregate_count_requests(
    pack_sums: Callable[[np.ndarray], bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum counts by key across each host, and yield the totals for each part's keys in request order."""
    for (_, bucket), bucket_rows in groupby(
        iter_rows(batches), lambda row: (row["host"], row["bucket"])
    ):
        rows = list(bucket_rows)
        keys = [np.cumsum(unpack_numbers(row["gaps"])) for row in rows]
        _, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(
            key_indices, unpack_numbers(*(row["counts"] for row in rows))
        ).astype(np.int64)[key_indices]
        responses = [
            pack_sums(sums[start:stop])
            for start, stop in pairwise(lengths_to_offsets(list(map(len, keys))))
        ]
        parts = [row["part"] for row in rows]
        yield pa.record_batch(
            {"part": parts, "bucket": [bucket] * len(parts), "answer": responses}
        )


def _pack_collision_flags(sums: np.ndarray) -> bytes:
    """Compress a bitmap with one collision flag per key, terminated by a set sentinel bit."""
    return zstandard.compress(np.packbits(np.append(sums > 1, True)).tobytes(), 1)


def _unpack_collision_flags(responses: list[bytes] | None) -> np.ndarray:
    bitmaps = (
        np.unpackbits(np.frombuffer(zstandard.decompress(response), np.uint8))
        for response in responses or []
    )
    return np.concatenate(
        [np.empty(0, bool), *(bits[: np.flatnonzero(bits)[-1]] > 0 for bits in bitmaps)]
    )


def _compute_repeat_stats(
    min_repeat: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        stream = TokenStream(read_part(row).blocks, min_repeat)
        _, window_counts = stream.pages_per_window()
        window_counts[_unpack_collision_flags(row["suspects"])] = unpack_numbers(
            *row["sums"] or []
        )
        page_counts = stream.spread_from(window_counts)
        totals = zip(
            ("slots", "n_repeated", "n_tokens"), stream.slot_totals(page_counts)
        )
        yield pa.record_batch(
            {
                "host": [row["host"]],
                "part": [row["part"]],
                "spread": [pack_numbers(page_counts)],
            }
            | {
                name: pa.array([values], pa.list_(pa.int64()))
                for name, values in totals
            }
        )
