"""Pack examples into training sequences under three capacity constraints.

A sequence is limited in tokens, segments (each costs an attention boundary) and loss tokens (each costs a
row of logits), which makes this a vector bin packing problem. The dot-product heuristic (Panigrahy et al., 2011)
fills one sequence at a time, greedily picking the chunk whose demand best aligns with the remaining capacity.
"""

from collections.abc import Iterable, Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    size,
    struct,
    transform,
    when,
)

from panelwise.llm.batches import (
    to_binary_array,
    to_list_array,
    map_in_arrow_bounded,
    lengths_to_offsets,
)
from panelwise.llm.tables import sanitize_text
from panelwise.llm.tokenizing import TokenizerModel

_SEQUENCE_SCHEMA = """sequence_id long, token_ids binary, loss_mask binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""
_TOKENS_PER_BATCH = 1 << 19


class SequenceLimits(NamedTuple):
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class ExampleChunk(NamedTuple):
    """A contiguous slice of an example that fits in an empty sequence."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray
    bears_loss: np.ndarray


def part(text: Column | str, bears_loss: Column | bool = True) -> Column:
    """Build a struct for one part of an example, such as a prompt, a response or a whole document."""
    return struct(
        sanitize_text(text).alias("text"),
        coalesce(lit(bears_loss), lit(False)).alias("bears_loss"),
    )


def pack_examples(
    examples: DataFrame,
    tokenizer: TokenizerModel,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 2048,
) -> DataFrame:
    """Pack examples, each with a ``doc_id`` and a ``parts`` array of ``part`` structs, into sequences.

    Each example is tokenized and terminated with ``end_id``, which inherits the last part's loss flag. It is split
    only if it exceeds a limit on its own, and every token belongs to exactly one chunk. Output columns:

    - ``sequence_id``: unique, but not consecutive;
    - ``token_ids``: little-endian 32-bit integers, without padding;
    - ``loss_mask``: one bit per token, least significant bit first;
    - ``pieces``: each chunk's doc_id, start and length in its example, example length, and offset in the sequence.

    Each partition streams through a pool of ``pool_size`` chunks, so there is no shuffle and failed tasks are retried
    independently. Packing depends on row order: if that is nondeterministic, materialize the result before shuffling.

    Null texts and arrays are treated as empty, null loss flags as false, and an example without parts yields only
    ``end_id``. Duplicate rows and rows with a null doc_id are packed normally. Ties go to the earlier chunk.
    Other columns are ignored, and empty input produces empty output.
    """
    if min(*limits, pool_size) < 1:
        raise ValueError(
            f"limits and pool size must be at least 1, got {limits} and {pool_size}"
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _pieces(batch, tokenizer, end_id, limits)
        )
        sequences = pack_chunks(chunks, limits, pool_size)
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        while sequence_batch := list(
            islice(sequences, max(1, _TOKENS_PER_BATCH // limits.tokens))
        ):
            yield _to_record_batch(
                sequence_batch, list(islice(sequence_ids, len(sequence_batch)))
            )

    parts = transform(
        "parts", lambda raw_part: part(raw_part["text"], raw_part["bears_loss"])
    )
    nonempty_parts = when(size("parts") > 0, parts).otherwise(
        array(part(lit(""), False))
    )
    return map_in_arrow_bounded(
        examples.select(col("doc_id").cast("long"), nonempty_parts.alias("parts")),
        pack_partition,
        _SEQUENCE_SCHEMA,
    )


def pack_chunks(
    chunks: Iterable[ExampleChunk], limits: SequenceLimits, pool_size: int
) -> Iterator[list[ExampleChunk]]:
    """Pack chunks into sequences, refilling the pool after each sequence to keep enough candidates available."""
    chunks = iter(chunks)
    capacity = np.array(limits, float)
    pool: list[ExampleChunk | None] = [None] * pool_size
    demands = np.zeros((len(limits), pool_size))
    is_pending = np.zeros(pool_size, bool)
    while True:
        for slot, chunk in zip(np.flatnonzero(~is_pending), chunks):
            pool[slot], is_pending[slot] = chunk, True
            demands[:, slot] = len(chunk.ids), 1, np.count_nonzero(chunk.bears_loss)
        if not is_pending.any():
            return
        # Normalize demand and remaining capacity by each limit, and weight each limit by the pool's total demand.
        weights = demands @ is_pending / capacity**3
        remaining, sequence = capacity.copy(), []
        while (fits := is_pending & (demands <= remaining[:, None]).all(axis=0)).any():
            slot = ((weights * remaining) @ demands * fits).argmax()
            sequence.append(pool[slot])
            remaining -= demands[:, slot]
            is_pending[slot] = False
        yield sequence


def _pieces(
    batch: pa.RecordBatch,
    tokenizer: TokenizerModel,
    end_id: int,
    limits: SequenceLimits,
) -> Iterator[ExampleChunk]:
    parts = batch["parts"].flatten()
    part_offsets = lengths_to_offsets(batch["parts"].value_lengths().to_numpy())
    ids, id_offsets = tokenizer.encode(parts.field("text"))
    part_loss_flags = parts.field("bears_loss").to_numpy(zero_copy_only=False)
    example_ends = id_offsets[part_offsets[1:]]
    loss_mask = np.repeat(part_loss_flags, np.diff(id_offsets))
    loss_mask = np.insert(
        loss_mask, example_ends, part_loss_flags[part_offsets[1:] - 1]
    )
    ids = np.insert(ids, example_ends, end_id)
    offsets = (id_offsets[part_offsets] + np.arange(len(part_offsets))).tolist()
    for doc_id, doc_start, doc_end in zip(
        batch["doc_id"].to_pylist(), offsets, offsets[1:]
    ):
        start = doc_start
        while start < doc_end:
            stop = min(doc_end, start + limits.tokens)
            if np.count_nonzero(loss_mask[start:stop]) > limits.loss_tokens:
                stop = start + int(
                    np.flatnonzero(loss_mask[start:stop])[limits.loss_tokens]
                )
            # Copy the slices so that a long-lived chunk in the pool does not keep its whole batch in memory.
            yield ExampleChunk(
                doc_id,
                start - doc_start,
                doc_end - doc_start,
                ids[start:stop].copy(),
                loss_mask[start:stop].copy(),
            )
            start = stop


def _to_record_batch(
    sequences: list[list[ExampleChunk]], sequence_ids: list[int]
) -> pa.RecordBatch:
    doc_ids, starts, doc_tokens, ids, chunk_masks = zip(
        *(chunk for sequence in sequences for chunk in sequence)
    )
    lengths = list(map(len, ids))
    n_chunks = list(map(len, sequences))
    chunk_offsets = lengths_to_offsets(n_chunks)
    id_offsets = lengths_to_offsets(lengths)
    sequence_offsets = id_offsets[chunk_offsets]
    relative_offsets = id_offsets[:-1] - np.repeat(sequence_offsets[:-1], n_chunks)
    fields = [
        pa.array(field, pa.int64())
        for field in (doc_ids, starts, lengths, doc_tokens, relative_offsets)
    ]
    chunks = pa.StructArray.from_arrays(
        fields, ["doc_id", "start", "length", "doc_tokens", "offset"]
    )
    sequence_masks = np.split(np.concatenate(chunk_masks), sequence_offsets[1:-1])
    return pa.record_batch(
        {
            "sequence_id": sequence_ids,
            "token_ids": to_binary_array(np.concatenate(ids), sequence_offsets),
            "loss_mask": [
                np.packbits(mask, bitorder="little").tobytes()
                for mask in sequence_masks
            ],
            "pieces": to_list_array(chunks, chunk_offsets),
        }
    )
