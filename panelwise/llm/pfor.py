"""Vectorized patched frame-of-reference (PFOR) encoding of 32-bit ids (Zukowski et al., 2006).

Each block stores 128 ids as deltas from the block minimum, with this layout:

    header          minimum, bit width, exception count, and number of high bytes per exception
    packed bits     the low bits of all 128 deltas, least significant bit first
    positions       one byte per exception: the index of a delta that exceeds the bit width
    high bits       the remaining high bits of each exception, little-endian
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from panelwise.llm.batches import lengths_to_offsets
from panelwise.llm.tokenizing import TOKEN_ID_DTYPE

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [
        ("minimum", TOKEN_ID_DTYPE),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("high_bytes", "u1"),
    ]
)
_BYTES_PER_BIT = BLOCK_SIZE // 8


def encode_blocks(ids: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode ids and return the bytes and block offsets. A partial final block is padded with its last id.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas.
    """
    blocks = np.pad(ids, (0, -len(ids) % BLOCK_SIZE), "edge").reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    deltas = blocks - minimum[:, None]
    widths = _bit_lengths(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - minimum
    )
    high_bytes = (_bit_lengths(sorted_blocks[:, -1] - minimum) - widths + 7) // 8
    block_indices, positions = np.nonzero(
        deltas > ((1 << widths) - 1).astype(TOKEN_ID_DTYPE)[:, None]
    )
    n_exceptions = np.bincount(block_indices, minlength=len(blocks))

    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize
        + widths * _BYTES_PER_BIT
        + n_exceptions * (1 + high_bytes)
    )
    encoded = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    headers = np.rec.fromarrays(
        [minimum, widths, n_exceptions, high_bytes], dtype=_HEADER_DTYPE
    )
    encoded[_header_byte_indices(starts)] = np.frombuffer(headers.tobytes(), np.uint8)
    for width in np.unique(widths[widths > 0]):
        windows = sliding_window_view(encoded, width * _BYTES_PER_BIT, writeable=True)
        windows[starts[widths == width] + _HEADER_DTYPE.itemsize] = _pack_bits(
            deltas[widths == width], width
        )

    _, position_offsets, high_offsets, is_stored = _exception_layout(headers, starts)
    high_bits = (deltas[block_indices, positions] >> widths[block_indices]).astype(
        TOKEN_ID_DTYPE
    )
    encoded[position_offsets] = positions
    encoded[high_offsets] = high_bits.view(np.uint8).reshape(is_stored.shape)[is_stored]
    return encoded, offsets


def decode_blocks(encoded: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` and return their concatenated ids."""
    headers = encoded[_header_byte_indices(starts)].view(_HEADER_DTYPE)
    widths = headers["width"].astype(np.int64)
    deltas = np.zeros((len(starts), BLOCK_SIZE), TOKEN_ID_DTYPE)
    for width in np.unique(widths[widths > 0]):
        windows = sliding_window_view(encoded, width * _BYTES_PER_BIT)
        deltas[widths == width] = _unpack_bits(
            windows[starts[widths == width] + _HEADER_DTYPE.itemsize], width
        )

    block_indices, position_offsets, high_offsets, is_stored = _exception_layout(
        headers, starts
    )
    high_bits = np.zeros(is_stored.shape, np.uint8)
    high_bits[is_stored] = encoded[high_offsets]
    deltas[block_indices, encoded[position_offsets]] |= (
        high_bits.view(TOKEN_ID_DTYPE).ravel() << headers["width"][block_indices]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _header_byte_indices(starts: np.ndarray) -> np.ndarray:
    return (starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)).ravel()


def _exception_layout(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's block index, position offset, high-byte offsets, and mask of stored bytes (of four)."""
    widths, counts, high_bytes = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    block_indices = np.repeat(np.arange(len(starts)), counts)
    ordinals = np.arange(len(block_indices)) - lengths_to_offsets(counts)[block_indices]
    exception_starts = (starts + _HEADER_DTYPE.itemsize + widths * _BYTES_PER_BIT)[
        block_indices
    ]
    byte_indices = np.arange(TOKEN_ID_DTYPE.itemsize)
    is_stored = byte_indices < high_bytes[block_indices, None]
    high_offsets = (
        exception_starts + counts[block_indices] + ordinals * high_bytes[block_indices]
    )[:, None] + byte_indices
    return (
        block_indices,
        exception_starts + ordinals,
        high_offsets[is_stored],
        is_stored,
    )


def _pack_bits(deltas: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(deltas.view(np.uint8), bitorder="little").reshape(-1, 32)
    return np.packbits(bits[:, :width], bitorder="little").reshape(len(deltas), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros((len(packed) * BLOCK_SIZE, 32), np.uint8)
    bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
    return (
        np.packbits(bits, bitorder="little")
        .view(TOKEN_ID_DTYPE)
        .reshape(-1, BLOCK_SIZE)
    )
