"""Patched frame-of-reference coding of token ids (Zukowski et al., "Super-scalar RAM-CPU cache compression", 2006).

Each block of 128 ids is stored as offsets from its minimum, bit-packed at the width needed for a given percentile.
The few larger offsets keep their low bits in place, and their high bits are appended as exceptions:

    minimum: u32 | width: u8 | exceptions: u8 | bytes per exception: u8 | 128 x width bits | positions | high bits

All values are little-endian. Packing and unpacking are vectorized across blocks with the same bit width.
"""

from math import ceil

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from airledger.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

BLOCK_IDS = 128
PERCENTILE = 90

_HEADER = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_WORD = np.dtype("<u4")


class _BlockLayout:
    """Byte offsets of the sections of consecutive blocks."""

    def __init__(self, headers: np.ndarray):
        self.widths, counts, sizes = (
            headers[name].astype(np.int64) for name in _HEADER.names[1:]
        )
        exception_offsets = _HEADER.itemsize + self.widths * BLOCK_IDS // 8
        self.edges = lengths_to_offsets(exception_offsets + counts * (1 + sizes))
        self.exception_blocks = offsets_to_segment_ids(lengths_to_offsets(counts))
        self.places = concat_ranges(self.edges[:-1] + exception_offsets, counts)
        self.high_bytes = concat_ranges(
            self.edges[:-1] + exception_offsets + counts, counts * sizes
        )
        self.is_stored = np.arange(_WORD.itemsize) < sizes[self.exception_blocks, None]

    def low_bits(self, data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a sliding window view of ``data`` and the row indices of the packed bits for blocks of this width."""
        windows = sliding_window_view(
            data, width * BLOCK_IDS // 8, writeable=data.flags.writeable
        )
        return windows, self.edges[:-1][self.widths == width] + _HEADER.itemsize


def pack_blocks(
    ids: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit ids, returning the packed bytes and the byte offsets of the block boundaries.

    A partial last block is padded by repeating its ids, which preserves its minimum and roughly its percentile.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be over 0 and at most 100")
    padding = np.resize(ids[len(ids) - len(ids) % BLOCK_IDS :], -len(ids) % BLOCK_IDS)
    blocks = np.concatenate([ids, padding]).astype(_WORD).reshape(-1, BLOCK_IDS)
    sorted_ids = np.sort(blocks, axis=1)
    residuals = blocks - sorted_ids[:, :1]
    widths = _bit_lengths(
        sorted_ids[:, ceil(percentile * BLOCK_IDS / 100) - 1] - sorted_ids[:, 0]
    )
    is_exception = residuals > ((1 << widths) - 1).astype(_WORD)[:, None]

    headers = np.empty(len(blocks), _HEADER)
    headers["minimum"], headers["width"], headers["exceptions"] = (
        sorted_ids[:, 0],
        widths,
        is_exception.sum(axis=1),
    )
    headers["exception_bytes"] = (
        _bit_lengths(sorted_ids[:, -1] - sorted_ids[:, 0]) - widths + 7
    ) // 8
    layout = _BlockLayout(headers)
    data = np.empty(layout.edges[-1], np.uint8)
    data[_header_byte_indices(layout.edges)] = headers.view(np.uint8).reshape(
        -1, _HEADER.itemsize
    )
    for width in np.unique(widths[widths > 0]).tolist():
        windows, starts = layout.low_bits(data, width)
        windows[starts] = (
            _pack_bits(residuals[widths == width], width)
            .view(np.uint8)
            .reshape(len(starts), -1)
        )
    high_bits = (residuals[is_exception] >> widths[layout.exception_blocks]).astype(
        _WORD
    )
    data[layout.places] = np.nonzero(is_exception)[1]
    data[layout.high_bytes] = high_bits.view(np.uint8).reshape(-1, _WORD.itemsize)[
        layout.is_stored
    ]
    return data, layout.edges


def unpack_blocks(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the ids of consecutive blocks from their packed bytes and boundary offsets."""
    headers = data[_header_byte_indices(block_offsets)].ravel().view(_HEADER)
    layout = _BlockLayout(headers)
    if not np.array_equal(layout.edges, block_offsets):
        raise ValueError("The blocks don't have the sizes that their index says")
    residuals = np.zeros((len(headers), BLOCK_IDS), _WORD)
    for width in np.unique(layout.widths[layout.widths > 0]).tolist():
        windows, starts = layout.low_bits(data, width)
        residuals[layout.widths == width] = _unpack_bits(
            windows[starts].ravel().view(_WORD), width
        ).reshape(-1, BLOCK_IDS)
    high_bytes = np.zeros(layout.is_stored.shape, np.uint8)
    high_bytes[layout.is_stored] = data[layout.high_bytes]
    patches = high_bytes.ravel().view(_WORD) << layout.widths[
        layout.exception_blocks
    ].astype(_WORD)
    residuals[layout.exception_blocks, data[layout.places]] |= patches
    return (residuals + headers["minimum"][:, None]).ravel()


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the low ``width`` bits of each value, producing ``width`` words per group of 32 values."""
    words = np.zeros((width, values.size // 32), _WORD)
    for position, low_bits in enumerate(
        np.bitwise_and(values.reshape(-1, 32).T, 2**width - 1, order="C")
    ):
        word_index, shift = divmod(position * width, 32)
        words[word_index] |= low_bits << shift
        if shift + width > 32:
            words[word_index + 1] |= low_bits >> 32 - shift
    return words.T.ravel()


def _unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    words = words.reshape(-1, width).T.copy()
    values = np.empty((32, words.shape[1]), _WORD)
    for position in range(32):
        word_index, shift = divmod(position * width, 32)
        values[position] = words[word_index] >> shift
        if shift + width > 32:
            values[position] |= words[word_index + 1] << 32 - shift
    return (values & 2**width - 1).T.ravel()


def _header_byte_indices(block_offsets: np.ndarray) -> np.ndarray:
    return block_offsets[:-1, None] + np.arange(_HEADER.itemsize)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
