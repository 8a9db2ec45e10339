"""Utilities for running NumPy code over Arrow batches of text with bounded memory."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_LENGTH = 4 << 20

# For operations that use dozens of bytes of memory per byte of text.
SMALL_SLICE_LENGTH = 1 << 20

_SPACE = ord(" ")


def _make_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table)


WHITESPACE_TRANSLATION = _make_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    result_ddl: str,
    column: Column,
    slice_length: int = SLICE_LENGTH,
) -> Column:
    """Apply ``func`` to texts or lists, one result per row, in slices of about ``slice_length`` bytes or items."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch, slice_length):
                yield func(values).cast(arrow_type)
            release_memory()

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate the call in every filter on its result.
    return apply.asNondeterministic()(column)


def release_memory() -> None:
    """Release freed memory to the OS so a reused worker doesn't stay at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_slices(
    values: pa.Array, slice_length: int = SLICE_LENGTH
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole values. A slice may exceed ``slice_length`` by less than its last value's size.

    Structs are measured by their first field.
    """
    sized_values = values.field(0) if pa.types.is_struct(values.type) else values
    length_func = (
        pc.list_value_length
        if pa.types.is_list(sized_values.type)
        else pc.binary_length
    )
    value_offsets = lengths_to_offsets(
        length_func(sized_values).fill_null(0).to_numpy()
    )[:-1]
    slice_starts = np.flatnonzero(np.diff(value_offsets // slice_length, prepend=-1))
    for start, stop in pairwise([*slice_starts, len(values)]):
        yield values[start:stop]


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], column: str, slice_length: int = SLICE_LENGTH
) -> Iterator[pa.RecordBatch]:
    """Yield slices of each record batch, using the boundaries from ``iter_slices`` on ``column``."""
    for batch in batches:
        start = 0
        for values in iter_slices(batch[column], slice_length):
            yield batch.slice(start, len(values))
            start += len(values)
        release_memory()


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def find_sorted_indices(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted ``keys``, or -1 if not found."""
    if not len(keys):
        return np.full(len(targets), -1)
    indices = np.searchsorted(keys, targets)
    return np.where(keys.take(indices, mode="clip") == targets, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers that mixes all bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(items: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts, in order. Text ``i`` is ``codes[edges[i] : edges[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    edges: np.ndarray
    byte_starts: np.ndarray


def split_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_TRANSLATION
) -> TokenizedTexts:
    """Split full texts into lowercase words, dictionary-encoded with a vocabulary built from only these texts."""
    data, text_offsets = text_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_word_byte = data != _SPACE
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[text_offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = data[is_word_byte]
    encoded_words = binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    ).dictionary_encode()
    byte_starts = np.flatnonzero(is_word_start)
    return TokenizedTexts(
        encoded_words.dictionary,
        encoded_words.indices.to_numpy(),
        np.searchsorted(byte_starts, text_offsets),
        byte_starts,
    )
