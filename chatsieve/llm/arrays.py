"""NumPy helpers for vectorized text processing inside a task.

Texts use the Arrow layout of one byte buffer and an offsets array: text ``i`` lies between
``offsets[i]`` and ``offsets[i + 1]``.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_byte_lookup(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


IS_SPACE = build_byte_lookup(b" \t\n\v\f\r")
IS_UTF8_START_BYTE = np.arange(256) & 0xC0 != 0x80


class Spans(NamedTuple):
    """Ordered text spans. Text ``i`` has the spans from ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return repeat_indices(self.counts)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow string array without nulls."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the ``values`` between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def repeat_indices(counts: np.ndarray) -> np.ndarray:
    """Repeat each index ``i`` ``counts[i]`` times."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is faster than ``np.unique``."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` between consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def sum_by(
    group_ids: np.ndarray, values: np.ndarray, min_groups: int = 0
) -> np.ndarray:
    """Sum integer ``values`` by group id, returning at least ``min_groups`` entries."""
    return np.bincount(group_ids, values, min_groups).astype(np.int64)


def min_by(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum of integer ``values`` for each group id."""
    minimums = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Convert sorted, disjoint spans to a boolean mask of length ``size``."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def iter_chunk_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of whole items totalling at most ``max_size``; a larger item gets its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE
) -> Spans:
    """Find the maximal runs of non-separator bytes within each text."""
    in_word = ~separators.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    lengths = np.flatnonzero(in_word & is_boundary[1:]) + 1 - starts
    return Spans(starts, lengths, np.searchsorted(starts, offsets))


def find_line_spans(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the spans of non-blank lines, excluding their line feeds."""
    starts, lengths, _ = find_word_spans(data, offsets, build_byte_lookup(b"\n"))
    has_word = ~np.logical_and.reduceat(IS_SPACE.take(data), starts)
    return Spans(
        starts[has_word], lengths[has_word], np.searchsorted(starts[has_word], offsets)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with an integer into a new hash. The result is order-sensitive."""
    return mix64(hashes * _HASH_MULTIPLIER + values.astype(np.uint64, copy=False))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte position, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    blocks = sliding_uint64(data)
    salt = mix64(np.array([seed]))

    def hash_blocks(
        positions: np.ndarray, remaining: np.ndarray, tag: np.ndarray
    ) -> np.ndarray:
        content = blocks[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        return mix64(content ^ (tag.astype(np.uint64) * _HASH_MULTIPLIER + salt))

    hashes = hash_blocks(starts, lengths, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_blocks(
        starts[span_ids] + offsets, lengths[span_ids] - offsets, -offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = get_string_buffers(strings)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def hash_windows(
    hashes: np.ndarray, text_indices: np.ndarray, word_offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each word window that fits within one text.

    ``word_offsets`` are relative to the window's first word: ``(0, 1, 2)`` is a trigram,
    and ``(0, 2)`` is a skip-gram.
    """
    window_hashes = hash_all_windows(hashes, word_offsets)
    starts = np.flatnonzero(
        text_indices[: len(window_hashes)] == text_indices[word_offsets[-1] :]
    )
    return starts, window_hashes[starts]


def hash_all_windows(hashes: np.ndarray, word_offsets: Sequence[int]) -> np.ndarray:
    """Hash every sliding window of words, ignoring text boundaries."""
    num_windows = max(len(hashes) - word_offsets[-1], 0)
    window_hashes = np.full(
        num_windows, sum(1 << offset for offset in word_offsets), np.uint64
    )
    for offset in word_offsets:
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)
