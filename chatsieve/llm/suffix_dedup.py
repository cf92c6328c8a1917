"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

A *window* is a substring of ``min_bytes`` bytes. Sorting the suffix at every byte would shuffle
dozens of times the corpus size, so the suffix array is sparse, without losing any matches:

1. Each window has an *anchor*, a position in its first half determined only by its content. Equal
   windows have the same anchor, and about a dozen adjacent windows share one. Only suffixes that
   start at an anchor are sorted, each together with the preceding bytes of its windows.
2. A suffix whose half-window prefix hash occurs only once cannot match, and is not shuffled.
3. Each block sorts the remaining suffixes and sends every bucket a front-coded run. Loser trees
   merge the runs, and the resulting longest common prefix (LCP) lengths delimit the suffixes that
   share a window.

A very frequent anchor would skew its bucket. Each of its windows is therefore sorted as a separate
suffix, bucketed by the hash of the whole window.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from chatsieve.llm import arrays
from chatsieve.llm.corpus import select_texts, with_passthrough_schema
from chatsieve.llm.parcels import Blocks, Columns, Texts, assign_buckets, take
from chatsieve.llm.string_merge import (
    to_sortable_strings,
    common_prefix_lengths,
    front_encode,
    front_decode,
    merge_runs,
)
from chatsieve.llm.tallies import Totals, count_hashes

_WINDOWS_PER_SCAN = 60_000
_KEYS_PER_SORT = 200_000
_NO_ANCHOR = 0xFFFF
_NO_WINDOW = 255
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint,"
    " span_starts array<bigint>, span_ends array<bigint>, remaining binary"
)


class _Suffixes(NamedTuple):
    """Suffixes at ``position`` whose windows start ``nearest`` to ``furthest`` bytes earlier."""

    position: np.int32
    nearest: np.uint8
    furthest: np.uint8
    doc_id: np.int64


class _SuffixSelection(NamedTuple):
    """The mapping from a block's ``repeated`` suffixes to those ``sent`` to the merge sort.

    ``copies`` maps each repeated suffix to its index in ``distinct``, and ``origins`` does the same
    for each sent suffix. ``hashes`` determine the buckets of the sent suffixes.
    """

    repeated: _Suffixes
    distinct: _Suffixes
    copies: np.ndarray
    origins: np.ndarray
    sent: _Suffixes
    hashes: np.ndarray


class _SortedRun(NamedTuple):
    shared: np.int16
    tail: bytes
    doc_id: np.int64


class _Repeats(NamedTuple):
    """A suffix's outermost windows found in an earlier document; none if ``nearest`` is 255."""

    nearest: np.uint8
    furthest: np.uint8


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    carry: Sequence[Column] = (),
    crowd: int = 20_000,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Returns, per document, ``n_bytes``, ``n_removed``, the maximal removed spans as ``span_starts``
    and exclusive ``span_ends``, and the ``remaining`` bytes. Substrings are matched against the
    original input and never cross document boundaries. Repeats within one document are kept, as are
    null, empty and short texts. With ``whole_characters``, a character is removed if any of its
    bytes is, so the output stays valid UTF-8. Columns in ``carry`` are passed through to avoid a
    join. ``crowd`` is the skew threshold: anchors that occur more often are split across buckets.
    It does not affect the result.
    """
    if not 2 <= min_bytes <= 500:
        raise ValueError("min_bytes must be from 2 to 500")
    texts = select_texts(docs, *carry)
    blocks = Blocks.of(texts)
    sorter = _SuffixSort(min_bytes, whole_characters, crowd, blocks.buckets())
    anchor_counts = count_hashes(blocks, sorter.anchor_hashes, sorter.buckets).stored()
    repeats = blocks.send(sorter.sorted_runs, _SortedRun, anchor_counts).reply(
        sorter.find_repeats, _Repeats
    )
    return blocks.to_frame(
        sorter.remove,
        with_passthrough_schema(_RESULT_SCHEMA, texts),
        anchor_counts,
        repeats,
    )


@dataclass(frozen=True)
class _SuffixSort:
    length: int
    whole_characters: bool
    crowd: int
    buckets: int

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within its window."""
        return self.length // 2

    @property
    def width(self) -> int:
        return self.length + self.reach + 2

    def anchor_hashes(self, block: Texts) -> tuple[np.ndarray, np.ndarray]:
        hashes = self._anchors(block)[1]
        return hashes, np.ones(len(hashes), bool)

    def sorted_runs(
        self, block: Texts, anchor_counts: Totals
    ) -> tuple[np.ndarray, _SortedRun]:
        selection = self._choose(block, anchor_counts)
        bucket_ids, keys, key_indices = self._sort(
            block, selection.sent, selection.hashes
        )
        lcp = common_prefix_lengths(keys)
        lcp[arrays.find_run_starts(bucket_ids)] = 0
        min_doc_id = arrays.min_by(key_indices, selection.sent.doc_id)
        return bucket_ids, _SortedRun(lcp, front_encode(keys, lcp), min_doc_id)

    def find_repeats(self, runs: _SortedRun) -> _Repeats:
        keys = front_decode(runs.shared, runs.tail, self.width)
        rows, lcp, key_indices = merge_runs(keys, runs.shared)
        min_doc_id = arrays.min_by(key_indices, runs.doc_id)
        suffixes = _Suffixes(key_indices, keys[:, -2], keys[:, -1], runs.doc_id)
        return _propagate_repeats(
            suffixes, key_indices, min_doc_id, self._scan(keys[rows], lcp, min_doc_id)
        )

    def remove(self, block: Texts, anchor_counts: Totals, repeats: _Repeats) -> Columns:
        """Map the repeats back to their positions in the block and remove those windows."""
        repeated, distinct, copies, origins, sent, hashes = self._choose(
            block, anchor_counts
        )
        key_indices = self._sort(block, sent, hashes)[2]
        repeats = _propagate_repeats(
            sent, key_indices, arrays.min_by(key_indices, sent.doc_id), repeats
        )
        matches = np.flatnonzero(repeats.nearest != _NO_WINDOW)
        lookback = (
            distinct.position[origins[matches]] - sent.position[matches]
        ).astype(np.uint8)
        distinct_repeats = _empty_repeats(len(distinct.position))
        np.minimum.at(
            distinct_repeats.nearest,
            origins[matches],
            repeats.nearest[matches] + lookback,
        )
        np.maximum.at(
            distinct_repeats.furthest,
            origins[matches],
            repeats.furthest[matches] + lookback,
        )
        repeats = _propagate_repeats(
            repeated, copies, distinct.doc_id, distinct_repeats
        )
        matches = repeats.nearest != _NO_WINDOW
        starts = (repeated.position - repeats.furthest)[matches]
        return self._cut(
            block, starts, (repeated.position - repeats.nearest)[matches] + self.length
        )

    def _anchors(self, block: Texts) -> tuple[_Suffixes, np.ndarray]:
        """Return the suffixes at all anchors, in order, and their half-window prefix hashes."""
        data, offsets = arrays.get_string_buffers(block.text)
        position, nearest, furthest = map(
            np.concatenate, zip(*self._scan_anchors(data, offsets))
        )
        doc_id = np.repeat(block.doc_id, np.diff(np.searchsorted(position, offsets)))
        hashes = _hash_at(data, position, self.length - self.reach)
        return _Suffixes(position, nearest, furthest, doc_id), hashes

    def _scan_anchors(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield the anchors: each window's first position within ``reach`` with the lowest hash."""
        last_starts = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        is_window = arrays.spans_to_mask(offsets[:-1], last_starts, len(data))
        byte_ngrams = arrays.sliding_uint64(
            np.append(data, np.zeros(self.reach, np.uint8))
        )
        # The shift makes the product ignore bytes that may lie beyond the window.
        multiplier = np.uint64(
            (0x9E3779B97F4A7C15 << 8 * max(8 - self.length + self.reach, 0)) % 2**64
        )
        indices = np.arange(_WINDOWS_PER_SCAN + self.reach, dtype=np.uint32)
        for chunk_start in range(0, max(len(data), 1), _WINDOWS_PER_SCAN):
            window_mask = is_window[chunk_start : chunk_start + _WINDOWS_PER_SCAN]
            hashes = byte_ngrams[
                chunk_start : chunk_start + len(window_mask) + self.reach
            ] * multiplier >> np.uint64(48)
            minimizers = hashes.astype(np.uint32) << 16 | indices[: len(hashes)]
            span = 1
            while step := min(span, self.reach + 1 - span):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                span = span + step
            anchors = np.where(window_mask, minimizers & 0xFFFF, _NO_ANCHOR)
            starts = arrays.find_run_starts(anchors)
            ends = starts + np.diff(starts, append=len(anchors))
            has_anchor = anchors[starts] != _NO_ANCHOR
            positions = anchors[starts[has_anchor]].astype(np.int32)
            nearest = positions - ends[has_anchor] + 1
            furthest = positions - starts[has_anchor]
            yield positions + chunk_start, nearest.astype(np.uint8), furthest.astype(
                np.uint8
            )

    def _choose(self, block: Texts, anchor_counts: Totals) -> _SuffixSelection:
        data = arrays.get_string_buffers(block.text)[0]
        suffixes, hashes = self._anchors(block)
        totals = anchor_counts.of(hashes).ravel()
        repeated = take(suffixes, totals > 1)
        hashes = hashes[totals > 1]
        first_occurrence = np.empty(len(hashes), np.int32)
        for rows, keys in self._keys(data, repeated):
            _, first_rows, inverse = np.unique(
                to_sortable_strings(keys), return_index=True, return_inverse=True
            )
            first_occurrence[rows] = rows.start + first_rows[inverse]
        is_first = first_occurrence == np.arange(len(hashes), dtype=np.int32)
        distinct = take(repeated, is_first)
        copies = np.cumsum(is_first, dtype=np.int32)[first_occurrence] - 1

        is_skewed = totals[totals > 1][is_first] > self.crowd
        counts = np.where(is_skewed, distinct.furthest - distinct.nearest + 1, 1)
        origins = arrays.repeat_indices(counts)
        sent = take(distinct, origins)
        hashes = hashes[is_first][origins]
        is_split = is_skewed[origins]
        sent.position[is_split] -= arrays.concat_ranges(
            distinct.nearest[is_skewed], counts[is_skewed]
        )
        sent.nearest[is_split] = sent.furthest[is_split] = 0
        hashes[is_split] = _hash_at(data, sent.position[is_split], self.length)
        return _SuffixSelection(repeated, distinct, copies, origins, sent, hashes)

    def _keys(
        self, data: np.ndarray, suffixes: _Suffixes
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield sort keys: the suffix, the preceding bytes reversed, ``nearest`` and ``furthest``.

        Bytes outside the suffix's windows are zeroed.
        """
        padded = np.pad(data, (self.reach, self.length))
        context_windows = sliding_window_view(padded, self.reach + self.length)
        prefix_masks = np.tri(self.length + 1, self.length, -1, np.uint8)
        for chunk_start in range(0, len(suffixes.position), _KEYS_PER_SORT):
            rows = slice(chunk_start, chunk_start + _KEYS_PER_SORT)
            position, nearest, furthest, _ = take(suffixes, rows)
            context = context_windows[position]
            after = context[:, self.reach :] * prefix_masks[::-1][nearest]
            before = (
                context[:, self.reach - 1 :: -1] * prefix_masks[furthest, : self.reach]
            )
            yield rows, np.column_stack([after, before, nearest, furthest])

    def _sort(self, block: Texts, suffixes: _Suffixes, hashes: np.ndarray) -> tuple:
        """Return the sorted distinct suffixes' buckets and keys, and each suffix's key index."""
        bucket_ids = assign_buckets(hashes, self.buckets)
        keys = np.empty((len(hashes), 4 + self.width), np.uint8)
        keys[:, :4] = bucket_ids.astype(">u4")[:, None].view(np.uint8)
        for rows, chunk in self._keys(
            arrays.get_string_buffers(block.text)[0], suffixes
        ):
            keys[rows, 4:] = chunk
        _, first_rows, key_indices = np.unique(
            to_sortable_strings(keys), return_index=True, return_inverse=True
        )
        return bucket_ids[first_rows], keys[first_rows, 4:], key_indices

    def _scan(self, keys: np.ndarray, lcp: np.ndarray, doc_id: np.ndarray) -> _Repeats:
        """Find each merged key's windows that also occur in a key with a smaller ``doc_id``.

        Two keys share the window starting ``lookback`` bytes before them if they fall in the same
        LCP interval with a long enough prefix, for both the suffix and the reversed preceding bytes.
        """
        repeats = _empty_repeats(len(keys))
        shares_prefix = lcp >= self.length - self.reach
        rows = np.flatnonzero(shares_prefix | np.roll(shares_prefix, -1))
        keys = keys[rows]
        forward_lcp = lcp[rows]
        doc_id = doc_id[rows]
        backward_order = np.argsort(to_sortable_strings(keys[:, self.length : -2]))
        backward_lcp = common_prefix_lengths(keys[backward_order, self.length : -2])
        backward_rank = np.argsort(backward_order)
        nearest = keys[:, -2].copy()
        furthest = keys[:, -1].copy()
        for lookback in range(self.reach + 1):
            candidates = np.flatnonzero((nearest <= lookback) & (lookback <= furthest))
            intervals = (
                np.cumsum(forward_lcp < self.length - lookback)[candidates] << 32
            )
            intervals |= np.cumsum(backward_lcp < lookback)[backward_rank[candidates]]
            window_ids = np.unique(intervals, return_inverse=True)[1]
            duplicates = rows[
                candidates[
                    doc_id[candidates]
                    > arrays.min_by(window_ids, doc_id[candidates])[window_ids]
                ]
            ]
            repeats.nearest[duplicates] = np.minimum(
                repeats.nearest[duplicates], lookback
            )
            repeats.furthest[duplicates] = lookback
        return repeats

    def _cut(self, block: Texts, starts: np.ndarray, ends: np.ndarray) -> Columns:
        """Remove the spans and build the output columns. Starts and ends must both be ascending."""
        data, offsets = arrays.get_string_buffers(block.text)
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        for _ in range(3 * self.whole_characters):
            starts = starts - (
                ~arrays.IS_UTF8_START_BYTE[data[starts]]
                & (starts > offsets[doc_indices])
            )
            is_continuation = ~arrays.IS_UTF8_START_BYTE[data.take(ends, mode="clip")]
            ends = ends + (is_continuation & (ends < offsets[doc_indices + 1]))
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > ends[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        doc_indices = doc_indices[is_new_span]
        n_removed = arrays.sum_by(doc_indices, ends - starts, len(block.doc_id))
        remaining = data[~arrays.spans_to_mask(starts, ends, len(data))]
        span_offsets = np.searchsorted(starts, offsets)
        return {
            **block.other_columns(),
            "doc_id": block.doc_id,
            "n_bytes": np.diff(offsets),
            "n_removed": n_removed,
            "span_starts": arrays.to_list_array(
                starts - offsets[doc_indices], span_offsets
            ),
            "span_ends": arrays.to_list_array(
                ends - offsets[doc_indices], span_offsets
            ),
            "remaining": arrays.to_binary_array(
                remaining, offsets - arrays.lengths_to_offsets(n_removed)
            ),
        }


def _empty_repeats(count: int) -> _Repeats:
    return _Repeats(np.full(count, _NO_WINDOW, np.uint8), np.zeros(count, np.uint8))


def _propagate_repeats(
    suffixes: _Suffixes,
    key_indices: np.ndarray,
    min_doc_id: np.ndarray,
    repeats: _Repeats,
) -> _Repeats:
    """Copy each key's repeats to its first document; mark later occurrences as fully repeated."""
    in_later_doc = suffixes.doc_id > min_doc_id[key_indices]
    return _Repeats(
        np.where(in_later_doc, suffixes.nearest, repeats.nearest[key_indices]),
        np.where(in_later_doc, suffixes.furthest, repeats.furthest[key_indices]),
    )


def _hash_at(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    chunks = np.array_split(positions, len(positions) // _KEYS_PER_SORT + 1)
    return np.concatenate(
        [
            arrays.hash_spans(data, chunk, np.full(len(chunk), length))
            for chunk in chunks
        ]
    )
