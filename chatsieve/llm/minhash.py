"""Shingling, MinHash signatures, and an inverted-index similarity join within a tile."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from chatsieve.llm import arrays
from chatsieve.llm.parcels import CHUNK_BYTES

_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class MinHash:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent / 100``.

    The false negative rate for a pair exactly at the threshold is at most ``miss_rate``.
    """

    percent: int = 75
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6

    @cached_property
    def min_collisions(self) -> int:
        """The highest collision threshold whose binomial tail stays within ``miss_rate``."""
        n, p = self.coordinates, self.percent / 100
        tails = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(sum(tail <= self.miss_rate for tail in tails), 1)

    @property
    def prefix_length(self) -> int:
        """The prefix length that guarantees a collision for any pair meeting ``min_collisions``."""
        return self.coordinates - self.min_collisions + 1

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles."""
        for rows in arrays.iter_chunk_slices(
            arrays.get_string_buffers(texts)[1], CHUNK_BYTES
        ):
            data, offsets = arrays.get_string_buffers(texts[rows])
            words = arrays.find_word_spans(data, offsets)
            hashes = arrays.hash_spans(
                arrays.ascii_lower(data), words.starts, words.lengths
            )
            window_starts, window_hashes = arrays.hash_windows(
                hashes, words.owners, range(self.shingle_words)
            )
            shingles_by_text = np.split(
                window_hashes, np.searchsorted(window_starts, words.offsets[1:-1])
            )
            for shingles, start, count in zip(
                shingles_by_text, words.offsets, words.counts
            ):
                if 0 < count < self.shingle_words:
                    word_hashes = hashes[start : start + count]
                    shingles = arrays.hash_windows(
                        word_hashes, np.zeros(count), range(count)
                    )[1]
                yield arrays.distinct(shingles)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum shingle under each coordinate's permutation, or zeros if empty.

        Each value is the full shingle hash, so unrelated documents do not collide by chance.
        """
        min_shingles = shingles[:0]
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            candidates = np.append(
                min_shingles, shingles[start : start + _SHINGLES_PER_STEP]
            )
            min_shingles = candidates[
                (self._factors * (candidates.astype(np.uint32) | 1)).argmin(axis=1)
            ]
        return np.resize(min_shingles, self.coordinates)

    def link(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return the smallest ``root`` in each row's connected component within the tile.

        Candidates are verified in descending order of collisions, skipping those already in the
        row's component, so a cluster of near-duplicates needs about one set comparison per member.
        """
        roots = tile["root"].to_numpy().copy()
        data, offsets = arrays.get_string_buffers(tile["shingles"])
        shingles = data.view(np.uint64)
        starts = offsets // 8
        sizes = np.diff(offsets) // 8
        for row, candidates in self._retained_pairs(tile, roots):
            row_shingles = shingles[starts[row] : starts[row + 1]]
            batch_size = 1
            while len(candidates := candidates[roots[candidates] != roots[row]]):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = 8 * batch_size
                batch_shingles = shingles[
                    arrays.concat_ranges(starts[batch], sizes[batch])
                ]
                is_shared = (
                    row_shingles[np.searchsorted(row_shingles[:-1], batch_shingles)]
                    == batch_shingles
                )
                overlap = arrays.count_per_segment(
                    is_shared, arrays.lengths_to_offsets(sizes[batch])
                )
                is_similar = 100 * overlap >= self.percent * (
                    sizes[batch] + len(row_shingles) - overlap
                )
                if is_similar.any():
                    roots_to_merge = roots[np.append(batch[is_similar], row)]
                    roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return roots

    def _retained_pairs(
        self, tile: pa.RecordBatch, roots: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each ``probes`` row with the earlier ``posted`` rows that meet ``min_collisions``.

        Only the posting lists in the row's prefix are scanned and counted. Collisions on the other
        coordinates are counted by comparing the candidates' signatures, avoiding an index lookup.
        """
        num_rows = len(tile)
        signatures = (
            arrays.get_string_buffers(tile["signature"])[0]
            .view(np.uint32)
            .reshape(num_rows, -1)
        )
        is_probe = np.asarray(tile["probes"])
        is_posted = np.asarray(tile["posted"])
        # Pack each posting (coordinate, value, row) into an integer; sort to get the inverted index.
        list_keys = (np.arange(self.coordinates) << 32 | signatures) * num_rows
        postings = np.sort(
            (list_keys + np.arange(num_rows)[:, None])[is_posted], axis=None
        )
        posted_rows = postings % num_rows
        for row in np.flatnonzero(is_probe[1:]) + 1:
            prefix = tile["coordinates"][row].values.to_numpy()
            list_starts = np.searchsorted(postings, list_keys[row, prefix])
            earlier_counts = (
                np.searchsorted(postings, list_keys[row, prefix] + row) - list_starts
            )
            prefix_collisions = np.bincount(
                posted_rows[arrays.concat_ranges(list_starts, earlier_counts)],
                minlength=row,
            )
            candidates = np.flatnonzero(
                (prefix_collisions > 0) & (roots[:row] != roots[row])
            )
            suffix_mask = np.ones(self.coordinates, bool)
            suffix_mask[prefix] = False
            collisions = prefix_collisions[candidates] + (
                (signatures[candidates] == signatures[row]) & suffix_mask
            ).sum(axis=1)
            order = np.argsort(-collisions, kind="stable")
            yield row, candidates[order[collisions[order] >= self.min_collisions]]

    @cached_property
    def _factors(self) -> np.ndarray:
        return (
            arrays.mix64(np.arange(1, self.coordinates + 1)).astype(np.uint32)[:, None]
            | 1
        )
