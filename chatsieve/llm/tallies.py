"""Corpus-wide aggregates for each block's hashes: occurrence counts and first documents."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

from chatsieve.llm import arrays
from chatsieve.llm.parcels import Blocks, Parcels, assign_buckets


class Totals(NamedTuple):
    total: np.int64

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return each row's totals. ``hashes`` must match the block's ``count_hashes`` input."""
        return self.total[np.unique(hashes, return_inverse=True)[1]]


class FirstDocuments(NamedTuple):
    doc_id: np.int64

    def of(self, digests: np.ndarray) -> np.ndarray:
        """Return each row's smallest ``doc_id``. ``digests`` must match those the block sent."""
        return self.doc_id[deduplicate_digests(digests)[1]]


class _Counts(NamedTuple):
    fingerprint: np.uint32
    count: np.uint32


class _DigestOccurrences(NamedTuple):
    digest: np.uint64
    doc_id: np.int64


def count_hashes(
    blocks: Blocks, marked_hashes: Callable, buckets: int, *side_inputs: Parcels
) -> Parcels:
    """Count hashes across all blocks and return the ``Totals`` for each block's hashes.

    ``marked_hashes`` returns a block's hashes, followed by one boolean mask per counter. Only a
    32-bit fingerprint of each hash is shuffled with its bucket ID, so collisions can occasionally
    inflate a total. Totals are never undercounted and are consistent across blocks.
    """
    counts = blocks.send(
        partial(_count_in_block, marked_hashes, buckets), _Counts, *side_inputs
    )
    return counts.reply(_sum_counts, Totals)


def find_first_documents(blocks: Blocks, digests_of: Callable, buckets: int) -> Parcels:
    """Return the ``FirstDocuments`` for each block's digests.

    ``digests_of`` returns a block's 128-bit digests, as rows of two hashes, and their ``doc_id``.
    """
    occurrences = blocks.send(
        partial(_find_first_in_block, digests_of, buckets), _DigestOccurrences
    )
    return occurrences.reply(_merge_first_documents, FirstDocuments)


def deduplicate_digests(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct digest's first row index, in digest order, and the inverse indices."""
    keys = digests.astype(">u8", order="C").view("S16").ravel()
    return np.unique(keys, return_index=True, return_inverse=True)[1:]


def _count_in_block(marked_hashes: Callable, buckets: int, *records: tuple) -> tuple:
    hashes, *masks = marked_hashes(*records)
    distinct, inverse = np.unique(hashes, return_inverse=True)
    counts = np.column_stack(
        [np.bincount(inverse[mask], minlength=len(distinct)) for mask in masks]
    )
    return assign_buckets(distinct, buckets), _Counts(
        distinct.astype(np.uint32), counts
    )


def _sum_counts(counts: _Counts) -> Totals:
    inverse = np.unique(counts.fingerprint, return_inverse=True)[1]
    return Totals(
        np.column_stack(
            [arrays.sum_by(inverse, column)[inverse] for column in counts.count.T]
        )
    )


def _find_first_in_block(digests_of: Callable, buckets: int, block: tuple) -> tuple:
    digests, doc_id = digests_of(block)
    first_rows, inverse = deduplicate_digests(digests)
    occurrences = _DigestOccurrences(
        digests[first_rows], arrays.min_by(inverse, doc_id)
    )
    return assign_buckets(occurrences.digest[:, 0], buckets), occurrences


def _merge_first_documents(sightings: _DigestOccurrences) -> FirstDocuments:
    inverse = deduplicate_digests(sightings.digest)[1]
    return FirstDocuments(arrays.min_by(inverse, sightings.doc_id)[inverse])
