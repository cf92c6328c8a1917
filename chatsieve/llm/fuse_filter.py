"""Binary fuse filters (Graf and Lemire, 2022): static sets of 64-bit keys at about 9 bits per key.

Each key maps to one cell in each of three consecutive segments, and the XOR of those cells equals
its 8-bit fingerprint. There are no false negatives, and the false positive rate is 1/256.
"""

from itertools import count
from math import ceil, floor, log
from typing import NamedTuple

import numpy as np

from chatsieve.llm.arrays import mix64


class FuseFilter(NamedTuple):
    seed: int
    segment: int
    cells: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build the filter, retrying with the next seed in the rare case that peeling fails."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        segment_length = 1 << min(floor(log(size, 3.33) + 2.25), 18)
        capacity = size * max(1.125, 0.875 + 0.25 * log(1e6) / log(size))
        cells = np.zeros(
            max(ceil(capacity / segment_length), 3) * segment_length, np.uint8
        )
        for seed in count():
            cell_indices, fingerprints = _compute_cells_and_fingerprints(
                keys, seed, segment_length, len(cells)
            )
            layers = _peel(cell_indices, len(cells))
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                break
        for peeled, assigned_cells in reversed(layers):
            cells[assigned_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                cells[cell_indices[:, peeled]]
            )
        return cls(seed, segment_length, cells.tobytes())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        cell_indices, fingerprints = _compute_cells_and_fingerprints(
            keys, self.seed, self.segment, len(self.cells)
        )
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.cells, np.uint8)[cell_indices])
            == fingerprints
        )


def _compute_cells_and_fingerprints(
    keys: np.ndarray, seed: int, segment_length: int, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' cell indices, with shape ``(3, len(keys))``, and their fingerprints."""
    hashes = mix64(keys.astype(np.uint64) + mix64(np.array([seed + 1])))
    first = (hashes % np.uint64(num_cells - 2 * segment_length)).astype(np.int64)
    rehashed = mix64(hashes).astype(np.int64)
    second = (first + segment_length) ^ (rehashed >> 8 & segment_length - 1)
    third = (first + 2 * segment_length) ^ (rehashed >> 32 & segment_length - 1)
    return np.stack([first, second, third]), rehashed.astype(np.uint8)


def _peel(
    cell_indices: np.ndarray, num_cells: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Peel keys into layers, assigning each a cell no other key in that or a later layer uses."""
    degrees = np.bincount(cell_indices.ravel(), minlength=num_cells)
    key_index_sums = np.zeros(num_cells, np.int64)
    np.add.at(
        key_index_sums,
        cell_indices.ravel(),
        np.tile(np.arange(cell_indices.shape[1]), 3),
    )
    layers = []
    singleton_cells = np.flatnonzero(degrees == 1)
    while len(singleton_cells):
        peeled, first_indices = np.unique(
            key_index_sums[singleton_cells], return_index=True
        )
        layers.append((peeled, singleton_cells[first_indices]))
        affected_cells = cell_indices[:, peeled].ravel()
        np.subtract.at(degrees, affected_cells, 1)
        np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, 3))
        singleton_cells = affected_cells[degrees[affected_cells] == 1]
    return layers
