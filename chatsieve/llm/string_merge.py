"""Front coding and multiway merging of sorted runs with LCP-aware loser trees.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). Keys are the
rows of a byte matrix, and ``lcp`` holds the length of each key's longest common prefix (LCP) with
the previous key.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from chatsieve.llm import arrays

_LEVELS = 4
_LEAVES = 1 << _LEVELS
_SAMPLE_STEP = 16
_SAMPLES_PER_RANGE = 8
_EXHAUSTED = -1


def to_sortable_strings(keys: np.ndarray) -> np.ndarray:
    """Return the rows of a byte matrix as fixed-width strings that NumPy can sort."""
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel()


def common_prefix_lengths(keys: np.ndarray) -> np.ndarray:
    lcp = np.zeros(len(keys), np.int16)
    lcp[1:] = _find_first_mismatch(keys[1:], keys[:-1])
    return lcp


def front_encode(keys: np.ndarray, lcp: np.ndarray) -> pa.Array:
    """Return each key's suffix after its common prefix with the previous key."""
    width = keys.shape[1]
    suffixes = keys[np.arange(width, dtype=np.int16) >= lcp[:, None]]
    return arrays.to_binary_array(suffixes, arrays.lengths_to_offsets(width - lcp))


def front_decode(lcp: np.ndarray, suffixes: pa.Array, width: int) -> np.ndarray:
    data, offsets = arrays.get_string_buffers(suffixes)
    base_offsets = offsets[:-1] - lcp
    columns = np.empty((width, len(lcp)), np.uint8)
    for column in range(width):
        source_rows = np.flatnonzero(lcp <= column)
        run_lengths = np.diff(source_rows, append=len(lcp))
        columns[column] = np.repeat(
            data[base_offsets[source_rows] + column], run_lengths
        )
    return np.ascontiguousarray(columns.T)


def merge_runs(
    keys: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge runs of distinct, sorted keys. A run begins wherever ``lcp`` is 0.

    Returns the row indices of the distinct keys in sorted order, their LCP lengths, and the rank
    of each input row's key in that order.

    Sampled splitters partition the runs into many narrow ranges, each with its own trees, so that
    comparisons are vectorized across all trees. Each tree merges up to 16 runs, repeating until
    every range has a single run. Equal keys are deduplicated after each merge pass.
    """
    strings = to_sortable_strings(keys)
    splitters = np.sort(strings[::_SAMPLE_STEP])[::_SAMPLES_PER_RANGE]
    range_ids = np.searchsorted(splitters, strings)
    rows = np.argsort(range_ids, kind="stable")
    range_ids, ranks = range_ids[rows], np.argsort(rows)
    is_run_start = (lcp[rows] == 0) | (np.diff(rows, prepend=0) != 1)
    is_run_start[arrays.find_run_starts(range_ids)] = True
    lcp = np.where(is_run_start, 0, lcp[rows]).astype(np.int16)
    while True:
        starts = np.flatnonzero(is_run_start)
        runs_per_range = np.diff(
            arrays.find_run_starts(range_ids[starts]), append=len(starts)
        )
        if len(runs_per_range) == len(starts):
            break
        leaves = arrays.concat_ranges(0, runs_per_range) % _LEAVES
        order, lcp = _LoserTrees(keys[rows], lcp, starts, leaves).drain()
        is_distinct = lcp < keys.shape[1]
        merged_ranks = np.empty(len(rows), np.int64)
        merged_ranks[order] = np.cumsum(is_distinct) - 1
        is_run_start[starts[leaves > 0]] = False
        ranks, rows = merged_ranks[ranks], rows[order]
        rows, lcp, range_ids, is_run_start = (
            x[is_distinct] for x in (rows, lcp, range_ids, is_run_start)
        )
    lcp[starts[1:]] = _find_first_mismatch(
        keys[rows[starts[1:]]], keys[rows[starts[1:] - 1]]
    )
    return rows, lcp, ranks


class _LoserTrees:
    """Vectorized loser trees over consecutive runs; each run with leaf index 0 starts a new tree.

    A node stores the loser of its comparison and the loser's LCP with the winner. All LCPs on the
    last winner's path are therefore relative to the same key. The longer LCP wins without comparing
    bytes; on a tie, the byte comparison starts right after the common prefix.
    """

    def __init__(
        self, keys: np.ndarray, lcp: np.ndarray, starts: np.ndarray, leaves: np.ndarray
    ):
        num_keys, self.width = keys.shape
        padded = np.append(keys, np.zeros(self.width, np.uint8))
        self.bytes_from = sliding_window_view(padded, self.width)
        self.shared = np.append(lcp, np.int16(_EXHAUSTED))
        self.successor = np.arange(1, num_keys + 1)
        self.successor[starts - 1] = num_keys
        self.leaf = np.repeat(leaves + _LEAVES, np.diff(starts, append=num_keys))

        # Sort trees by descending size so that the active trees always form a prefix.
        tree_starts = starts[leaves == 0]
        sizes = np.diff(tree_starts, append=num_keys)
        size_order = np.argsort(-sizes)
        self.firsts = tree_starts[size_order]
        self.sizes = sizes[size_order]
        heads = np.full((len(tree_starts), _LEAVES), num_keys)
        heads[np.cumsum(leaves == 0) - 1, leaves] = starts
        winners = heads[size_order].ravel()
        winner_lcp = self.shared[winners]
        losers = np.empty_like(heads)
        loser_lcp = np.empty(heads.shape, np.int16)
        for level in reversed(range(_LEVELS)):
            winners, winner_lcp, *loser_state = self.play(
                winners[::2], winner_lcp[::2], winners[1::2], winner_lcp[1::2]
            )
            for nodes, values in zip((losers, loser_lcp), loser_state):
                nodes[:, 1 << level : 2 << level] = values.reshape(len(tree_starts), -1)
        self.winners, self.known = winners, winner_lcp
        self.losers = losers.ravel()
        self.loser_known = loser_lcp.ravel()

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each tree's sorted key indices and LCPs, in the positions its runs occupied."""
        order = np.empty(len(self.leaf), np.int64)
        lcp = np.empty(len(self.leaf), np.int16)
        winners = self.winners
        winner_lcp = self.known
        roots = _LEAVES * np.arange(len(self.sizes))
        for step, num_active in enumerate(
            np.searchsorted(-self.sizes, -np.arange(self.sizes[0]))
        ):
            winners = winners[:num_active]
            positions = self.firsts[:num_active] + step
            order[positions], lcp[positions] = winners, winner_lcp[:num_active]
            leaves = self.leaf[winners]
            winners = self.successor[winners]
            winner_lcp = self.shared[winners]
            for level in range(1, _LEVELS + 1):
                nodes = roots[:num_active] + (leaves >> level)
                winners, winner_lcp, self.losers[nodes], self.loser_known[nodes] = (
                    self.play(
                        winners, winner_lcp, self.losers[nodes], self.loser_known[nodes]
                    )
                )
        return order, lcp

    def play(
        self, a: np.ndarray, a_lcp: np.ndarray, b: np.ndarray, b_lcp: np.ndarray
    ) -> tuple:
        """Compare key pairs; return the winners, their LCPs, the losers and each pair's LCP."""
        a_wins = a_lcp > b_lcp
        pair_lcp = np.minimum(a_lcp, b_lcp)
        tied = np.flatnonzero((a_lcp == b_lcp) & (pair_lcp != _EXHAUSTED))
        prefix_len = pair_lcp[tied]
        a_suffix, b_suffix = (
            self.bytes_from[x[tied] * self.width + prefix_len] for x in (a, b)
        )
        suffix_lcp = _find_first_mismatch(a_suffix, b_suffix)
        mismatch_index = np.arange(len(tied)), np.minimum(suffix_lcp, self.width - 1)
        a_wins[tied] = a_suffix[mismatch_index] < b_suffix[mismatch_index]
        pair_lcp[tied] = np.minimum(prefix_len + suffix_lcp, self.width)
        return (
            np.where(a_wins, a, b),
            np.maximum(a_lcp, b_lcp),
            np.where(a_wins, b, a),
            pair_lcp,
        )


def _find_first_mismatch(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    differs = a != b
    first = differs.argmax(axis=1)
    return np.where(differs[np.arange(len(first)), first], first, a.shape[1])
