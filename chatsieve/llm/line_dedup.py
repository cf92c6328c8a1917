"""Line-level deduplication by exact match and edit distance.

Near-duplicates are found with Pass-Join (Li, Deng, Wang and Feng, 2011). Each line is indexed under
``max_edits + 1`` segments. At least one segment survives ``max_edits`` edits, so a near-duplicate
can find the line by probing with a few substrings whose positions depend on the two line lengths.
Exact duplicates are resolved first, and a line's text is shuffled only if it shares a join key with
another line. Skewed keys are subdivided further, as described in ``segments``.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm import arrays
from chatsieve.llm.corpus import select_utf8_texts, with_passthrough_schema
from chatsieve.llm.edit_distance import is_within_edit_distance
from chatsieve.llm.parcels import (
    Blocks,
    Columns,
    Parcels,
    Texts,
    get_block_bytes,
    map_tiles,
)
from chatsieve.llm.segments import (
    DEFERRED_SCHEMA,
    LINE_WEIGHT_BYTES,
    defer_skewed_keys,
    enumerate_shifts,
    subdivide_deferred,
)
from chatsieve.llm.tallies import (
    FirstDocuments,
    Totals,
    deduplicate_digests,
    find_first_documents,
    count_hashes,
)
from chatsieve.plans.scratch import table_and_measure

_PAIRS_PER_STEP = 500_000
_ENTRIES_SCHEMA = (
    "key bigint, indexed boolean, choice int, index_slices int, probe_slices int,"
    " doc_id bigint, address bigint, line int, text string"
)
_OUTCOMES_SCHEMA = f"address bigint, line int, deferred {DEFERRED_SCHEMA}"
_RESULT_SCHEMA = "doc_id bigint, n_lines bigint, n_exact_copies bigint, n_near_copies bigint, text string"


class _Probes(NamedTuple):
    """Substring keys that a ``line`` uses to probe for lines of a given ``length``.

    ``indexed`` marks the line's own segments, which also serve as its index keys.
    """

    key: np.uint64
    indexed: np.bool_
    line: np.int64
    length: np.int64
    choice: np.int32


class _NearDuplicateLines(NamedTuple):
    """Indices of near-duplicate lines within their block."""

    line: np.int32


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus from each document's ``text``.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. A line is removed,
    with its line feed, if it equals an earlier line, or if both have at least ``min_chars`` code
    points and an edit distance of at most ``max_edits``. Comparisons use the original input, so the
    earlier line may also be removed. Lines with no words are always kept, so null, empty and blank
    texts have no lines removed. Also returns ``n_lines`` (lines containing a word),
    ``n_exact_copies``, ``n_near_copies``, and the ``carry`` columns, passed through to avoid a join.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    texts = select_utf8_texts(docs, *carry)
    blocks = Blocks.of(texts)
    join = _SegmentJoin(max_edits, min_chars, get_block_bytes(docs.sparkSession))
    first_docs = find_first_documents(
        blocks, _get_line_digests, blocks.buckets(per_block=0.25)
    ).stored()
    key_counts = count_hashes(blocks, join.marked_keys, blocks.buckets(), first_docs)
    entries = blocks.to_frame(join.entries, _ENTRIES_SCHEMA, first_docs, key_counts)
    near_duplicates = Parcels.from_frame(
        _find_near_duplicate_lines(entries, join), _NearDuplicateLines
    )
    return blocks.to_frame(
        _rewrite_block,
        with_passthrough_schema(_RESULT_SCHEMA, texts),
        first_docs,
        near_duplicates,
    )


def _find_near_duplicate_lines(entries: DataFrame, join: "_SegmentJoin") -> DataFrame:
    """Return the ``address`` and ``line`` of each line within ``max_edits`` of an earlier one."""
    entries = entries.withColumn("core", F.col("text"))
    match_dfs = []
    while True:
        tiles = _tile_skewed_keys(defer_skewed_keys(entries, join.max_edits))
        outcomes, metrics = table_and_measure(
            map_tiles(tiles, ["doc_id", "line"], join.match, _OUTCOMES_SCHEMA),
            left=F.count("deferred"),
        )
        match_dfs.append(outcomes.filter("deferred IS NULL").select("address", "line"))
        if not metrics["left"]:
            return reduce(DataFrame.union, match_dfs).distinct()
        deferred = outcomes.filter("deferred IS NOT NULL").select(
            "address", "line", "deferred.*"
        )
        entries = subdivide_deferred(deferred, join.max_edits)


def _tile_skewed_keys(entries: DataFrame) -> DataFrame:
    """Salt skewed keys into one tile per combination of index slice and probe slice."""
    index_salt = F.pmod(F.hash("doc_id", "line"), F.col("index_slices"))
    probe_salt = F.pmod(F.hash("doc_id", "line"), F.col("probe_slices"))

    def build_tile_keys(slice_count_col: str, position_fn: Callable) -> Column:
        salts = F.sequence(F.lit(0), F.col(slice_count_col) - 1)
        tile_keys = F.transform(salts, lambda salt: F.struct("key", *position_fn(salt)))
        return tile_keys.cast("array<struct<key: bigint, row: int, column: int>>")

    probe_tiles = build_tile_keys("index_slices", lambda salt: (salt, probe_salt))
    all_tiles = F.array_union(
        probe_tiles, build_tile_keys("probe_slices", lambda salt: (index_salt, salt))
    )
    tiled = entries.withColumn(
        "tile", F.explode(F.when(F.col("indexed"), all_tiles).otherwise(probe_tiles))
    )
    return tiled.select(
        "tile",
        (F.col("indexed") & (F.col("tile.row") == index_salt)).alias("indexed"),
        (F.col("tile.column") == probe_salt).alias("probes"),
        "doc_id",
        "address",
        "line",
        "text",
        "deferred",
    )


@dataclass(frozen=True)
class _SegmentJoin:
    max_edits: int
    min_chars: int
    tile_bytes: int

    def marked_keys(
        self, block: Texts, firsts: FirstDocuments
    ) -> tuple[np.ndarray, ...]:
        probes = self._probes(block, *_find_first_occurrences(block, firsts))
        return probes.key, probes.indexed, np.ones(len(probes.key), bool)

    def entries(
        self, block: Texts, firsts: FirstDocuments, key_counts: Totals
    ) -> Columns:
        """Emit a row per line and join key, for repeated keys with at least one indexed line."""
        lines, is_first = _find_first_occurrences(block, firsts)
        keys, indexed, line_indices, lengths, choices = self._probes(
            block, lines, is_first
        )
        totals = key_counts.of(keys).reshape(-1, 2)
        has_candidates = (totals[:, 0] > 0) & (totals[:, 1] > 1)
        lines_per_slice = np.maximum(
            self.tile_bytes // (lengths[has_candidates] + LINE_WEIGHT_BYTES), 1
        )
        slice_counts = -(-totals[has_candidates] // lines_per_slice[:, None])
        line_indices = line_indices[has_candidates]
        bounds = np.column_stack([lines.starts, lines.starts + lines.lengths])
        gaps_and_lines = arrays.to_binary_array(
            arrays.get_string_buffers(block.text)[0], np.append(0, bounds)
        )
        return {
            "key": keys[has_candidates].view(np.int64),
            "indexed": indexed[has_candidates],
            "choice": choices[has_candidates],
            "index_slices": slice_counts[:, 0],
            "probe_slices": slice_counts[:, 1],
            "doc_id": block.doc_id[lines.owners[line_indices]],
            "line": line_indices,
            "text": gaps_and_lines.take(2 * line_indices + 1),
        }

    def match(self, tiles: pa.RecordBatch) -> Columns:
        """Return lines within ``max_edits`` of an earlier line in their tile, plus deferred rows.

        The search for each line stops at its first match, so a cluster of near-duplicates needs
        about one edit distance check per member.
        """
        texts = tiles["text"].to_pylist()
        is_duplicate = np.zeros(len(texts), bool)
        for later, earlier in self._candidates(
            tiles, _compute_parity_signatures(texts)
        ):
            starts = arrays.find_run_starts(later)
            for row, candidates in zip(later[starts], np.split(earlier, starts[1:])):
                # A periodic line can be paired with itself; all other lines here differ in text.
                candidate_texts = (
                    texts[candidate]
                    for candidate in candidates
                    if texts[candidate] != texts[row]
                )
                matches = (
                    is_within_edit_distance(texts[row], other, self.max_edits)
                    for other in candidate_texts
                )
                is_duplicate[row] = is_duplicate[row] or any(matches)
        output_mask = is_duplicate | tiles["deferred"].is_valid().to_numpy(
            zero_copy_only=False
        )
        return {
            name: tiles[name].filter(output_mask)
            for name in ("address", "line", "deferred")
        }

    def _candidates(
        self, tiles: pa.RecordBatch, parities: np.ndarray
    ) -> Iterator[tuple]:
        """Yield sorted batches of (later, earlier) row pairs that pass the parity filter."""
        tile_ids = tiles["tile"].to_numpy()
        index_rows = np.flatnonzero(tiles["indexed"])
        probe_rows = np.flatnonzero(tiles["probes"])
        starts = np.searchsorted(tile_ids[index_rows], tile_ids[probe_rows])
        counts = (
            np.searchsorted(tile_ids[index_rows], tile_ids[probe_rows], "right")
            - starts
        )
        for chunk in arrays.iter_chunk_slices(
            arrays.lengths_to_offsets(counts), _PAIRS_PER_STEP
        ):
            a = np.repeat(probe_rows[chunk], counts[chunk])
            b = index_rows[arrays.concat_ranges(starts[chunk], counts[chunk])]
            for flips_per_edit, bits in zip((2, 4), parities):
                within_bound = (
                    np.bitwise_count(bits[a] ^ bits[b])
                    <= flips_per_edit * self.max_edits
                )
                a, b = a[within_bound], b[within_bound]
            pairs = arrays.distinct((np.maximum(a, b) << 32 | np.minimum(a, b))[a != b])
            yield pairs >> 32, pairs & 0xFFFFFFFF

    def _probes(
        self, block: Texts, lines: arrays.Spans, is_first: np.ndarray
    ) -> _Probes:
        """Build probes for first occurrences. Segments are split by code point, hashed as bytes."""
        data = arrays.get_string_buffers(block.text)[0]
        continuation_offsets = np.flatnonzero(~arrays.IS_UTF8_START_BYTE.take(data))
        characters_before = continuation_offsets - np.arange(len(continuation_offsets))
        byte_bounds = lines.starts, lines.starts + lines.lengths
        starts, ends = (
            bound - np.searchsorted(continuation_offsets, bound)
            for bound in byte_bounds
        )
        num_segments = self.max_edits + 1
        probe_batches = []
        for choice, (length_diff, segment, shift) in enumerate(
            enumerate_shifts(self.max_edits)
        ):
            line_indices = np.flatnonzero(
                is_first & (ends - starts - length_diff >= self.min_chars)
            )
            length = (ends - starts)[line_indices] - length_diff
            char_bounds = (
                starts[line_indices] + shift + n * length // num_segments
                for n in (segment, segment + 1)
            )
            byte_starts, byte_ends = (
                c + np.searchsorted(characters_before, c, "right") for c in char_bounds
            )
            substring_hashes = arrays.hash_spans(
                data, byte_starts, byte_ends - byte_starts
            )
            keys = arrays.combine(substring_hashes, length * num_segments + segment)
            indexed = np.full(len(line_indices), length_diff == shift == 0)
            probe_batches.append(
                (
                    keys,
                    indexed,
                    line_indices,
                    length,
                    np.full(len(line_indices), choice, np.int32),
                )
            )
        return _Probes(*map(np.concatenate, zip(*probe_batches)))


def _compute_parity_signatures(texts: list[str]) -> np.ndarray:
    """Return two 64-bit signatures per text: count parities of hashed characters and bigrams."""
    parities = np.empty((2, len(texts)), np.uint64)
    for row, text in enumerate(texts):
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        bigram_hashes = (
            code_points[1:] * np.uint32(65599) + code_points[:-1]
        ) * np.uint32(0x9E3779B1) >> 26
        parities[:, row] = [
            np.bitwise_xor.reduce(np.uint64(1) << x)
            for x in (code_points % 61, bigram_hashes)
        ]
    return parities


def _hash_lines(block: Texts) -> tuple[arrays.Spans, np.ndarray]:
    data, offsets = arrays.get_string_buffers(block.text)
    lines = arrays.find_line_spans(data, offsets)
    digest_halves = [
        arrays.hash_spans(data, lines.starts, lines.lengths, seed) for seed in (1, 2)
    ]
    return lines, np.column_stack(digest_halves)


def _get_line_digests(block: Texts) -> tuple[np.ndarray, np.ndarray]:
    lines, digests = _hash_lines(block)
    return digests, block.doc_id[lines.owners]


def _find_first_occurrences(
    block: Texts, firsts: FirstDocuments
) -> tuple[arrays.Spans, np.ndarray]:
    """Return the block's line spans and a mask of the first occurrences in the corpus."""
    lines, digests = _hash_lines(block)
    first_in_block = deduplicate_digests(digests)[0]
    is_first = np.zeros(len(digests), bool)
    is_first[first_in_block] = (
        block.doc_id[lines.owners[first_in_block]] == firsts.doc_id
    )
    return lines, is_first


def _rewrite_block(
    block: Texts, firsts: FirstDocuments, near: _NearDuplicateLines
) -> Columns:
    data, offsets = arrays.get_string_buffers(block.text)
    lines, is_first = _find_first_occurrences(block, firsts)
    is_duplicate = ~is_first
    is_duplicate[near.line] = True
    starts = lines.starts[is_duplicate]
    doc_indices = lines.owners[is_duplicate]
    ends = np.minimum(
        starts + lines.lengths[is_duplicate] + 1, offsets[doc_indices + 1]
    )
    removed_offsets = arrays.lengths_to_offsets(
        arrays.sum_by(doc_indices, ends - starts, len(block.doc_id))
    )
    remaining_data = data[~arrays.spans_to_mask(starts, ends, len(data))]
    return {
        **block.other_columns(),
        "doc_id": block.doc_id,
        "n_lines": lines.counts,
        "n_exact_copies": arrays.count_per_segment(~is_first, lines.offsets),
        "n_near_copies": arrays.count_per_segment(
            is_duplicate & is_first, lines.offsets
        ),
        "text": arrays.to_binary_array(remaining_data, offsets - removed_offsets),
    }
