"""A toxicity classifier: logistic regression trained by FTRL-proximal (McMahan et al., 2013).

Features are hashed words, word n-grams and skip-grams. Each has its own learning rate, and the L1
penalty keeps most weights at exactly zero, so the model is small. Training covers all labelled
documents and all their features by iterative parameter mixing: every block resumes from the shared
state and trains on its own documents. The blocks' accumulator updates are then summed and their
weights averaged. Accumulators below the L1 threshold stay in the state, whose size is bounded by
the hash space.

The state is a table that only executors read and write. The driver collects only the final
nonzero weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, pairwise
from math import ceil, tanh
from mmap import mmap
from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm import arrays
from chatsieve.llm.corpus import select_labels, select_utf8_texts
from chatsieve.llm.parcels import (
    CHUNK_BYTES,
    Blocks,
    Columns,
    Parcels,
    Texts,
    map_texts,
    small_batches,
)
from chatsieve.plans.lookups import Lookup

HASH_BITS = 23
# Reserve the lower half of the indices for words, so the far more numerous phrases cannot collide with them.
_PHRASE_INDEX_OFFSET = 1 << HASH_BITS
INTERCEPT_INDEX = 2 << HASH_BITS
_NUM_PHRASE_FEATURES = INTERCEPT_INDEX + 1 - _PHRASE_INDEX_OFFSET

# A block emits one delta per distinct feature, so larger blocks shuffle less per byte of text.
_JOINED_BLOCKS = 8
# A task unpacks a whole page at once, and the hash space has the same size for any corpus.
_MAX_PAGE_WIDTH = 1 << 17
_LONG_GAP = 0xFFFF
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))
_SEPARATORS = ~arrays.build_byte_lookup(
    (ascii_lowercase + digits).encode() + bytes(range(128, 256))
)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters.

    A feature's learning rate is ``alpha / (beta + sqrt(its summed squared gradients))``.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    mixing_steps: int = 5
    passes_per_step: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (self.absorbed(z) - z) / self.inertia(n)

    def absorbed(self, z: np.ndarray) -> np.ndarray:
        """Clip the accumulator ``z`` to ``[-l1, l1]``, the part removed by soft thresholding."""
        return np.minimum(np.maximum(z, -self.l1), self.l1)

    def inertia(self, n: np.ndarray) -> np.ndarray:
        """Return the inverse learning rate plus ``l2``: the change in ``z`` per unit of weight."""
        return (self.beta + np.sqrt(n)) / self.alpha + self.l2


@dataclass(frozen=True)
class ToxicityModel:
    """Ascending ``features`` and their nonzero ``weights``; size is bounded by the hash space."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``score`` in [0, 1] and ``predicted`` (1 if >= 0.5).

        Empty and null texts are scored using only the intercept.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.features, self.weights)
        )
        scores = map_texts(
            select_utf8_texts(docs), partial(_score, broadcast_model), "score double"
        )
        return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


class _StatePage(NamedTuple):
    """The state of a feature range starting at ``first``. An empty page holds a single zero."""

    first: np.int64
    content: np.uint8

    def values(self, width: int) -> np.ndarray:
        """Return each feature's state packed as ``z + n * 1j``, so one memory access reads both."""
        if len(self.content) == 1:
            return np.zeros(width, np.complex64)
        return self.content.view(np.complex64)


class _StateDelta(NamedTuple):
    """A block's update for a feature: document frequency, accumulator deltas and final weight."""

    feature: np.uint32
    documents: np.uint32
    absorbed: np.float32
    n: np.float32
    weight: np.float32


class _Example(NamedTuple):
    """A document's distinct features. ``phrases`` are delta-encoded from the phrase offset."""

    words: np.ndarray
    phrases: np.ndarray


def train_toxicity(
    docs: DataFrame, labels: DataFrame, ftrl: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from the texts of all labelled documents.

    Null labels are ignored, and conflicting labels resolve to toxic. With no labels, all scores are
    0.5. The model does not depend on how the rows are partitioned.
    """
    label_lookup = Lookup.of(select_labels(labels, "toxic"))
    labelled = select_utf8_texts(docs).join(label_lookup.join_side, "doc_id")
    blocks = Blocks.dealt(labelled, _JOINED_BLOCKS)
    width = min(INTERCEPT_INDEX // blocks.buckets(per_block=2) + 1, _MAX_PAGE_WIDTH)
    state = _init_state(docs.sparkSession, width)
    num_blocks = ceil(blocks.fill / _JOINED_BLOCKS)
    groups = _partition_by_wave(blocks, num_blocks)
    blocks.discard()
    for seed, (first, last) in enumerate(_wave_ranges(num_blocks, ftrl.mixing_steps)):
        wave_blocks = Parcels.side_by_side(
            *(groups[start] for start in groups if first <= start <= last)
        )
        # Blocks read a copy of the state; deltas are shuffled to its buckets, which stay in place.
        train_block = partial(_learn, ftrl, width, seed)
        shared_state = state.shared()
        deltas = wave_blocks.send_gradually(
            train_block, _StateDelta, shared_state, readings=2, tasks=wave_blocks.tasks
        )
        with small_batches(docs.sparkSession):
            mixed_state = state.reduce(partial(_mix, ftrl, width), _StatePage, deltas)
        shared_state.discard()
        state.discard()
        state = mixed_state
    for group in groups.values():
        group.discard()
    weights_df = state.to_frame(
        partial(_nonzero_weights, ftrl, width), "feature bigint, weight double"
    )
    weights_table = weights_df.toArrow().sort_by("feature")
    state.discard()
    return ToxicityModel(
        weights_table["feature"].to_numpy(), weights_table["weight"].to_numpy()
    )


def _init_state(spark: SparkSession, width: int) -> Parcels:
    """Create one empty state page per ``width`` features, addressed by page ID."""
    page_ids = spark.range(INTERCEPT_INDEX // width + 1)
    pages = page_ids.selectExpr(
        "id AS address", f"id * {width} AS first", "0 AS content"
    )
    return Parcels.from_frame(pages, _StatePage).stored()


def _partition_by_wave(blocks: Blocks, count: int) -> dict[int, Parcels]:
    """Group blocks into the first step's waves, keyed by first block, with one task per block.

    Later steps union these groups, so they do not shuffle any text.
    """
    groups = {}
    for first, last in _wave_ranges(count, steps=1):
        wave_blocks = replace(
            blocks, rows=blocks.rows.filter(F.col("address").between(first, last))
        )
        groups[first] = wave_blocks.spread(tasks=last - first + 1)
    return groups


def _wave_ranges(num_blocks: int, steps: int) -> Iterator[tuple[int, int]]:
    """Yield inclusive ranges of blocks that train in parallel. Each step covers every block once.

    From an empty state, all blocks would make the same early errors, and their summed gradients
    would overwhelm the signal. The first step therefore warms up: it starts with one block and
    doubles the number of processed blocks with each wave.
    """
    for step in range(steps):
        first = 0
        while first < num_blocks:
            end = num_blocks if step else min(max(2 * first, 1), num_blocks)
            yield first, end - 1
            first = end


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, arrays.Spans]:
    """Return the features starting at each word, one row per n-gram pattern, and the word spans.

    Positions where a pattern runs past the end of its text are padded with the intercept index.
    """
    data, offsets = arrays.get_string_buffers(
        pc.utf8_lower(texts.cast(pa.large_string()))
    )
    words = arrays.find_word_spans(data, offsets, _SEPARATORS)
    hashes = arrays.hash_spans(data, words.starts, words.lengths)
    features = np.zeros((len(_NGRAM_OFFSETS), len(hashes)), np.uint32)
    for row, pattern in zip(features, _NGRAM_OFFSETS):
        ngram_hashes = arrays.hash_all_windows(hashes, pattern)
        row[: len(ngram_hashes)] = ngram_hashes >> np.uint64(64 - HASH_BITS)
        row += _PHRASE_INDEX_OFFSET * (len(pattern) > 1)
        pad_lengths = np.minimum(words.counts, pattern[-1])
        row[arrays.concat_ranges(words.offsets[1:] - pad_lengths, pad_lengths)] = (
            INTERCEPT_INDEX
        )
    return features, words


def _distinct_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sorted distinct words and phrases. The intercept is the last phrase."""
    for rows in arrays.iter_chunk_slices(
        arrays.get_string_buffers(texts)[1], CHUNK_BYTES
    ):
        features, words = _extract_features(texts[rows])
        for start, end in pairwise(words.offsets.tolist()):
            doc_features = (
                features[:, start:end].flatten()
                if start < end
                else np.uint32([INTERCEPT_INDEX])
            )
            doc_features.sort()
            is_first = np.ones(len(doc_features), bool)
            np.not_equal(doc_features[1:], doc_features[:-1], out=is_first[1:])
            doc_features = doc_features[is_first]
            num_distinct_words = np.count_nonzero(is_first[: end - start])
            yield doc_features[:num_distinct_words], doc_features[num_distinct_words:]


def _delta_encode(features: np.ndarray) -> np.ndarray:
    """Delta-encode ascending features as 16-bit gaps, unless there are too few to save space.

    ``_LONG_GAP`` is a continuation marker: it encodes no feature and only adds to the next gap. If
    any is present, an extra one is appended as a flag.
    """
    if len(features) <= INTERCEPT_INDEX // _LONG_GAP:
        return features.copy()
    gaps = features.copy()
    gaps[1:] -= features[:-1]
    if gaps.max() < _LONG_GAP:
        return gaps.astype(np.uint16)
    marker_counts = gaps // _LONG_GAP
    ends = (marker_counts + 1).cumsum(dtype=np.intp)
    encoded = np.full(ends[-1] + 1, _LONG_GAP, np.uint16)
    encoded[ends - 1] = gaps - marker_counts * _LONG_GAP
    return encoded


def _delta_decode(encoded: np.ndarray) -> np.ndarray:
    if encoded.itemsize > 2:
        return encoded.astype(np.intp)
    sums = np.add.accumulate(encoded, dtype=np.intp)
    return sums[encoded != _LONG_GAP] if encoded[-1] == _LONG_GAP else sums


def _build_examples(
    doc_features: list[tuple[np.ndarray, np.ndarray]],
) -> Iterator[_Example]:
    """Pack examples into an anonymous mmap, which is released to the OS when they are freed.

    Workers outlive their tasks and would otherwise retain the heap memory of many small arrays.
    """
    rows = [
        row
        for words, phrases in doc_features
        for row in (words, _delta_encode(phrases - _PHRASE_INDEX_OFFSET))
    ]
    offsets = arrays.lengths_to_offsets([row.nbytes for row in rows]).tolist()
    buffer = np.frombuffer(mmap(-1, offsets[-1]), np.uint8)
    np.concatenate([row.view(np.uint8) for row in rows], out=buffer)
    views = [
        np.ndarray(len(row), row.dtype, buffer, offset)
        for row, offset in zip(rows, offsets)
    ]
    return map(_Example, views[::2], views[1::2])


def _read_block(
    batches: Iterator[Texts], width: int
) -> tuple[list[_Example], list[bool], np.ndarray, list[bytes]]:
    """Return a block's examples and labels, ordered by ``doc_id``. No text is retained.

    Also returns the block's sorted word features and each page's document frequencies, stored
    compressed in the narrowest dtype that can hold the number of documents.
    """
    doc_ids, examples, labels = [], [], []
    doc_freqs = np.zeros(INTERCEPT_INDEX + 1, np.uint8)
    for batch in batches:
        doc_ids.append(batch.doc_id)
        labels += batch.other_columns()["label"].to_pylist()
        doc_features = list(_distinct_features(batch.text))
        examples += _build_examples(doc_features)
        doc_freqs = doc_freqs.astype(np.min_scalar_type(len(examples)), copy=False)
        np.add.at(
            doc_freqs,
            np.concatenate([*chain(*doc_features)], dtype=np.intp),
            doc_freqs.dtype.type(1),
        )
    pages = np.split(doc_freqs, range(width, len(doc_freqs), width))
    compressed_freqs = [zstandard.compress(page, 1) for page in pages]
    order = np.argsort(np.concatenate(doc_ids))
    words = np.flatnonzero(doc_freqs[:_PHRASE_INDEX_OFFSET])
    return (
        [examples[row] for row in order],
        [labels[row] for row in order],
        words,
        compressed_freqs,
    )


def _reindex_words(examples: list[_Example], words: np.ndarray) -> None:
    """Replace each example's word features in place with their indices in the block's state."""
    state_indices = np.empty(_PHRASE_INDEX_OFFSET, np.uint32)
    state_indices[words] = _state_indices(words, words)
    for example in examples:
        example.words[:] = state_indices.take(example.words)


def _state_indices(features: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Map ascending features to their indices in a block's state.

    A block contains nearly all phrase features but few word features. The state therefore stores
    all phrases densely, followed by only the ``words`` that occur in the block.
    """
    indices = features - _PHRASE_INDEX_OFFSET
    num_words = np.searchsorted(features, _PHRASE_INDEX_OFFSET)
    indices[:num_words] = _NUM_PHRASE_FEATURES + np.searchsorted(
        words, features[:num_words]
    )
    return indices


def _learn(
    ftrl: FtrlConfig,
    width: int,
    seed: int,
    turns: Iterator[Iterator[Texts | _StatePage]],
) -> Iterator[tuple[int, _StateDelta]]:
    """Train on one block and yield the ID and state delta of each page containing its features.

    ``turns`` yields the texts and then the state pages twice: once to initialize the local state
    and once to compute the deltas. The block keeps a single copy of the state, covering only the
    phrases and its own words.
    """
    examples, labels, words, compressed_freqs = _read_block(next(turns), width)
    # Release the memory Arrow allocated for the texts; NumPy cannot otherwise reuse it for the state.
    pa.default_memory_pool().release_unused()
    _reindex_words(examples, words)
    state = np.zeros(_NUM_PHRASE_FEATURES + len(words), np.complex64)
    freq_dtype = np.min_scalar_type(len(examples))

    def read_pages() -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        for page in next(turns):
            page_id = int(page.first[0]) // width
            doc_freqs = np.frombuffer(
                zstandard.decompress(compressed_freqs[page_id]), freq_dtype
            )
            if len(indices := np.flatnonzero(doc_freqs > 0)):
                yield page_id, page.first + indices, doc_freqs[indices], page.values(
                    width
                )[indices]

    for _, features, _, old_state in read_pages():
        state[_state_indices(features, words)] = old_state
    _run_ftrl_updates(ftrl, state, seed, examples, labels)
    examples.clear()
    for page_id, features, doc_freqs, old_state in read_pages():
        new_state = state.take(_state_indices(features, words))
        clipped_z_delta = ftrl.absorbed(new_state.real) - ftrl.absorbed(old_state.real)
        weights = ftrl.weights(new_state.real, new_state.imag)
        yield page_id, _StateDelta(
            features,
            doc_freqs,
            clipped_z_delta,
            new_state.imag - old_state.imag,
            weights,
        )


def _run_ftrl_updates(
    ftrl: FtrlConfig,
    state: np.ndarray,
    seed: int,
    examples: list[_Example],
    labels: list[bool],
) -> None:
    """Train on the examples, updating ``state`` in place."""
    rng = np.random.default_rng(seed)
    for _ in range(ftrl.passes_per_step):
        for row in rng.permutation(len(examples)):
            words, phrases = examples[row]
            features = np.concatenate([words, _delta_decode(phrases)])
            # All indices are in range, and this mode is faster than bounds checking.
            feature_state = state.take(features, mode="wrap")
            active = (np.abs(feature_state.real) > ftrl.l1).nonzero()[0]
            z = feature_state.real[active]
            n = feature_state.imag[active]
            weights = ftrl.weights(z, n)
            gradient = 0.5 + 0.5 * tanh(weights.sum() / 2) - labels[row]
            feature_state.real[active] = (
                z - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ftrl.alpha * weights
            )
            feature_state += complex(gradient, gradient**2)
            state[features] = feature_state


def _mix(
    ftrl: FtrlConfig, width: int, start: _StatePage, changes: _StateDelta
) -> _StatePage:
    """Merge all blocks' deltas into a state page. A single block's update is applied unchanged.

    Each block has adjusted its weights to correct the same errors, so summing the updates would
    diverge; they are averaged instead. The part of ``z`` within the L1 threshold has not affected
    any weight yet and is summed. One proximal step from the mean weight then applies that sum. It
    cannot overshoot along a feature, as the curvature of the logistic loss is at most 1/4 per
    document.
    """
    if not len(changes.feature):
        return start
    page = start.values(width)
    indices = (changes.feature % width).astype(np.intp)
    block_counts = np.bincount(indices)
    updated = np.flatnonzero(block_counts)
    doc_freqs, clipped_z, n, weight_sums = (
        np.bincount(indices, column)[updated] for column in changes[1:]
    )
    n += page.imag[updated]
    inverse_rate = ftrl.inertia(n)
    damped_inverse_rate = inverse_rate + doc_freqs / 4
    z = (
        page.real[updated]
        + clipped_z
        - damped_inverse_rate * weight_sums / block_counts[updated]
    )
    clipped_z = ftrl.absorbed(z)
    page.real[updated], page.imag[updated] = (
        clipped_z + (z - clipped_z) * inverse_rate / damped_inverse_rate,
        n,
    )
    return _StatePage(start.first, page.view(np.uint8))


def _nonzero_weights(ftrl: FtrlConfig, width: int, page: _StatePage) -> Columns:
    """Return a page's nonzero weights with their features."""
    values = page.values(width)
    active = np.flatnonzero(np.abs(values.real) > ftrl.l1)
    weights = ftrl.weights(values.real[active], values.imag[active]).astype(np.float64)
    return {"feature": page.first + active, "weight": weights}


def _score(model: Broadcast, texts: pa.Array) -> Columns:
    model_features, weights = model.value
    margins = np.full(len(texts), weights[model_features == INTERCEPT_INDEX].sum())
    # Few features have a weight. Prefilter on the low bits to skip the binary search for most others.
    prefilter = np.zeros(1 << 18, bool)
    prefilter[model_features % len(prefilter)] = True
    rows, words = _extract_features(texts)
    doc_indices = words.owners
    for features in rows:
        is_candidate = prefilter.take(features & len(prefilter) - 1) & (
            features != INTERCEPT_INDEX
        )
        pairs = np.sort(
            features[is_candidate].astype(np.int64) << 32 | doc_indices[is_candidate]
        )
        pairs = pairs[arrays.find_run_starts(pairs)]
        indices = np.searchsorted(model_features[:-1], pairs >> 32)
        matched_weights = weights[indices] * (model_features[indices] == pairs >> 32)
        margins += np.bincount(pairs & 0xFFFFFFFF, matched_weights, len(texts))
    return {"score": _sigmoid(margins)}


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
