"""A hierarchical Pitman-Yor language model (Teh, 2006), for scoring documents by perplexity.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it. Each of its tables is a customer of a parent restaurant shared by all
contexts. The parent's base distribution is uniform over the vocabulary plus one unknown word.

Seating arrangements are drawn by blocked Gibbs sampling. Given an auxiliary Gamma variable per
restaurant and the parent distribution, the (context, word) bigrams, or *dishes*, are independent.
They are hash-partitioned into *cells*, so frequent contexts such as "the" cause no task skew. Each
sweep resamples the table counts in every cell, aggregates them by word, resamples the parent, and
redraws the auxiliary variables.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm import arrays
from chatsieve.llm.corpus import select_texts
from chatsieve.llm.parcels import Blocks, Columns, Parcels, assign_buckets, take
from chatsieve.llm.seating import sample_table_counts
from chatsieve.llm.word_shuffle import (
    Words,
    address_words,
    restore_block_order,
    sort_by_bucket,
    split_at_whitespace,
    word_block,
)

_UNKNOWN_WORD_ID = -1
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class PitmanYorConfig:
    """Context and parent priors, and the number of burn-in and sampling sweeps."""

    discount: float = 0.85
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 10.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        discounts_valid = 0 < self.discount < 1 and 0 < self.parent_discount < 1
        if (
            not discounts_valid
            or min(self.strength, self.parent_strength, self.samples) <= 0
        ):
            raise ValueError(
                "Discounts lie between 0 and 1; strengths and samples are positive"
            )


class _TokenBlock(NamedTuple):
    doc_id: np.int64
    n_words: np.uint32
    word_at: np.uint32
    words: bytes
    training: np.bool_


class _Vocabulary(NamedTuple):
    """Word counts. A word ID packs the bucket (high 32 bits) and the index in it (low 32 bits)."""

    word: bytes
    count: np.int64


class _WordIds(NamedTuple):
    id: np.int64


class _Bigrams(NamedTuple):
    context: np.int64
    word: np.int64


class _BigramCounts(NamedTuple):
    """Bigram counts. ``extra_tables`` counts tables beyond the first, summed over the samples."""

    context: np.int64
    word: np.int64
    customers: np.int64
    extra_tables: np.int64


class _BigramLookupResult(NamedTuple):
    customers: np.int64
    extra_tables: np.int64


class _RepeatedBigrams(NamedTuple):
    """A cell's bigrams that occur more than once. ``context`` and ``word`` index into ``id``."""

    id: np.int64
    context: np.uint32
    word: np.uint32
    customers: np.int64


class _TableCounts(NamedTuple):
    id: np.int64
    as_context: np.int64
    as_word: np.int64


class _SeatingCounts(NamedTuple):
    """Per-word counts of tables in its own restaurant and of customers and tables in the parent."""

    own_tables: np.int64
    customers: np.int64
    tables: np.int64


class _Weights(NamedTuple):
    new_table: np.float32
    probability: np.float32


class _Lexicon(NamedTuple):
    """The vocabulary plus ``seatings``, the three ``_SeatingCounts`` values for every sample."""

    word: bytes
    count: np.int64
    seatings: np.int64


class _LexiconEntries(NamedTuple):
    id: np.int64
    count: np.int64
    seatings: np.int64


def tokenize(docs: DataFrame, training: Column | None = None) -> Blocks:
    """Split each text on ASCII whitespace, lowercase ASCII letters, and append an end token.

    ``training`` is a predicate that selects the training documents (all by default). A null or
    empty text yields only the end token.
    """
    is_training = (
        F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    )
    return Blocks.of(
        select_texts(docs, is_training.alias("training")),
        _build_token_block,
        _TokenBlock,
    )


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sweep, using the parent totals from the previous sweep."""

    prior: PitmanYorConfig
    number: int
    distinct_words: int
    parent_customers: int
    parent_tables: int

    @property
    def unseen(self) -> float:
        """The per-word weight of a new table in the parent restaurant."""
        new_table_weight = (
            self.prior.parent_strength + self.prior.parent_discount * self.parent_tables
        )
        return new_table_weight / (self.distinct_words + 1)

    def parent_probability(self, word_weight: np.ndarray) -> np.ndarray:
        return (word_weight + self.unseen) / (
            self.prior.parent_strength + self.parent_customers
        )

    def draw_weights(self, asked: _WordIds, seating: _SeatingCounts) -> _Weights:
        rng = self._random(0, asked.id[:1] >> 32)
        prior = self.prior
        auxiliary = rng.gamma(prior.strength / prior.discount + seating.own_tables)
        word_weight = rng.gamma(
            seating.customers - prior.parent_discount * seating.tables
        )
        weights = _Weights(
            prior.discount * auxiliary, self.parent_probability(word_weight)
        )
        return take(weights, _index_in_bucket(asked.id))

    def extra_tables(self, bigrams: _RepeatedBigrams, drawn: _Weights) -> np.ndarray:
        weights = (
            drawn.new_table[bigrams.context].astype(float)
            * drawn.probability[bigrams.word]
        )
        rng = self._random(
            1, bigrams.id[bigrams.context] + 3 * bigrams.id[bigrams.word]
        )
        return (
            sample_table_counts(bigrams.customers, weights, self.prior.discount, rng)
            - 1
        )

    def reseat_contexts(
        self, bigrams: _RepeatedBigrams, drawn: _Weights
    ) -> tuple[np.ndarray, _TableCounts]:
        return _count_tables_by_word(bigrams, self.extra_tables(bigrams, drawn))

    def reseat_parent(
        self, initial_seating: _SeatingCounts, extra_tables: _TableCounts
    ) -> _SeatingCounts:
        """Resample the parent's table counts. ``initial_seating`` has one table per bigram."""
        extra_counts = _sum_tables(len(initial_seating.customers), extra_tables)
        customers = initial_seating.customers + extra_counts.customers
        weights = np.full(len(customers), self.unseen)
        rng = self._random(2, extra_tables.id)
        tables = sample_table_counts(
            customers, weights, self.prior.parent_discount, rng
        )
        return _SeatingCounts(
            initial_seating.own_tables + extra_counts.own_tables, customers, tables
        )

    def _random(self, step: int, seed_data: np.ndarray) -> np.random.Generator:
        """Return an RNG seeded from the sweep, step and data, so task retries are deterministic."""
        seed = [self.prior.seed, self.number, step, arrays.mix64(seed_data).sum()]
        return np.random.default_rng(seed)


@dataclass(frozen=True)
class LanguageModel:
    """Sampled seating counts, persisted to shared storage and never collected to the driver."""

    lexicon: Parcels
    dishes: Parcels
    scorer: "_Scorer"

    @classmethod
    def fit(
        cls, tokens: Blocks, prior: PitmanYorConfig = PitmanYorConfig()
    ) -> "LanguageModel":
        """Fit on all tokens of the training documents. If there are none, every word is unknown."""
        buckets = tokens.buckets(per_block=0.25)
        cells = tokens.buckets()
        vocabulary = tokens.send(partial(_count_words, buckets), _Vocabulary)
        vocabulary = vocabulary.reduce(_merge_words, _Vocabulary)
        train_tokens, vocab_size = _sum_record_stats(
            vocabulary, lambda v: (v.count.sum(), len(v.count))
        )
        ids = tokens.send(partial(address_words, buckets), Words)
        ids = ids.reply(partial(_lookup_word_ids, buckets), _WordIds, vocabulary)
        bigram_counts = tokens.send(
            partial(_count_bigrams, buckets, cells), _BigramCounts, ids
        )
        bigram_counts = bigram_counts.reduce(_merge_bigram_counts, _BigramCounts)

        initial_tables = bigram_counts.send(_init_table_counts, _TableCounts)
        initial_seating = vocabulary.reduce(
            lambda v, t: _sum_tables(len(v.count), t), _SeatingCounts, initial_tables
        )
        repeated_bigrams = bigram_counts.reduce(
            lambda b: _index_bigrams(take(b, b.customers > 1)), _RepeatedBigrams
        )
        weight_requests = repeated_bigrams.send(
            lambda b: (b.id >> 32, _WordIds(b.id)), _WordIds
        ).stored()

        def build_sweep(seating: Parcels, iteration: int) -> _GibbsSweep:
            parent_totals = _sum_record_stats(
                seating, lambda s: (s.customers.sum(), s.tables.sum())
            )
            return _GibbsSweep(prior, iteration, vocab_size, *parent_totals)

        seatings = [initial_seating]
        sweeps = [build_sweep(initial_seating, 0)]
        weights = []
        for iteration in range(prior.burn_in + prior.samples):
            sweep = sweeps[-1]
            weights.append(
                weight_requests.reply(sweep.draw_weights, _Weights, seatings[-1])
            )
            tables = repeated_bigrams.send(
                sweep.reseat_contexts, _TableCounts, weights[-1]
            )
            seatings.append(
                initial_seating.reduce(sweep.reseat_parent, _SeatingCounts, tables)
            )
            sweeps.append(build_sweep(seatings[-1], iteration + 1))

        post_burn_in = slice(-prior.samples, None)
        lexicon = vocabulary.reduce(_with_seatings, _Lexicon, *seatings[post_burn_in])
        fitted_bigrams = bigram_counts.reduce(
            partial(_with_table_counts, sweeps[:-1][post_burn_in]),
            _BigramCounts,
            *weights[post_burn_in]
        )
        for intermediate in (
            vocabulary,
            bigram_counts,
            repeated_bigrams,
            weight_requests,
            *seatings,
        ):
            intermediate.discard()
        return cls(
            lexicon,
            fitted_bigrams,
            _Scorer(buckets, cells, train_tokens, tuple(sweeps[post_burn_in])),
        )

    def score(self, tokens: Blocks) -> DataFrame:
        """Return each document's log10 probability (``score``) and ``perplexity``.

        Token probabilities are predictive probabilities averaged over the samples. ``n_known`` is
        how many of the ``n_tokens`` were seen in training, and ``train_tokens`` is the training
        token count. ``base_score`` is the log10 probability under a baseline unigram model with
        add-one smoothing.
        """
        scorer = self.scorer
        words = tokens.send(partial(address_words, scorer.buckets), Words)
        entries = words.reply(
            scorer.find_entries, _LexiconEntries, self.lexicon
        ).stored()
        bigram_counts = tokens.send(scorer.ask, _Bigrams, entries).reply(
            _lookup_bigram_counts, _BigramLookupResult, self.dishes
        )
        return tokens.to_frame(
            scorer.score, _SCORES_SCHEMA, entries, bigram_counts
        ).select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(scorer.train_tokens).cast("bigint").alias("train_tokens"),
            "base_score",
            "score",
            F.expr("pow(10, -score / n_tokens) AS perplexity"),
        )


@dataclass(frozen=True)
class _Scorer:
    buckets: int
    cells: int
    train_tokens: int
    samples: tuple[_GibbsSweep, ...]

    def find_entries(self, asked: Words, lexicon: _Lexicon) -> _LexiconEntries:
        ids = _lookup_word_ids(self.buckets, asked, lexicon).id
        indices = np.where(ids == _UNKNOWN_WORD_ID, -1, _index_in_bucket(ids))
        seatings = np.pad(
            lexicon.seatings.reshape(-1, 3 * len(self.samples)), ((0, 1), (0, 0))
        )
        return _LexiconEntries(
            ids, np.append(lexicon.count, 0)[indices], seatings[indices]
        )

    def ask(
        self, block: _TokenBlock, entries: _LexiconEntries
    ) -> tuple[np.ndarray, _Bigrams]:
        ids = restore_block_order(self.buckets, block, _WordIds(entries.id)).id
        context, word = _unpack_halves(arrays.distinct(_pack_bigrams(block)))
        cell_ids, order = _assign_cells(self.cells, ids[context], ids[word])
        return cell_ids, _Bigrams(ids[context[order]], ids[word[order]])

    def score(
        self,
        block: _TokenBlock,
        entries: _LexiconEntries,
        bigram_counts: _BigramLookupResult,
    ) -> Columns:
        ids, counts, seatings = restore_block_order(self.buckets, block, entries)
        bigrams, bigram_indices = np.unique(_pack_bigrams(block), return_inverse=True)
        (context, word), prior = _unpack_halves(bigrams), self.samples[0].prior
        tables = (bigram_counts.customers > 0) + bigram_counts.extra_tables / len(
            self.samples
        )
        mass = np.zeros(len(bigrams))
        request_order = _assign_cells(self.cells, ids[context], ids[word])[1]
        mass[request_order] = bigram_counts.customers - prior.discount * tables
        for sample, columns in zip(
            self.samples, np.split(seatings.T, len(self.samples))
        ):
            context_tables, customers, tables = columns
            backoff_weight = (prior.strength + prior.discount * context_tables) / len(
                self.samples
            )
            parent_probs = sample.parent_probability(
                customers - prior.parent_discount * tables
            )
            mass += backoff_weight[context] * parent_probs[word]
        bigram_log_probs = np.log10(mass / (prior.strength + counts[context]))
        unigram_log_probs = np.log10(
            (counts + 1) / (self.train_tokens + self.samples[0].distinct_words + 1)
        )
        starts = arrays.lengths_to_offsets(block.n_words)[:-1]
        return {
            "doc_id": block.doc_id,
            "n_tokens": block.n_words,
            "n_known": np.add.reduceat(np.sign(counts)[block.word_at], starts),
            "base_score": np.add.reduceat(unigram_log_probs[block.word_at], starts),
            "score": np.add.reduceat(bigram_log_probs[bigram_indices], starts),
        }


def _sum_record_stats(records: Parcels, stats_fn: Callable) -> list[int]:
    """Sum each of the two statistics returned by ``stats_fn`` over all records."""

    def to_stats_row(record: tuple) -> Columns:
        return {name: [value] for name, value in zip("ab", stats_fn(record))}

    return [
        total or 0
        for total in records.to_frame(to_stats_row, "a long, b long")
        .groupBy()
        .sum()
        .first()
    ]


def _build_token_block(
    doc_id: np.ndarray, text: pa.Array, training: pa.Array
) -> _TokenBlock:
    return _TokenBlock(
        *word_block(_split_with_end_tokens, doc_id, text), np.asarray(training)
    )


def _split_with_end_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts, ending each with an empty token that is also the next text's first context."""
    words, counts = split_at_whitespace(texts)
    data, offsets = arrays.get_string_buffers(words)
    lengths = np.insert(np.diff(offsets), np.cumsum(counts), 0)
    return (
        arrays.to_binary_array(
            arrays.ascii_lower(data), arrays.lengths_to_offsets(lengths)
        ),
        counts + 1,
    )


def _pack_bigrams(block: _TokenBlock) -> np.ndarray:
    return np.roll(block.word_at, 1).astype(np.int64) << 32 | block.word_at


def _unpack_halves(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed >> 32, _index_in_bucket(packed)


def _index_in_bucket(ids: np.ndarray) -> np.ndarray:
    return ids & 0xFFFFFFFF


def _hash_bigrams(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return arrays.combine(arrays.mix64(context), word)


def _assign_cells(
    cells: int, context: np.ndarray, word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition in-vocabulary bigrams, returning sorted cell IDs and matching row indices."""
    known_indices = np.flatnonzero(
        (context != _UNKNOWN_WORD_ID) & (word != _UNKNOWN_WORD_ID)
    )
    cell_ids = assign_buckets(_hash_bigrams(context, word), cells)[known_indices]
    return _unpack_halves(np.sort(cell_ids << 32 | known_indices))


def _count_words(buckets: int, block: _TokenBlock) -> tuple[np.ndarray, _Vocabulary]:
    training_words = block.word_at[np.repeat(block.training, block.n_words)]
    counts = np.bincount(training_words, minlength=len(block.words))
    bucket_ids, order = sort_by_bucket(buckets, block.words)
    seen = counts[order] > 0
    return bucket_ids[seen], take(_Vocabulary(block.words, counts), order[seen])


def _merge_words(counted: _Vocabulary) -> _Vocabulary:
    """Sum counts by word and sort by descending frequency, since small IDs compress better."""
    encoded = counted.word.dictionary_encode()
    counts = arrays.sum_by(encoded.indices.to_numpy(), counted.count)
    return take(
        _Vocabulary(encoded.dictionary, counts), np.argsort(-counts, kind="stable")
    )


def _lookup_word_ids(
    buckets: int, asked: Words, vocabulary: _Vocabulary | _Lexicon
) -> _WordIds:
    indices = (
        pc.index_in(asked.word, vocabulary.word).fill_null(_UNKNOWN_WORD_ID).to_numpy()
    )
    return _WordIds(sort_by_bucket(buckets, asked.word[:1])[0] << 32 | indices)


def _count_bigrams(
    buckets: int, cells: int, block: _TokenBlock, found: _WordIds
) -> tuple:
    ids = restore_block_order(buckets, block, found).id
    training_bigrams = _pack_bigrams(block)[np.repeat(block.training, block.n_words)]
    bigrams, counts = np.unique(training_bigrams, return_counts=True)
    context, word = (ids[half] for half in _unpack_halves(bigrams))
    cell_ids, order = _assign_cells(cells, context, word)
    return cell_ids, _BigramCounts(
        context[order], word[order], counts[order], np.zeros_like(counts)
    )


def _index_bigrams(dishes: _BigramCounts) -> _RepeatedBigrams:
    encoded = pa.array(np.append(dishes.context, dishes.word)).dictionary_encode()
    ids, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return _RepeatedBigrams(
        ids, *np.split(ranks[encoded.indices.to_numpy()], 2), dishes.customers
    )


def _merge_bigram_counts(counted: _BigramCounts) -> _BigramCounts:
    bigrams = _index_bigrams(counted)
    keys, group_ids = np.unique(
        bigrams.context << 32 | bigrams.word, return_inverse=True
    )
    customers = arrays.sum_by(group_ids, bigrams.customers)
    return _BigramCounts(
        *(bigrams.id[half] for half in _unpack_halves(keys)),
        customers,
        np.zeros_like(customers)
    )


def _init_table_counts(dishes: _BigramCounts) -> tuple[np.ndarray, _TableCounts]:
    return _count_tables_by_word(_index_bigrams(dishes), np.ones(len(dishes.word)))


def _count_tables_by_word(
    bigrams: _RepeatedBigrams, tables: np.ndarray
) -> tuple[np.ndarray, _TableCounts]:
    sums = [
        arrays.sum_by(indices, tables, len(bigrams.id))
        for indices in (bigrams.context, bigrams.word)
    ]
    nonzero_counts = take(_TableCounts(bigrams.id, *sums), sum(sums) > 0)
    return nonzero_counts.id >> 32, nonzero_counts


def _sum_tables(num_words: int, tables: _TableCounts) -> _SeatingCounts:
    context_tables, customers = (
        arrays.sum_by(_index_in_bucket(tables.id), n, num_words) for n in tables[1:]
    )
    return _SeatingCounts(context_tables, customers, np.minimum(customers, 1))


def _with_seatings(vocabulary: _Vocabulary, *seatings: _SeatingCounts) -> _Lexicon:
    return _Lexicon(
        *vocabulary,
        np.column_stack([column for seating in seatings for column in seating])
    )


def _with_table_counts(
    sweeps: list[_GibbsSweep], dishes: _BigramCounts, *drawn: _Weights
) -> _BigramCounts:
    """Recompute the table counts of the sampled sweeps, which is cheaper than persisting them."""
    is_repeated = dishes.customers > 1
    bigrams = _index_bigrams(take(dishes, is_repeated))
    extra_tables = np.zeros(len(is_repeated), np.int64)
    extra_tables[is_repeated] = sum(
        sweep.extra_tables(bigrams, weights) for sweep, weights in zip(sweeps, drawn)
    )
    return dishes._replace(extra_tables=extra_tables)


def _lookup_bigram_counts(
    asked: _Bigrams, dishes: _BigramCounts
) -> _BigramLookupResult:
    """Return the customer and extra table counts of each requested bigram, or zeros if unseen."""
    rows = pc.index_in(
        _hash_bigrams(*asked), pa.array(_hash_bigrams(dishes.context, dishes.word))
    )
    rows = rows.fill_null(-1).to_numpy()
    return _BigramLookupResult(
        np.append(dishes.customers, 0)[rows], np.append(dishes.extra_tables, 0)[rows]
    )
