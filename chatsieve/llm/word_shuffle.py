"""Corpus tokenization that encodes each distinct word exactly once.

Texts are exploded into words with their positions. Positions stay local to their block, and only
the block's distinct words are shuffled, hash-partitioned into buckets. Each word is then encoded
once for the whole corpus. The token IDs are joined back and reassembled by position.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm import arrays
from chatsieve.llm.parcels import Blocks, Columns, assign_buckets, take

Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_WORDS_PER_CALL = 2_000


class WordBlock(NamedTuple):
    """Dictionary-encoded documents of ``n_words`` each. ``word_at`` indexes ``words`` per position."""

    doc_id: np.int64
    n_words: np.uint32
    word_at: np.uint32
    words: bytes


class Words(NamedTuple):
    word: bytes


class _TokenIds(NamedTuple):
    ids: bytes


def encode_by_words(
    texts: DataFrame, split: Splitter, load: Callable[[], Encoder]
) -> DataFrame:
    """Return each ``doc_id`` with its token ``ids``, packed as little-endian uint32 values.

    ``split`` returns the words in a batch of texts and the word count per text. ``load`` runs on
    the executors and returns an encoder, which maps words to their token IDs and token counts.
    """
    blocks = Blocks.of(texts, partial(word_block, split), WordBlock)
    buckets = blocks.buckets(per_block=0.25)
    words = blocks.send(partial(address_words, buckets), Words)
    token_ids = words.reply(partial(_encode_distinct, load), _TokenIds)
    return blocks.to_frame(
        partial(_reassemble, buckets), "doc_id bigint, ids binary", token_ids
    )


def count_ids(ids: Column | str) -> Column:
    return (F.length(ids) / ID_BYTES).cast("bigint")


def split_at_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = arrays.get_string_buffers(texts)
    words = arrays.find_word_spans(data, offsets)
    word_bytes = data[~arrays.IS_SPACE.take(data)]
    return (
        arrays.to_binary_array(word_bytes, arrays.lengths_to_offsets(words.lengths)),
        words.counts,
    )


def word_block(split: Splitter, doc_id: np.ndarray, text: pa.Array) -> WordBlock:
    words, counts = split(text)
    dict_array = words.dictionary_encode()
    return WordBlock(
        doc_id, counts, dict_array.indices.to_numpy(), dict_array.dictionary
    )


def sort_by_bucket(buckets: int, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' bucket IDs in ascending order, and the word indices in that order."""
    bucket_ids = assign_buckets(arrays.hash_strings(words), buckets)
    order = np.argsort(bucket_ids, kind="stable")
    return bucket_ids[order], order


def address_words(buckets: int, block: WordBlock) -> tuple[np.ndarray, Words]:
    bucket_ids, order = sort_by_bucket(buckets, block.words)
    return bucket_ids, Words(block.words.take(order))


def restore_block_order(buckets: int, block: WordBlock, answers: tuple) -> tuple:
    """Reorder the responses to ``address_words`` to match the block's ``words``."""
    return take(answers, np.argsort(sort_by_bucket(buckets, block.words)[1]))


def _encode_distinct(load: Callable[[], Encoder], asked: Words) -> _TokenIds:
    encode = load()
    dict_array = asked.word.dictionary_encode()
    distinct_words = dict_array.dictionary.cast(pa.large_string())
    encoded_batches = []
    for start in range(0, len(distinct_words), _WORDS_PER_CALL):
        token_ids, counts = encode(
            distinct_words[start : start + _WORDS_PER_CALL].to_pylist()
        )
        encoded_batches.append(
            arrays.to_binary_array(
                token_ids.astype(ID_TYPE), arrays.lengths_to_offsets(counts)
            )
        )
    return _TokenIds(pa.concat_arrays(encoded_batches).take(dict_array.indices))


def _reassemble(buckets: int, block: WordBlock, answers: _TokenIds) -> Columns:
    ids_by_position = restore_block_order(buckets, block, answers).ids.take(
        block.word_at
    )
    data, offsets = arrays.get_string_buffers(ids_by_position)
    doc_offsets = offsets[arrays.lengths_to_offsets(block.n_words)]
    return {"doc_id": block.doc_id, "ids": arrays.to_binary_array(data, doc_offsets)}
