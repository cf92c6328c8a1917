"""Byte-level BPE: encode by shuffling distinct pre-tokens, and decode with a broadcast lookup."""

import base64
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm import arrays
from chatsieve.llm.corpus import select_utf8_texts
from chatsieve.llm.parcels import CHUNK_BYTES
from chatsieve.llm.word_shuffle import ID_BYTES, ID_TYPE, Encoder, encode_by_words

# The split pattern of the public GPT-2 vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary from a local file with one Base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return each ``doc_id`` with the token ``ids`` of every match of ``pattern``, in order.

    The ids are packed as little-endian unsigned 32-bit integers, and there are no special tokens.
    An empty or null text has no ids, and invalid UTF-8 is replaced with U+FFFD. BPE merges run
    once per distinct pre-token, regardless of how often it occurs in the corpus.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(dict(ranks))
    split = partial(_pre_tokenize, pattern)
    load_encoder = partial(_load_encoder, broadcast_ranks)
    return encode_by_words(select_utf8_texts(docs), split, load_encoder)


def decode_token_ids(
    spark: SparkSession, ids: Column, ranks: Mapping[bytes, int]
) -> Column:
    """Decode packed token ids to bytes, or to null if the ids are null, truncated or unknown.

    The id-to-bytes lookup table is broadcast, since its size is bounded by the vocabulary.
    Ids are decoded within their row, so no sort is needed to restore their order.
    """
    id_to_token = {rank: token for token, rank in ranks.items()}
    tokens = [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)]
    broadcast_tokens = spark.sparkContext.broadcast(
        pa.array([*tokens, None], pa.binary())
    )

    def decode_chunks(packed_ids: pa.Array) -> Iterator[pa.Array]:
        unknown_id = len(broadcast_tokens.value) - 1
        for chunk in arrays.iter_chunk_slices(
            arrays.get_string_buffers(packed_ids)[1], CHUNK_BYTES
        ):
            data, offsets = arrays.get_string_buffers(packed_ids[chunk])
            token_bytes = broadcast_tokens.value.take(
                np.minimum(data.view(ID_TYPE), unknown_id)
            )
            yield pc.binary_join(
                arrays.to_list_array(token_bytes, offsets // ID_BYTES), b""
            )

    @F.arrow_udf("binary")
    def decode(packed_ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(decode_chunks(packed_ids.fill_null(b""))))

    has_valid_length = F.length(ids) % ID_BYTES == 0
    return F.when(has_valid_length, decode(F.when(has_valid_length, ids)))


def _pre_tokenize(pattern: str, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    find_all = regex.compile(pattern).findall
    pre_tokens = [pa.array(find_all(text.as_py()), pa.large_string()) for text in texts]
    return pa.concat_arrays(pre_tokens), np.array(
        [len(matches) for matches in pre_tokens]
    )


def _load_encoder(ranks: Broadcast) -> Encoder:
    """Build an encoder that applies BPE merges to each word without splitting it further."""
    encode_word = tiktoken.Encoding(
        "words", pat_str="(?s).+", mergeable_ranks=ranks.value, special_tokens={}
    ).encode_ordinary

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [encode_word(word) for word in words]
        return np.fromiter(chain.from_iterable(id_lists), int), np.fromiter(
            map(len, id_lists), int
        )

    return encode_words
