import hashlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from chatsieve.llm import byte_bpe
from chatsieve.llm.corpus import resolve_tokenizer_path
from chatsieve.llm.queries import bpe_round_trip
from tests.llm.corpora import collect_by_id, make_documents_df, packed


def vocabulary(name):
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(f"{name}.tiktoken"))
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return ranks, tiktoken.Encoding(name, **options).encode_ordinary


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_encoding_matches_tiktoken_and_round_trips_edge_cases(
    spark, small_blocks, texts, name
):
    ranks, encode = vocabulary(name)
    tokens = byte_bpe.encode(make_documents_df(spark, texts), ranks)
    rows = collect_by_id(
        tokens.withColumn("back", byte_bpe.decode_token_ids(spark, F.col("ids"), ranks))
    )
    assert {doc_id: row[1:] for doc_id, row in rows.items()} == {
        doc_id: (packed(encode(text or "")), (text or "").encode())
        for doc_id, text in texts.items()
    }


def test_unknown_ids_decode_to_null(spark):
    packed_ids = [*map(packed, [[1, 0, 1], [], [0, 2], [9], [2**32 - 1]]), None, b"\0"]
    df = spark.createDataFrame([(ids,) for ids in packed_ids], "ids binary")
    decoded_df = df.select(
        byte_bpe.decode_token_ids(spark, F.col("ids"), {b"a": 0, b"\xff": 1, b"c": 3})
    )
    assert [row[0] for row in decoded_df.collect()] == [b"\xffa\xff", b"", *[None] * 5]


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_empty_input_produces_no_tokens(spark, texts):
    rows = byte_bpe.encode(make_documents_df(spark, texts), {b"a": 0}).collect()
    assert dict(rows) == dict.fromkeys(texts, b"")


def test_query_matches_tiktoken_on_sample_data(spark, sample_dir, sample_texts):
    rows, (_, encode) = collect_by_id(bpe_round_trip(spark, sample_dir)), vocabulary(
        "byte_bpe_50k"
    )
    for doc_id, text in sample_texts.items():
        ids = np.array(encode(text), "<u4")
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        assert rows[doc_id][1:] == (len(ids), *digests)
