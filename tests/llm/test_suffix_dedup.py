import hashlib
import random

import numpy as np
import pytest

from chatsieve.llm import string_merge
from chatsieve.llm.queries import repeated_passages
from chatsieve.llm.suffix_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents_df


def assert_duplicate_spans_removed(result_df, texts, min_length):
    rows = collect_by_id(result_df)
    assert rows.keys() == texts.keys()
    for doc_id, spans in brute_force.find_duplicate_spans(texts, min_length).items():
        row = rows[doc_id]
        text_bytes = (texts[doc_id] or "").encode()
        assert list(zip(row.span_starts, row.span_ends)) == spans
        assert row.remaining == brute_force.remove_spans(text_bytes, spans)
        assert (row.n_bytes, row.n_removed) == (
            len(text_bytes),
            len(text_bytes) - len(row.remaining),
        )


@pytest.mark.parametrize("runs", [1, 2, 17, 300])
def test_loser_trees_merge_front_coded_runs(runs):
    rng = np.random.default_rng(runs)
    run_sizes = rng.integers(1, 60, runs)
    sorted_runs = [
        np.unique(rng.integers(0, 3, (n, 7), np.uint8) * 127, axis=0) for n in run_sizes
    ]
    keys = np.concatenate(sorted_runs)
    prefix_lengths = np.concatenate(
        [string_merge.common_prefix_lengths(run) for run in sorted_runs]
    )
    suffixes = string_merge.front_encode(keys, prefix_lengths)
    assert sum(map(len, suffixes.to_pylist())) == keys.size - prefix_lengths.sum()
    assert (string_merge.front_decode(prefix_lengths, suffixes, 7) == keys).all()

    unique_indices, merged_prefix_lengths, inverse_indices = string_merge.merge_runs(
        keys, prefix_lengths
    )
    assert np.array_equal(keys[unique_indices], np.unique(keys, axis=0))
    assert np.array_equal(
        merged_prefix_lengths, string_merge.common_prefix_lengths(keys[unique_indices])
    )
    assert np.array_equal(keys[unique_indices][inverse_indices], keys)


@pytest.mark.parametrize("crowd", [20_000, 12])
def test_edge_case_texts_with_and_without_skewed_anchors(
    spark, small_blocks, texts, crowd
):
    assert_duplicate_spans_removed(
        remove_repeated_passages(make_documents_df(spark, texts), crowd=crowd),
        texts,
        50,
    )


@pytest.mark.parametrize("length", [2, 13])
def test_short_matches_over_binary_alphabet(spark, length):
    rng = random.Random(length)
    texts = {
        n: "".join(rng.choices("a\x00", k=n * 7 % (4 * length))) for n in range(300)
    }
    assert_duplicate_spans_removed(
        remove_repeated_passages(make_documents_df(spark, texts), length, crowd=25),
        texts,
        length,
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    texts = {1: "ä" + "x" * 50 + "ä", 2: "aĤ" + "x" * 50 + "öb"}
    rows = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts), whole_characters=True)
    )
    assert [rows[n].remaining.decode() for n in (1, 2)] == [texts[1], "ab"]


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_empty_corpus_or_empty_texts(spark, texts):
    assert_duplicate_spans_removed(
        remove_repeated_passages(make_documents_df(spark, texts)), texts, 50
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    rows = collect_by_id(repeated_passages(spark, sample_dir))
    for doc_id, spans in brute_force.find_duplicate_spans(sample_texts, 50).items():
        remaining = brute_force.remove_spans(sample_texts[doc_id].encode(), spans)
        assert rows[doc_id][3:] == (len(spans), hashlib.sha256(remaining).hexdigest())
