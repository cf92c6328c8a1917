import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from chatsieve.llm import bin_plan, packing
from chatsieve.llm.corpus import resolve_tokenizer_path
from chatsieve.llm.queries import packed_pieces, build_sequence_layout
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, packed


def token_ids(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False)
        for text in texts.values()
    )
    return {doc_id: [*encoding.ids, 0] for doc_id, encoding in zip(texts, encodings)}


def expand_bins(plan):
    return [list(Counter(dict(pattern)).elements()) for pattern in plan.elements()]


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, fixed_bin_sizes = random.Random(0), set()
    for _ in range(600):
        lengths = [
            rng.randint(rng.choice([2, 6]), 22) for _ in range(rng.randint(1, 8))
        ]
        fixed_bins, remaining_counts = bin_plan.reduce_by_dominance(
            Counter(lengths), 30
        )
        remaining_lengths = list(Counter(remaining_counts).elements())
        assert sorted(sum(expand_bins(fixed_bins), remaining_lengths)) == sorted(
            lengths
        )
        assert all(sum(items) <= 30 for items in expand_bins(fixed_bins))
        optimum = brute_force.min_bin_count(lengths, 30)
        assert (
            fixed_bins.total() + brute_force.min_bin_count(remaining_lengths, 30)
            == optimum
        )
        fixed_bin_sizes |= set(map(len, expand_bins(fixed_bins)))
    assert fixed_bin_sizes == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(0)
    for _ in range(200):
        lengths = rng.choices(rng.sample(range(1, 41), 6), k=rng.randint(0, 90))
        plan = bin_plan.best_fit_decreasing(Counter(lengths), 40)
        residuals = [
            40 - sum(length * count for length, count in p) for p in plan.elements()
        ]
        assert sorted(residuals) == brute_force.best_fit_bins(lengths, 40)


def test_packing_preserves_all_tokens_on_edge_cases(spark, small_blocks, texts):
    tokens = packing.tokenize(
        make_documents_df(spark, texts), resolve_tokenizer_path("word_bpe_49k.json")
    )
    assignments_df = packing.assign_pieces_to_sequences(
        packing.split_into_pieces(tokens, 256), 256
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.build_sequences(assignments_df).collect()
    }
    restored = defaultdict(bytes)
    for row in sorted(assignments_df.collect()):
        assert row.start == 256 * row.piece == len(restored[row.doc_id]) / 4
        restored[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
    assert restored == {doc_id: packed(ids) for doc_id, ids in token_ids(texts).items()}
    assert max(map(len, sequences.values())) == 4 * 256
    assert sum(map(len, sequences.values())) == sum(map(len, restored.values()))


def test_empty_input_returns_no_rows(spark):
    assert build_sequence_layout(make_documents_df(spark, {})).count() == 0


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="separately"):
        packing.tokenize(
            make_documents_df(spark, {}), resolve_tokenizer_path("byte_bpe_50k.json")
        )


def test_query_produces_valid_packing_on_sample_data(spark, sample_dir, sample_texts):
    ids = token_ids(sample_texts)
    sequences = defaultdict(list)
    for row in packed_pieces(spark, sample_dir).orderBy("offset").collect():
        piece = np.array(ids[row.doc_id][row.start : row.start + 2048], "<u4")
        assert (row.length, row.ids_crc32) == (len(piece), zlib.crc32(piece))
        sequences[row.sequence_id].append(row)
    lengths = [row.length for rows in sequences.values() for row in rows]
    assert sum(lengths) == sum(map(len, ids.values()))
    assert len(sequences) <= len(brute_force.best_fit_bins(lengths, 2048))
    for rows in sequences.values():
        *offsets, end = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and end <= 2048
