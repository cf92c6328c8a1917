import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatsieve.llm import seating
from chatsieve.llm.language_model import LanguageModel, PitmanYorConfig, tokenize
from chatsieve.llm.queries import language_model_scores
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents_df

FAST_CONFIG = PitmanYorConfig(burn_in=0, samples=1)


def run_gibbs_step(sizes, weight, discount, rng):
    """Resample one customer's table in a Chinese restaurant process and return the table count."""
    table_index = rng.choices(range(len(sizes)), sizes)[0]
    sizes[table_index] -= 1
    sizes[:] = [size for size in sizes if size] + [0]
    sizes[
        rng.choices(range(len(sizes)), [s - discount for s in sizes[:-1]] + [weight])[0]
    ] += 1
    sizes[:] = [size for size in sizes if size]
    return len(sizes)


def drawn_tables(customers, weight, discount):
    ones = np.ones(4000, int)
    return seating.sample_table_counts(
        customers * ones, weight * ones, discount, np.random.default_rng(0)
    )


@pytest.mark.parametrize("customers, weight", [(2, 0.1), (7, 1.0), (30, 4.0)])
def test_blocked_sampling_matches_per_customer_gibbs_sampling(customers, weight):
    sizes, rng = [customers], random.Random(0)
    reference = [run_gibbs_step(sizes, weight, 0.6, rng) for _ in range(60_000)]
    assert drawn_tables(customers, weight, 0.6).mean() == pytest.approx(
        np.mean(reference), rel=0.04
    )


@pytest.mark.parametrize("weight", [0.01, 3.0, 60.0, 5000.0])
def test_large_count_approximation_is_close_to_exact_sampling(weight, monkeypatch):
    approximate = drawn_tables(400, weight, 0.8)
    monkeypatch.setattr(seating, "EXACT_CUSTOMERS", 400)
    exact = drawn_tables(400, weight, 0.8)
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.02, abs=0.2)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.2)


def test_counts_and_base_score_on_edge_cases(spark, small_blocks, texts):
    tokens = tokenize(make_documents_df(spark, texts), F.col("doc_id") > -200)
    rows = collect_by_id(LanguageModel.fit(tokens, FAST_CONFIG).score(tokens))
    tokens_by_id = {
        doc_id: [*brute_force.lower_words(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token for doc_id in texts if doc_id > -200 for token in tokens_by_id[doc_id]
    )
    assert rows.keys() == texts.keys()
    for doc_id, doc_tokens in tokens_by_id.items():
        row = rows[doc_id]
        assert row[1:4] == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        base_score = sum(
            log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in doc_tokens
        )
        assert row.base_score == pytest.approx(base_score)
        assert row.score < 0 and row.perplexity == pytest.approx(
            10 ** (-row.score / len(doc_tokens))
        )


def test_probabilities_sum_to_one_and_depend_on_word_order(spark):
    corpus = ["", "", "a", "a b", "b b a"] + ["a b a b a b"] * 40
    tokens = tokenize(make_documents_df(spark, dict(enumerate(corpus))))
    model = LanguageModel.fit(tokens, PitmanYorConfig(burn_in=1, samples=2))
    words = ["a", "b", "unknown"]
    eval_texts = ["", *words, *(f"{x} {y}" for x in words for y in words)]
    rows = collect_by_id(
        model.score(tokenize(make_documents_df(spark, dict(enumerate(eval_texts)))))
    )
    p_empty, *p_nonempty = (10 ** rows[n].score for n in range(len(eval_texts)))
    p_one_word = np.array(p_nonempty[:3])
    p_two_words = np.reshape(p_nonempty[3:], (3, 3))
    # In a Markov chain, one- and two-word probabilities define a geometric series over longer texts.
    continuations = np.linalg.solve(
        np.eye(3) - p_two_words / p_one_word[:, None], np.ones(3)
    )
    assert p_empty + p_one_word @ continuations == pytest.approx(1)
    assert p_two_words[0, 1] > 20 * p_two_words[1, 0]


@pytest.mark.parametrize("texts", [{}, {1: "never learned"}])
def test_handles_empty_training_set(spark, texts):
    tokens = tokenize(make_documents_df(spark, texts), F.lit(False))
    rows = LanguageModel.fit(tokens, FAST_CONFIG).score(tokens).collect()
    assert [tuple(row) for row in rows] == [(1, 3, 0, 0, 0.0, 0.0, 1.0)] * len(texts)


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = [
        row
        for row in language_model_scores(spark, sample_dir).collect()
        if row.held_out
    ]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.8
