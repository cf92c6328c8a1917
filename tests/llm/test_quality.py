import random
from math import comb

import pytest
from pyspark.sql import functions as F

from chatsieve.llm import quality
from chatsieve.llm.corpus import read_labels
from chatsieve.llm.queries import quality_rules
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents_df

LABELS_SCHEMA = "doc_id bigint, quality int, kept string"


@pytest.mark.parametrize("events, trials", [(0, 59), (3, 100), (40, 500), (9, 10)])
def test_binomial_bound_is_exact(events, trials):
    rate = quality.binomial_upper_bound(events, trials, 0.01)
    tail = sum(
        comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert tail == pytest.approx(0.01)


def test_edge_case_texts_use_only_base_check_when_labels_are_insufficient(spark, texts):
    edge_case_labels = [
        (max(texts), 1, ""),
        (max(texts), 0, ""),
        (None, 1, ""),
        (3, None, ""),
    ]
    labels_df = spark.createDataFrame(edge_case_labels, LABELS_SCHEMA)
    rows = collect_by_id(
        quality.evaluate_quality(make_documents_df(spark, texts), labels_df)
    )
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        counts = brute_force.quality_counts(text)
        base_failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        assert rows[doc_id][1:8] == (*counts, base_failed, not base_failed)
        assert rows[doc_id].level == 0


def test_empty_corpus(spark):
    assert (
        quality.evaluate_quality(
            make_documents_df(spark, {}), spark.createDataFrame([], LABELS_SCHEMA)
        ).count()
        == 0
    )


def test_false_rejection_bound_holds_simultaneously_for_all_strata(spark):
    rng = random.Random(0)
    rule = quality.Rule("noise", "noise", 1.0, 0.69)
    # Noise is uniform for good documents, so a cutoff c has a true false rejection rate of 1 - c.
    # Bad documents drive the cutoff down.
    rows = [(n, str(n % 50), False, rng.random(), 1) for n in range(25_000)]
    rows += [(-n, str(n % 50), False, rng.uniform(0.6, 1), 0) for n in range(1, 25_000)]
    signals_df = spark.createDataFrame(
        rows, "doc_id stratum base_failed noise quality".split()
    )
    levels = quality.calibrate(
        signals_df, signals_df, max_false_rejection=0.1, rules=[rule]
    ).collect()
    risks = [1 - row.cutoffs.noise for row in levels]
    assert len(risks) == 50 and max(risks) <= 0.1 and sum(risks) / 50 > 0.03
    for row in levels:
        bound = quality.binomial_upper_bound(row.n_good_rejected, 500, 0.05 / 50)
        assert row.risk_bound == pytest.approx(bound) and bound <= 0.1


def test_calibrated_levels_generalize_to_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_labels(spark, data_dir)
    signals_df = quality_rules(spark, data_dir).drop("level", "risk_bound")
    levels_df = quality.calibrate(signals_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = quality.apply_rules(signals_df, levels_df).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates_df = (
        held_out_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1
