"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

All rules share one strictness level. Levels are tested on a holdout set of labelled documents, as
in Learn then Test (Angelopoulos et al., 2021): from lenient to strict until the first failure
within a stratum, with a Bonferroni correction across strata. All passing levels are simultaneously
valid, so any of them may be selected, even using the same labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import exp, lgamma, log, log1p
from string import ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm import arrays
from chatsieve.llm.corpus import select_labels, select_texts
from chatsieve.llm.parcels import Columns, map_texts
from chatsieve.plans.lookups import lookup_join
from chatsieve.plans.scratch import checkpoint_rows

LEVELS = 32

_REPEAT_WINDOW = 5
_IS_SYMBOL = arrays.build_byte_lookup(b"#*$%&|<>")
_IS_UPPERCASE = arrays.build_byte_lookup(ascii_uppercase.encode())
_BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_EXTRA_SIGNALS = ("n_lines", "n_capitals", "n_stutters")
_BASE_FAILED_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
_CALIBRATION_SCHEMA = "stratum string, level int, n_good bigint, n_good_rejected bigint, risk_bound double"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a document when ``signal``, a SQL expression, crosses a cutoff.

    The cutoff is interpolated linearly from ``lenient``, at level 1, to ``strict``.
    """

    name: str
    signal: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff at ``level``, or null at level 0, where no rule applies."""
        return F.when(level > 0, self.lenient + (level - 1) * self._step)

    def first_rejecting_level(self) -> Column:
        return F.greatest(
            F.floor((F.expr(self.signal) - self.lenient) / self._step) + 2, F.lit(1)
        )

    @property
    def _step(self) -> float:
        return (self.strict - self.lenient) / (LEVELS - 1)


RULES = (
    Rule("symbols", "n_symbols / n_words", 1.0, 0.05),
    Rule("duplicate_lines", "n_dup_lines / n_lines", 0.95, 0.3),
    Rule("capitals", "n_capitals / word_chars", 0.7, 0.15),
    Rule("stutters", "n_stutters / n_words", 0.8, 0.1),
    Rule("long_words", "word_chars / n_words", 30.0, 10.0),
    Rule("short_words", "word_chars / n_words", 1.1, 3.0),
)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each document's quality signals, ``kept`` flag and ``rejected_by`` rule names.

    A document is ``base_failed`` if it has fewer than 10 words or over 20% of its words are in
    repeated 5-grams; this includes empty and null texts. Other documents are checked against the
    rules at their stratum's ``level``. With probability ``confidence``, jointly over all strata,
    that level rejects at most ``max_false_rejection`` of the good documents that pass the base
    check, provided that the labelled ones (``labels.quality`` = 1) are a random sample of them.

    Null is treated as its own stratum, and null labels are ignored. A stratum with too few labels
    to establish the bound stays at level 0, where only the base check applies.
    """
    signals = checkpoint_rows(compute_quality_signals(docs, strata))
    levels = calibrate(signals, labels, max_false_rejection, confidence, rules)
    return apply_rules(signals, levels, rules)


def compute_quality_signals(docs: DataFrame, strata: Sequence[str] = ()) -> DataFrame:
    """Compute quality signals over each full text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>`` and
    ``n_capitals`` the letters A to Z. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts words in a 5-gram that occurs
    more than once in the text, and ``n_stutters`` words equal to the previous word. ``stratum``
    holds the ``strata`` columns as JSON.
    """
    stratum = F.to_json(F.struct(*strata)) if strata else F.lit("{}")
    schema = ", ".join(f"{name} bigint" for name in _BASE_SIGNALS + _EXTRA_SIGNALS)
    signals = map_texts(
        select_texts(docs, stratum.alias("stratum")), _count_signals, schema
    )
    return signals.withColumn("base_failed", F.expr(_BASE_FAILED_CONDITION))


def calibrate(
    signals: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each labelled stratum's ``level``, holdout counts, risk bound and ``cutoffs``."""
    severity = F.least(
        F.lit(LEVELS + 1), *(rule.first_rejecting_level() for rule in rules)
    )
    holdout = signals.where(~F.col("base_failed")).join(
        select_labels(labels, "quality"), "doc_id"
    )
    histogram = checkpoint_rows(
        holdout.groupBy("stratum", severity.alias("severity")).agg(
            F.count_if("label").alias("good"), F.count_if(~F.col("label")).alias("bad")
        )
    )
    alpha = (1 - confidence) / max(histogram.select("stratum").distinct().count(), 1)
    levels = histogram.groupBy("stratum").applyInPandas(
        lambda counts: _choose_level(max_false_rejection, alpha, counts),
        _CALIBRATION_SCHEMA,
    )
    cutoffs = (rule.cutoff(F.col("level")).alias(rule.name) for rule in rules)
    return levels.withColumn("cutoffs", F.struct(*cutoffs))


def apply_rules(
    signals: DataFrame, levels: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Apply the rules at the levels that ``calibrate`` selected on these or earlier documents."""
    levels = levels.select("stratum", "level", "risk_bound")
    joined = lookup_join(signals, levels, ["stratum"], "left", spread_by=["doc_id"])
    level = F.coalesce("level", F.lit(0))
    base_passed = ~F.col("base_failed")
    violations = (
        F.when(rule.first_rejecting_level() <= level, rule.name) for rule in rules
    )
    failed_rules = F.when(base_passed, F.array_compact(F.array(*violations))).otherwise(
        F.array()
    )
    return joined.select(
        "doc_id",
        *_BASE_SIGNALS,
        "base_failed",
        (base_passed & (F.size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("rejected_by"),
        *_EXTRA_SIGNALS,
        "stratum",
        level.alias("level"),
        F.coalesce("risk_bound", F.lit(0.0)).alias("risk_bound"),
    )


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the exact (Clopper-Pearson) upper bound on the rate at significance ``alpha``."""
    if events >= trials:
        return 1.0
    low, high = events / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        below_bound = _binomial_cdf(events, trials, rate) > alpha
        low, high = (rate, high) if below_bound else (low, rate)
    return high


def _binomial_cdf(events: int, trials: int, rate: float) -> float:
    """Compute the binomial CDF below the mean, summing from the largest term until convergence."""
    log_comb = lgamma(trials + 1) - lgamma(events + 1) - lgamma(trials - events + 1)
    total = term = exp(log_comb + events * log(rate) + (trials - events) * log1p(-rate))
    while events and term > 1e-17 * total:
        term *= events * (1 - rate) / ((trials - events + 1) * rate)
        total, events = total + term, events - 1
    return total


def _choose_level(
    max_risk: float, alpha: float, histogram: pd.DataFrame
) -> pd.DataFrame:
    """Select a stratum's valid level with the fewest misclassifications (the middle one if tied)."""
    good_rejected, bad_rejected = (
        arrays.sum_by(histogram["severity"], histogram[label], LEVELS + 2).cumsum()
        for label in ("good", "bad")
    )
    bounds = [0.0]
    for rejected in good_rejected[1 : LEVELS + 1]:
        bound = binomial_upper_bound(int(rejected), int(good_rejected[-1]), alpha)
        if bound > max_risk:
            break
        bounds.append(bound)
    net_errors = (good_rejected - bad_rejected)[: len(bounds)]
    best_levels = np.flatnonzero(net_errors == net_errors.min())
    level = best_levels[len(best_levels) // 2]
    return pd.DataFrame(
        [
            (
                histogram["stratum"][0],
                level,
                good_rejected[-1],
                good_rejected[level],
                bounds[level],
            )
        ]
    )


def _count_signals(texts: pa.Array) -> Columns:
    data, offsets = arrays.get_string_buffers(texts)
    words = arrays.find_word_spans(data, offsets)
    lines = arrays.find_line_spans(data, offsets)
    doc_indices = words.owners
    hashes = arrays.hash_spans(data, words.starts, words.lengths)

    ngram_starts, ngram_hashes = arrays.hash_windows(
        hashes, doc_indices, range(_REPEAT_WINDOW)
    )
    doc_ngram_keys = arrays.combine(ngram_hashes, doc_indices[ngram_starts])
    _, inverse, ngram_counts = np.unique(
        doc_ngram_keys, return_inverse=True, return_counts=True
    )
    in_repeated_ngram = np.zeros(len(hashes), bool)
    in_repeated_ngram[
        ngram_starts[ngram_counts[inverse] > 1, None] + np.arange(_REPEAT_WINDOW)
    ] = True

    line_hashes = arrays.hash_spans(data, lines.starts, lines.lengths)
    is_dup_line = np.ones(len(line_hashes), bool)
    is_dup_line[
        np.unique(arrays.combine(line_hashes, lines.owners), return_index=True)[1]
    ] = False
    repeats_previous = (hashes[1:] == hashes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )

    def count_matching_bytes(byte_lookup: np.ndarray) -> np.ndarray:
        return arrays.count_per_segment(byte_lookup.take(data), offsets)

    return {
        "n_words": words.counts,
        "word_chars": np.diff(offsets)
        - count_matching_bytes(arrays.IS_SPACE | ~arrays.IS_UTF8_START_BYTE),
        "n_symbols": count_matching_bytes(_IS_SYMBOL),
        "n_dup_lines": arrays.count_per_segment(is_dup_line, lines.offsets),
        "n_repeat_words": arrays.count_per_segment(in_repeated_ngram, words.offsets),
        "n_lines": lines.counts,
        "n_capitals": count_matching_bytes(_IS_UPPERCASE),
        "n_stutters": arrays.count_per_segment(repeats_previous, words.offsets),
    }
