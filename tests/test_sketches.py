"""Tests that sketch estimates match exact results within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from math import ceil, floor

import pytest

from chatsieve.sketches.block_filter import approx_block_filter
from chatsieve.sketches.traffic import (
    approx_daily_reach,
    approx_finish_latency,
    approx_frequent_tokens,
    estimate_reach,
)
from tests.brute_force import load_block_pairs, fold, folded_tokens
from tests.support import get_file_mtimes, load, collect_rows


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, awkward_dir, data_root):
    """Use the largest sample as well as the edge cases, since sketches are exact on small inputs."""
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_reach_is_within_tolerance_for_day_week_and_custom_range(
    spark, data_dir, tmp_path
):
    pairs_by_day = defaultdict(list)
    for m in load(data_dir, "messages"):
        if m.sender is not None and m.receiver is not None:
            pairs_by_day[m.ts.date()].append((m.sender, m.receiver))

    def get_expected_reach(start, end):
        pairs = {
            p
            for day, day_pairs in pairs_by_day.items()
            if start <= day <= end
            for p in day_pairs
        }
        return pytest.approx(
            (len({sender for sender, _ in pairs}), len(pairs)), rel=0.05, abs=2
        )

    rows = collect_rows(approx_daily_reach(spark, data_dir, str(tmp_path)))
    assert sorted(row.utc_day for row in rows) == sorted(pairs_by_day)
    for row in rows:
        assert row.message_count == len(pairs_by_day[row.utc_day])
        assert (row.senders, row.pairs) == get_expected_reach(row.utc_day, row.utc_day)
        week_start = row.utc_day - timedelta(6)
        assert (row.senders_7d, row.pairs_7d) == get_expected_reach(
            week_start, row.utc_day
        )
    date_range = (date(2025, 3, 2), date(2025, 3, 20))
    assert collect_rows(estimate_reach(spark, str(tmp_path), *date_range))[
        0
    ] == get_expected_reach(*date_range)


def test_latency_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    receipts = defaultdict(list)
    latencies = defaultdict(list)
    for receipt in load(data_dir, "receipts"):
        receipts[receipt.seq].append(receipt.finished_ts)
    for m in load(data_dir, "messages"):
        if m.seq in receipts:
            elapsed_ms = (min(receipts[m.seq]) - m.ts) // timedelta(milliseconds=1)
            latencies[m.ts.date()].append(max(elapsed_ms, 0))

    rows = collect_rows(approx_finish_latency(spark, data_dir))
    assert sorted(row.utc_day for row in rows) == sorted(latencies)
    for day, finished_count, *estimates in rows:
        sorted_latencies = sorted(latencies[day])
        assert finished_count == len(sorted_latencies)
        for p, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(floor((p - 0.005) * finished_count), 1)
            assert (
                estimate
                in sorted_latencies[min_rank - 1 : ceil((p + 0.005) * finished_count)]
            )


def test_finds_all_frequent_tokens_with_bounded_count_error(spark, data_dir):
    exact_counts = Counter(
        t for m in load(data_dir, "messages") for t in folded_tokens(m.content)
    )
    total = exact_counts.total()
    rows = collect_rows(approx_frequent_tokens(spark, data_dir))
    assert {row.token for row in rows} >= {
        t for t, n in exact_counts.items() if n >= 0.001 * total
    }
    for row in rows:
        assert row.total_tokens == total
        assert exact_counts[row.token] >= 0.0008 * total
        assert abs(row.occurrences - exact_counts[row.token]) <= 0.0002 * total


def test_block_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, data_dir, either_join, tmp_path
):
    blocked_pairs = load_block_pairs(data_dir)
    pair_by_seq = {
        m.seq: (m.record_key, fold(m.sender)) for m in load(data_dir, "messages")
    }
    unblocked_pairs = {
        pair for pair in pair_by_seq.values() if None not in pair
    } - blocked_pairs

    flagged_seqs = [
        row.seq
        for row in collect_rows(approx_block_filter(spark, data_dir, str(tmp_path)))
    ]
    false_positives = {pair_by_seq[seq] for seq in flagged_seqs} - blocked_pairs
    positive_pairs = blocked_pairs | false_positives
    assert sorted(flagged_seqs) == sorted(
        seq for seq, pair in pair_by_seq.items() if pair in positive_pairs
    )
    assert false_positives <= unblocked_pairs
    assert len(false_positives) <= 0.01 * len(unblocked_pairs) + 5
    assert (
        sum(path.stat().st_size for path in get_file_mtimes(tmp_path))
        <= 4 * len(blocked_pairs) + 4096
    )
