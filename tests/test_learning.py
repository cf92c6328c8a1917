"""Tests for model quality on held-out data, data leakage and model persistence."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from chatsieve.learning.abuse import learn_abuse_score, score_messages
from chatsieve.learning.block_risk import learn_block_risk
from chatsieve.learning.models import load_model
from chatsieve.learning.segments import learn_sender_segments
from tests.brute_force import (
    area_under_roc,
    banned_words,
    fold,
    folded_tokens,
    listed_pairs,
)
from tests.support import (
    assert_same_rows,
    make_df,
    load,
    make_message,
    collect_rows,
    write_tables,
)


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_abuse_model_meets_holdout_auc_and_can_be_reloaded(spark, large_dir, tmp_path):
    scores = dict(collect_rows(learn_abuse_score(spark, large_dir, str(tmp_path))))
    messages = [m for m in load(large_dir, "messages") if m.content is not None]
    assert scores.keys() == {m.seq for m in messages}
    assert len({(m.content, scores[m.seq]) for m in messages}) == len(
        {m.content for m in messages}
    )

    labels = [
        r
        for r in load(large_dir, "message_reviews")
        if r.held_out and r.abusive is not None
    ]
    auc = area_under_roc((scores[r.seq], r.abusive) for r in labels if r.seq in scores)
    assert auc >= 0.85
    assert load(tmp_path, "quality")[0].area_under_roc == pytest.approx(auc, abs=0.005)

    saved_model = load_model(str(tmp_path))
    for row in collect_rows(
        score_messages(saved_model, make_df(spark, "messages", messages[:50]))
    ):
        assert row.score == pytest.approx(scores[row.seq])


def test_abuse_score_ignores_held_out_labels(spark, awkward_dir, tmp_path):
    labels = load(awkward_dir, "message_reviews")
    flipped_labels = [
        r._replace(abusive=not r.abusive) if r.held_out else r for r in labels
    ]
    messages = load(awkward_dir, "messages")
    flipped_dir = write_tables(
        tmp_path, messages=messages, message_reviews=flipped_labels
    )
    scores = dict(collect_rows(learn_abuse_score(spark, awkward_dir)))
    assert all(0 <= score <= 1 for score in scores.values())
    assert dict(collect_rows(learn_abuse_score(spark, flipped_dir))) == pytest.approx(
        scores
    )


def test_abuse_score_is_neutral_for_single_class_training_data(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        messages=[
            make_message(1, "a", "b", "x"),
            make_message(2, "a", "b", ""),
            make_message(3, "a", "b", None),
        ],
        message_reviews=[
            (1, True, False),
            (2, False, True),
            (3, False, False),
            (4, False, False),
        ],
    )
    assert dict(collect_rows(learn_abuse_score(spark, input_dir))) == {1: 0.5, 2: 0.5}


def test_block_risk_meets_auc_threshold_on_last_week(spark, large_dir, tmp_path):
    rows = collect_rows(learn_block_risk(spark, large_dir, str(tmp_path)))
    auc = area_under_roc((row.risk, row.blocked_later) for row in rows)
    assert auc >= 0.7
    assert load(tmp_path, "quality")[0].area_under_roc == pytest.approx(auc, abs=0.005)
    assert load_model(str(tmp_path)).stages


def test_block_risk_scores_unblocked_pairs_without_data_leakage(
    spark, awkward_dir, tmp_path
):
    logs = {
        name: load(awkward_dir, name)
        for name in ("messages", "block_updates", "word_updates")
    }
    latest_message = max(logs["messages"], key=lambda m: m.ts)
    cutoff = latest_message.ts - timedelta(hours=168)
    pre_cutoff_logs = {
        name: [row for row in rows if row.ts < cutoff] for name, rows in logs.items()
    }
    all_blocks, prior_blocks = (
        set().union(*map(listed_pairs, t["block_updates"]))
        for t in (logs, pre_cutoff_logs)
    )
    unblocked_pairs = {
        (m.record_key, fold(m.sender)) for m in pre_cutoff_logs["messages"]
    } - prior_blocks

    rows = collect_rows(learn_block_risk(spark, awkward_dir))
    assert_same_rows(
        [(row.record_key, row.sender, row.blocked_later) for row in rows],
        [(*pair, pair in all_blocks) for pair in unblocked_pairs if None not in pair],
    )
    pre_cutoff_logs["messages"].append(latest_message)
    pre_cutoff_rows = collect_rows(
        learn_block_risk(spark, write_tables(tmp_path, **pre_cutoff_logs))
    )
    assert {r[:2]: r.risk for r in pre_cutoff_rows} == pytest.approx(
        {r[:2]: r.risk for r in rows}
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_sender_clusters_are_compact_and_converged(spark, data_root, tmp_path, scale):
    input_dir = str(data_root / scale)
    banned = banned_words(input_dir)
    by_sender = defaultdict(list)
    for m in load(input_dir, "messages"):
        by_sender[fold(m.sender)].append(m)
    by_sender.pop(None, None)

    def compute_features(messages):
        keys = {m.record_key for m in messages} - {None}
        flagged_messages = [
            m for m in messages if banned & set(folded_tokens(m.content))
        ]
        return (
            len(messages),
            len(keys) / len(messages),
            len(flagged_messages) / len(messages),
        )

    rows = collect_rows(learn_sender_segments(spark, input_dir, str(tmp_path)))
    assert_same_rows(
        [r[:4] for r in rows],
        [(s, *compute_features(messages)) for s, messages in by_sender.items()],
    )

    features = np.array([(np.log(r.sent), r.spread, r.hit_share) for r in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([r.segment for r in rows])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), segments].sum()
        <= 0.45 * (features**2).sum()
    )
    assert len(load_model(str(tmp_path)).stages[-1].clusterCenters()) == 5


@pytest.mark.parametrize(("senders", "segments"), [("a", 1), ("abc", 1), ("aabc", 2)])
def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, tmp_path, senders, segments
):
    input_dir = write_tables(
        tmp_path, messages=[make_message(i, s, "z") for i, s in enumerate(senders)]
    )
    assert (
        len(
            {
                row.segment
                for row in collect_rows(learn_sender_segments(spark, input_dir))
            }
        )
        == segments
    )
