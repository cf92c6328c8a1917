"""Test graph algorithms on pathological graphs, and analyses against pure Python references."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from chatsieve.graphs import algorithms
from chatsieve.graphs.algorithms import (
    symmetrize_edges,
    connected_components,
    find_forest_roots,
    k_core,
)
from chatsieve.graphs.blocks import sender_reputation
from chatsieve.graphs.chats import abuse_core, chat_communities
from chatsieve.plans.scratch import table_and_measure
from tests.brute_force import banned_words, load_block_pairs, fold, folded_tokens
from tests.support import (
    assert_same_rows,
    make_word_update,
    load,
    make_message,
    collect_rows,
    write_tables,
)


def create_edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "node bigint, other bigint")


def compute_expected_reputation(data_dir):
    pairs = {(fold(m.sender), fold(m.receiver)) for m in load(data_dir, "messages")}
    blocked_pairs = {
        frozenset((fold(owner), name)) for owner, name in load_block_pairs(data_dir)
    }
    index = {
        name: i
        for i, name in enumerate({name for pair in pairs for name in pair if name})
    }
    adjacency = np.zeros((len(index), len(index)))
    for src, dst in pairs:
        if src and dst and src != dst and frozenset((src, dst)) not in blocked_pairs:
            adjacency[index[dst], index[src]] = 1
    out_degree = adjacency.sum(axis=0)
    transition = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(index)
    )
    teleport = np.full(len(index), 0.15 / len(index))
    scores = np.linalg.solve(np.eye(len(index)) - 0.85 * transition, teleport)
    return {
        name: (pytest.approx(scores[i], rel=0.01), out_degree[i])
        for name, i in index.items()
    }


def test_connected_components_of_long_chains(spark):
    shuffled = random.Random(1).sample(range(1000, 1300), 300)
    edges_df = create_edges_df(
        spark, [*pairwise(range(500)), *pairwise(shuffled), (2000, 2001)]
    )
    expected = [(n, 0) for n in range(500)] + [(n, 1000) for n in shuffled]
    assert_same_rows(
        collect_rows(connected_components(edges_df)),
        [*expected, (2000, 2000), (2001, 2000)],
    )


def test_roots_and_depths_of_a_deep_tree(spark):
    parents = [(0, None), (-1, None), *((n, n - 1) for n in range(1, 1000))]
    roots_df = find_forest_roots(
        spark.createDataFrame(parents, "node bigint, parent bigint")
    )
    assert_same_rows(
        collect_rows(roots_df.select("node", "root", "depth")),
        [(-1, -1, 0), *((n, 0, n) for n in range(1000))],
    )


@pytest.mark.parametrize(("length", "edges_per_task"), [(500, 10_000), (16, 0)])
def test_k_core_iteratively_prunes_triangle_strip(
    spark, monkeypatch, length, edges_per_task
):
    monkeypatch.setattr(algorithms, "_STEPS_BEFORE_SPLITTING", 7)
    monkeypatch.setattr(algorithms, "_EDGES_PER_TASK", edges_per_task)
    clique_edges = [*combinations(range(4), 2), *combinations(range(-4, 0), 2)]
    strip_edges = [(n, n - offset) for n in range(4, length) for offset in (1, 2)]
    core_df = k_core(
        symmetrize_edges(create_edges_df(spark, clique_edges + strip_edges)), 3
    )
    assert_same_rows(collect_rows(core_df), [(n, 3) for n in range(-4, 4)])


def test_abuse_core(spark, data_dir, either_join):
    banned = banned_words(data_dir)
    abusive_messages = [
        m for m in load(data_dir, "messages") if banned & set(folded_tokens(m.content))
    ]
    edges = {
        (fold(m.sender), fold(m.receiver))
        for m in abusive_messages
        if m.sender and m.receiver
    }
    neighbors = defaultdict(set)
    for src, dst in edges:
        if src != dst and (dst, src) in edges:
            neighbors[src].add(dst)
    core = set(neighbors)
    while low_degree_users := {
        user for user in core if len(neighbors[user] & core) < 3
    }:
        core -= low_degree_users
    expected = [
        (user, len(neighbors[user] & core), len(neighbors[user])) for user in core
    ]
    assert expected
    assert_same_rows(collect_rows(abuse_core(spark, data_dir)), expected)


def test_reputation_is_within_one_percent_of_exact_solution(spark, data_dir):
    rows = collect_rows(sender_reputation(spark, data_dir))
    assert {
        r.user_name: (r.score, r.out_links) for r in rows
    } == compute_expected_reputation(data_dir)
    assert sum(r.score for r in rows) == pytest.approx(1)


def test_reputation_with_a_hub_split_into_chunks(
    spark, tmp_path, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(algorithms, "_LINKS_PER_CHUNK", 7)
    pairs = [("hub", f"u{n}") for n in range(100)] + [
        (f"u{n}", "hub") for n in range(20)
    ]
    data_dir = write_tables(
        tmp_path, messages=[make_message(i, *pair) for i, pair in enumerate(pairs)]
    )
    rows = collect_rows(sender_reputation(spark, data_dir))
    assert {
        r.user_name: (r.score, r.out_links) for r in rows
    } == compute_expected_reputation(data_dir)


@pytest.mark.parametrize(
    "links",
    [[(0, 1), (1, 0)], [(0, 1)], [*pairwise(range(60)), (59, 20)]],
    ids=["balanced from the start", "one link", "a long way into a long cycle"],
)
def test_reputation_converges_when_extrapolation_is_ineffective(spark, tmp_path, links):
    messages = [
        make_message(seq, f"u{src}", f"u{dst}") for seq, (src, dst) in enumerate(links)
    ]
    data_dir = write_tables(tmp_path, messages=messages)
    rows = collect_rows(sender_reputation(spark, data_dir))
    assert {
        r.user_name: (r.score, r.out_links) for r in rows
    } == compute_expected_reputation(data_dir)


def test_planted_communities_are_detected_despite_hub_and_ranked_by_abuse_rate(
    spark, tmp_path
):
    # Synthetic chats: five communities of twelve users, all of whom also chat with one help desk.
    rng = random.Random(3)
    chats = []
    for community in range(5):
        users = [f"{community}-{n}" for n in range(12)]
        for _ in range(150):
            chats.append(
                (
                    *rng.sample(users, 2),
                    "spam" if rng.random() < community / 5 else "hi",
                )
            )
        chats += [(user, "desk") for user in users] + [("desk", user) for user in users]
        chats.append((users[0], f"{(community + 1) % 5}-1"))
    chats += [("loner", "LONER"), (None, "0-0"), ("0-0", "")]
    messages = [make_message(seq, *chat) for seq, chat in enumerate(chats, 1)]
    data_dir = write_tables(
        tmp_path, messages=messages, word_updates=[make_word_update(0, "spam")]
    )

    rows = collect_rows(chat_communities(spark, data_dir))
    community_by_user = {row.user_name: row.circle_id for row in rows}
    community_sizes = Counter(community_by_user.values())
    abuse_flags = defaultdict(list)
    for sender, receiver, *text in chats:
        if sender in community_by_user and receiver in community_by_user:
            abuse_flags[community_by_user[sender]].append(text == ["spam"])
    abuse_rates = sorted(map(np.mean, abuse_flags.values()), reverse=True)
    assert len(rows) == 61
    for row in rows:
        assert row.user_name == "desk" or row.user_name[0] == row.circle_id[0]
        assert row.circle_size == community_sizes[row.circle_id] in (12, 13)
        assert (
            row.trouble_share
            == np.mean(abuse_flags[row.circle_id])
            == abuse_rates[row.circle_rank - 1]
        )


def test_sample_communities_have_mostly_internal_traffic(spark, sample_dir):
    rows = collect_rows(chat_communities(spark, sample_dir))
    communities = {row.circle_id: row for row in rows}.values()
    assert max(community.circle_size for community in communities) < len(rows) / 4
    assert sum(c.sent * c.internal_share for c in communities) > 0.6 * sum(
        c.sent for c in communities
    )


def test_nearly_all_communities_in_larger_sample_have_at_least_half_internal_traffic(
    spark, data_root
):
    rows = collect_rows(chat_communities(spark, str(data_root / "sf0.1")))
    communities = {row.circle_id: row for row in rows}.values()
    assert (
        np.mean([community.internal_share >= 0.5 for community in communities]) >= 0.95
    )
    assert all(1 < community.circle_size < len(rows) / 10 for community in communities)


def test_labels_propagate_to_all_node_chunks_without_broadcast(
    spark, monkeypatch, capsys
):
    def explain_and_measure(step_df, **metrics):
        step_df.explain(extended=True)
        return table_and_measure(step_df, **metrics)

    monkeypatch.setattr(algorithms, "table_and_measure", explain_and_measure)
    monkeypatch.setattr(algorithms, "_LINKS_PER_CHUNK", 2)
    clique_edges = [*combinations(range(6), 2), *combinations(range(6, 12), 2)]
    communities_df = algorithms.detect_communities(
        symmetrize_edges(create_edges_df(spark, clique_edges)).selectExpr(
            "*", "1 weight"
        )
    )
    assert_same_rows(
        collect_rows(communities_df), [(n, 5 if n < 6 else 11) for n in range(12)]
    )
    joins = [
        line for line in capsys.readouterr().out.splitlines() if "Join Inner" in line
    ]
    assert joins and not any("broadcast" in join for join in joins)
