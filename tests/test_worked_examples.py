"""Test reports on a small synthetic dataset against hand-computed expected rows."""

import pytest

from chatsieve.catalog import all_jobs
from tests.support import (
    START,
    assert_same_rows,
    at,
    make_word_update,
    make_block_update,
    make_message,
    collect_rows,
    write_tables,
)

JOBS = all_jobs()
DAY = START.date()
T = [at(minutes=minute) for minute in range(13)]

SAMPLE_INPUTS = {
    "block_updates": [
        make_block_update(1, "ann", "Bob", ts=T[1]),
        make_block_update(6, "bob", "ann", "ann", ts=T[6]),
        make_block_update(20, "cy", "bob", ts=T[3]),
    ],
    "word_updates": [
        make_word_update(2, "Idiot", ts=T[2]),
        make_word_update(3, "bad word", ts=T[3]),
        make_word_update(9, "Idiot", False, ts=T[9]),
        make_word_update(10, "ham", False, ts=T[10]),
    ],
    "messages": [
        make_message(4, "bob", "ann", "you idiot", ts=T[4]),
        make_message(5, "bob", "cy", "IDIOT idiot ***", ts=T[5]),
        make_message(7, "cy", "ann", "you idiot", ts=T[7]),
        make_message(8, "bob", "ann", "idiot! idiots", key="Ann", ts=T[8]),
        make_message(11, "ann", "cy", "bad  word idiot ", ts=T[11]),
        make_message(12, None, "ann", "hi", ts=T[12]),
    ],
    "user_quotas": [("ann", 1), ("bob", 2), ("Bob", 0), ("dee", 3)],
    "receipts": [
        (seq, T[minute], None)
        for seq, minute in [
            (4, 4),
            (5, 6),
            (5, 7),
            (7, 1),
            (8, 8),
            (8, 8),
            (11, 11),
            (99, 0),
        ]
    ],
    "word_batches": [(1, START, ["You", "idiot"], [])],
    "topic_records": [
        ("t", 0, offset, T[minute], None, None)
        for offset, minute in [(1, 5), (1, 5), (2, 4), (5, 6)]
    ],
    "documents": [(1, "Aa b. .Aa1.."), (2, "b")],
}

EXPECTED = {
    "mutual_blocks": [("ann", "bob", 1, 6, "ann")],
    "feud_groups": [("ann", "ann", 2), ("bob", "ann", 2)],
    "most_blocked_users": [(1, "bob", 2, 1), (2, "ann", 1, 6)],
    "block_evidence": [(4, "ann", "bob", 1, T[1], "Bob")],
    "block_pair_traffic": [
        ("ann", "bob", 1, 0, 1, T[4]),
        ("bob", "ann", 6, 0, 0, None),
        ("cy", "bob", 20, 1, 0, None),
    ],
    "misrouted_block_leaks": [(8, "Ann", "ann", "bob", "key_case")],
    "late_block_verdicts": [(5, T[5], "cy", "bob", "leaked", 20, T[3])],
    "name_case_collisions": [("bob", 1, 1, 1), ("Bob", 1, 1, 1)],
    "block_list_history": [
        (1, "ann", "ann", ["Bob"], 1),
        (6, "bob", "bob", ["ann"], 1),
        (20, "cy", "cy", ["bob"], 1),
    ],
    "block_evasion_copies": [(7, "ann", "cy", 4, "bob")],
    "banned_dictionary": [("idiot", 2, 1, False), ("bad word", 3, 1, True)],
    "ban_intervals": [("Idiot", 2, 9, T[2], T[9]), ("bad word", 3, None, T[3], None)],
    "dictionary_audit": [
        ("bad word", "unmatchable", 3),
        ("ham", "lift_without_ban", 10),
        ("Idiot", "lift_ignored", 9),
    ],
    "word_hit_counts": [("idiot", 4, 3, 3), ("bad word", 0, 0, 0)],
    "lifted_word_overmasking": [("idiot", 1, 1, 11, 11)],
    "proposed_ban_impact": [("you", 1, 2, 2, 0)],
    "ban_effect": [("idiot", T[2], 0, 4), ("bad word", T[3], 0, 0)],
    "punctuation_evasions": [(8, "idiot", 1)],
    "lookalike_tokens": [("idiot!", "idiot", 1), ("idiots", "idiot", 1)],
    "embedded_banned_words": [("idiot!", "idiot", 1), ("idiots", "idiot", 1)],
    "banned_phrase_hits": [(11, "bad word", 1)],
    "word_spread": [
        ("idiot", "bob", 4, None, "bob", 0),
        ("idiot", "cy", 7, "bob", "bob", 1),
        ("idiot", "ann", 11, "cy", "bob", 2),
    ],
    "reconcile": [(6, 6, 1, 4, 0, 1, 1, False)],
    "receipt_audit": [
        (5, "repeated", 2, T[6], T[7]),
        (12, "unfinished", 0, None, None),
        (99, "stray", 1, T[0], T[0]),
    ],
    "backlog_by_minute": [
        *((T[minute], 1, 1, 0) for minute in (4, 7, 8, 11)),
        (T[5], 1, 0, 1),
        (T[6], 0, 1, 0),
        (T[12], 1, 0, 1),
    ],
    "topic_offset_audit": [("t", 0, 1, 5, 3, 1, 2, 1, 1)],
    "mask_counts": [
        (5, "cy", "bob", 3, 1),
        (7, "ann", "cy", 1, 0),
        (8, "ann", "bob", 0, 0),
        (11, "cy", "ann", 1, 0),
    ],
    "inbox_latest": [
        ("ann", 1, 8, T[8], "bob", "idiot! idiots", 2),
        ("ann", 2, 7, T[7], "cy", "you ***", 2),
        ("cy", 1, 11, T[11], "ann", "bad  word ***", 2),
        ("cy", 2, 5, T[5], "bob", "*** *** ***", 2),
    ],
    "moderation_rollup": [
        (*grain, 1, 1, 4, 3, 3)
        for grain in [("hour", DAY, 0), ("day", DAY, None), ("total", None, None)]
    ],
    "sender_scorecard": [
        ("bob", 3, 1, 2, 1, 3, 2, 2 / 3),
        ("cy", 1, 0, 1, 1, 1, 0, 1.0),
        ("ann", 1, 0, 1, 1, 1, 1, 1.0),
    ],
    "top_offenders_daily": [
        (DAY, 1, "bob", 3, 2),
        (DAY, 2, "ann", 1, 1),
        (DAY, 3, "cy", 1, 1),
    ],
    "quota_usage": [
        ("ann", 1, 1, 1, 0, 0, None),
        ("bob", 2, 3, 2, 1, 0, 8),
        ("Bob", 0, 0, 0, 0, 0, None),
        ("cy", None, 1, 0, 1, 0, 7),
        ("dee", 3, 0, 0, 0, 3, None),
    ],
    "sentences": [(1, 0, "Aa b"), (1, 1, " "), (1, 2, "Aa1"), (2, 0, "b")],
    "vocabulary": [("Aa", 2, 1), ("b", 2, 2)],
    "unlisted_words": [("you", 2), ("idiots", 1), ("bad", 1), ("word", 1), ("hi", 1)],
    "trending_tokens": [
        (DAY, rank, token, 2 if token == "you" else 1, 0)
        for rank, token in enumerate("you *** bad hi idiot! idiots word".split(), 1)
    ],
    "mask_words_asof_latest": [
        (4, "you ***", 1),
        (5, "*** *** ***", 2),
        (7, "you ***", 1),
        (8, "idiot! idiots", 0),
        (11, "bad  word idiot", 0),
        (12, "hi", 0),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: collect_rows(
        JOBS[name](spark, write_tables(tmp_path, **tables))
    )


def make_messages(*message_args):
    return [make_message(seq, *args) for seq, args in enumerate(message_args, 1)]


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(run, name):
    assert_same_rows(run(name, **SAMPLE_INPUTS), EXPECTED[name])


def test_only_delivered_reply_ends_unanswered_streak(run):
    bob_to_ann = ("Bob", "ann")
    messages = make_messages(
        *[bob_to_ann] * 4,
        ("ann", "bob"),
        bob_to_ann,
        bob_to_ann,
        ("ann", "bob"),
        (*bob_to_ann, "spam"),
        bob_to_ann,
        bob_to_ann
    )
    policy = {
        "block_updates": [make_block_update(-2, "bob", "cy")],
        "word_updates": [make_word_update(-1, "spam")],
    }
    assert run("unanswered_streaks", messages=messages, **policy) == []
    messages[7] = make_message(8, "ann", "bob", None)
    assert run("unanswered_streaks", messages=messages, **policy) == [
        ("bob", "ann", 6, 11, 5, 1)
    ]


def test_pile_on_requires_three_offenders_and_half_of_senders(run):
    offending_messages = [
        (sender, receiver, "spam") for sender in "aAbc" for receiver in ("ann", "desk")
    ]
    clean_messages = [(sender, "ann") for sender in "def"] + [
        (sender, "desk") for sender in "defg"
    ]
    actual = run(
        "pile_ons",
        messages=make_messages(*offending_messages, *clean_messages),
        word_updates=[make_word_update(0, "spam")],
    )
    assert actual == [("ann", DAY, 3, 6, 4)]


def test_block_is_suggested_when_two_contacts_block_sender(run):
    sender_receiver_pairs = [
        ("ann", "cy"),
        ("ann", "dee"),
        ("bob", "ann"),
        ("eve", "cy"),
        ("bob", "eve"),
    ]
    block_updates = [
        make_block_update(-1, "cy", "BOB"),
        make_block_update(-2, "Dee", "bob"),
    ]
    actual = run(
        "block_suggestions",
        messages=make_messages(*sender_receiver_pairs),
        block_updates=block_updates,
    )
    assert actual == [("ann", "bob", 2)]


def test_mass_mailing_requires_ten_distinct_receivers(run):
    at_threshold = [("Bob", receiver, "Buy  NOW") for receiver in "abcdefghijJ"]
    below_threshold = [("cy", receiver, "buy now") for receiver in "abcdefghiI"]
    actual = run(
        "mass_mailings", messages=make_messages(*at_threshold, *below_threshold)
    )
    assert actual == [("bob", DAY, "buy now", 10, 11, START, START)]
