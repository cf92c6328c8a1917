"""Unit tests for the moderation operators. All chat messages are synthetic test data."""

import sys
import unicodedata

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chatsieve.functions.text import fold_case
from chatsieve.operators.block_lists import build_list_history
from chatsieve.operators.blocking import flag_blocked
from chatsieve.operators.masking import mask_words
from chatsieve.operators.moderation import moderate_messages
from chatsieve.operators.policy import Clock, Rules, build_block_rules, build_word_rules
from chatsieve.operators.word_flags import get_latest_flags
from tests import brute_force, support
from tests.support import (
    START,
    assert_same_rows,
    at,
    make_word_update,
    make_block_update,
    make_df,
    make_message,
    collect_rows,
)

BANNED_WORDS = ["spam", "данных", "οδος", "straße", "bad word", ""]
MASKING_CASES = {
    "buy spam now": "buy *** now",
    "SPAM Spam": "*** ***",
    "spam, (spam) spammer": "spam, (spam) spammer",
    "поток ДАННЫХ и данных,": "поток *** и данных,",
    " a  spam": " a  ***",
    "spam  ": "***",
    "ok  ": "ok",
    "a\tspam\nb": "a\tspam\nb",
    "spam \n": "*** \n",
    "": "",
    "   ": "",
    "a bad word": "a bad word",
    "ΟΔΟΣ οδοσ": "*** ***",
    "STRASSE Straße": "STRASSE ***",
    "*** spam": "*** ***",
    "x spam " * 20_000: ("x *** " * 20_000).rstrip(),
    None: None,
}

BLOCK_UPDATES = [
    make_block_update(1, "u1", "u2", "u2"),
    (5, START, "u1", "renamed", ["U3", "u2", "U2"]),
    make_block_update(7, "u1"),
    (8, START, "u4", "u4", None),
]
# Each case is (message, blocked given all updates, blocked given only earlier updates).
BLOCKING_CASES = [
    (make_message(2, "u2", "u1"), True, True),
    (make_message(3, "u3", "u1"), True, False),
    (make_message(4, "u1", "u2", blocked=True), False, False),
    (make_message(5, "u3", "u1"), True, False),
    (make_message(6, "u3", "u1"), True, True),
    (make_message(9, "u2", "U1"), False, False),
    (make_message(10, "u2", "u9", key="u1"), True, True),
    (make_message(11, "u2", "u4"), False, False),
    (make_message(12, "u2", "u1", key=None), False, False),
    (make_message(13, " u2", "u1"), False, False),
]


def masked(spark, texts, word_updates_df):
    messages_df = make_df(
        spark, "messages", [make_message(i, "a", "b", t) for i, t in enumerate(texts)]
    )
    masked_df = mask_words(messages_df, build_word_rules(word_updates_df))
    return dict(collect_rows(masked_df.select("content", "masked_content")))


def create_word_bans_df(spark, words):
    return make_df(
        spark,
        "word_updates",
        [make_word_update(seq, word) for seq, word in enumerate(words)],
    )


def test_fold_case_matches_reference_for_all_assigned_characters(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    text = "".join(
        c for c in characters if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    )
    folded = (
        spark.createDataFrame([(text,)], "text string")
        .select(fold_case("text"))
        .first()[0]
    )
    pairs = zip(folded, brute_force.fold(text), strict=True)
    assert [
        (actual, expected) for actual, expected in pairs if actual != expected
    ] == []


def test_masking_cases(spark, either_join):
    assert (
        masked(spark, MASKING_CASES, create_word_bans_df(spark, BANNED_WORDS))
        == MASKING_CASES
    )


@pytest.mark.parametrize(
    "setting",
    [
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"},
        {"spark.sql.execution.arrow.useLargeVarTypes": "true"},
        {"spark.sql.ansi.enabled": "false"},
    ],
)
def test_masking_does_not_depend_on_session_settings(spark, setting):
    with support.settings(spark, setting):
        assert (
            masked(spark, MASKING_CASES, create_word_bans_df(spark, BANNED_WORDS))
            == MASKING_CASES
        )


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    texts=st.lists(st.text(" iİıσςΣ*\n", max_size=8), min_size=100, max_size=200),
    words=st.lists(st.text(" iIς*", max_size=2), max_size=6),
)
def test_masking_matches_reference_and_is_idempotent(spark, either_join, texts, words):
    is_banned = set(map(brute_force.fold, words)).__contains__
    expected = {text: brute_force.mask(text, is_banned) for text in texts}
    expected |= {masked_text: masked_text for masked_text in expected.values()}
    assert masked(spark, expected, create_word_bans_df(spark, words)) == expected


def test_unbans_apply_only_when_using_latest_flags(spark):
    flags = "a+ b+ b- c- d- d+ E+ e- f+ f?".split()
    flag_values = {"+": True, "-": False, "?": None}
    rows = [
        make_word_update(seq, word, flag_values[flag])
        for seq, (word, flag) in enumerate(flags)
    ]
    updates_df = make_df(spark, "word_updates", rows)
    text = "a b c d e f"
    assert masked(spark, [text], updates_df)[text] == "*** *** c *** *** ***"
    assert (
        masked(spark, [text], get_latest_flags(updates_df))[text]
        == "*** b c *** *** ***"
    )


@pytest.mark.parametrize(("clock", "column"), [(Clock.SNAPSHOT, 1), (Clock.ARRIVAL, 2)])
def test_blocking_cases(spark, either_join, clock, column):
    messages_df = make_df(spark, "messages", [case[0] for case in BLOCKING_CASES])
    block_rules = build_block_rules(
        make_df(spark, "block_updates", BLOCK_UPDATES), clock
    )
    flagged_df = flag_blocked(messages_df, block_rules)
    assert_same_rows(
        collect_rows(flagged_df.select("seq", "blocked")),
        [(case[0][0], case[column]) for case in BLOCKING_CASES],
    )


def test_block_lists_are_append_only_and_keep_initial_name(spark):
    assert_same_rows(
        collect_rows(
            build_list_history(make_df(spark, "block_updates", BLOCK_UPDATES))
        ),
        [
            (1, "u1", "u1", ["u2"], 1),
            (5, "u1", "u1", ["U3", "U2"], 3),
            (7, "u1", "u1", [], 3),
            (8, "u4", "u4", [], 0),
        ],
    )


def test_timestamp_moderation_applies_updates_with_equal_timestamp(spark, either_join):
    before_update_ts = at(microseconds=-1)
    messages = [
        make_message(1, None, "ann", "spam"),
        make_message(2, "bob", "ann", None),
        make_message(3, "cy", "ann", None),
        make_message(4, "bob", "ann", "spam "),
        make_message(5, "cy", "ann", "spam "),
        make_message(6, "bob", "ann", "spam ", ts=before_update_ts),
    ]
    moderated_df = moderate_messages(
        make_df(spark, "messages", messages),
        build_block_rules(
            make_df(spark, "block_updates", [make_block_update(9, "ann", "bob")]),
            Clock.TIMESTAMP,
        ),
        build_word_rules(
            make_df(spark, "word_updates", [make_word_update(9, "spam")]),
            Clock.TIMESTAMP,
        ),
    )
    assert collect_rows(
        moderated_df.orderBy("seq").select("outcome", "reason", "content", "hits")
    ) == [
        ("rejected", "null_sender", "spam", 0),
        ("blocked", None, None, 0),
        ("rejected", "null_content", None, 0),
        ("blocked", None, "spam ", 0),
        ("delivered", None, "***", 1),
        ("delivered", None, "spam", 0),
    ]


def test_masks_small_batch_with_large_dictionary(spark):
    words_df = spark.range(100_000).selectExpr(
        "concat(if(id % 2 = 0, 'w', 'я'), id) word", "0L since"
    )
    rows = [(1, "W0 w1 Я1 w99998 я99999 я999990 a  😀"), (2, None)]
    messages_df = spark.createDataFrame(rows, "seq bigint, content string")
    masked_df = mask_words(messages_df, Rules.of(words_df, Clock.ARRIVAL)).drop(
        "content"
    )
    assert sorted(collect_rows(masked_df)) == [
        (1, "*** w1 *** *** *** я999990 a  😀", 4),
        (2, None, 0),
    ]
