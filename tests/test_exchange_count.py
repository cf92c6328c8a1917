"""The exchange job reconciles sent and processed message counts without a separate count action.

All chat messages in this module are synthetic test data.
"""

import pytest

from chatsieve.jobs import exchange
from tests.support import make_block_update, make_message, collect_rows, write_tables

ACCOUNTS = [("bob", 2), ("cy", 1)]


def test_sent_messages_are_counted_during_write(spark, tmp_path, monkeypatch):
    senders = ["bob", "cy", "cy", None, "nobody"]
    drafts = [make_message(seq, sender, "ann") for seq, sender in enumerate(senders)]
    drafts += [make_message(5, "bob", None), make_message(6, "bob", "ann", None)]
    block_updates = [make_block_update(7, "ann", "cy")]
    data_dir = write_tables(
        tmp_path, user_quotas=ACCOUNTS, messages=drafts, block_updates=block_updates
    )
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda df: pytest.fail("a pass to count")
    )
    statuses = [
        row.status
        for row in sorted(collect_rows(exchange.exchange_messages(spark, data_dir)))
    ]
    assert statuses == [
        "delivered",
        "blocked",
        *["over_quota", "invalid"] * 2,
        "invalid",
    ]


def test_no_messages_returns_empty_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        user_quotas=ACCOUNTS,
        block_updates=[make_block_update(1, "ann", "cy")],
    )
    assert collect_rows(exchange.exchange_messages(spark, data_dir)) == []


def test_duplicate_message_raises_reconciliation_error(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, user_quotas=ACCOUNTS, messages=[make_message(1, "bob", "ann")] * 2
    )
    with pytest.raises(
        exchange.UnfinishedMessages, match="2 sent, but 1 blocked or delivered"
    ):
        exchange.exchange_messages(spark, data_dir)
