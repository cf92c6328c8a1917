"""Tests for append-only topic writes across producers, and lossless compaction and forwarding.

All chat messages and payloads in this module are synthetic test data.
"""

from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from chatsieve.jobs.exchange import exchange_messages
from chatsieve.jobs.moderate import auto_block_updates
from chatsieve.jobs.periods import moderate_period
from chatsieve.jobs.publish import (
    publish_block_lists,
    publish_word_batches,
    send_messages,
)
from chatsieve.jobs.upkeep import compact_policy_topics, forward_topics
from chatsieve.sources import topics
from chatsieve.streaming.logs import stream_auto_block
from chatsieve.streaming.service import stream_moderate_topics
from tests import brute_force
from tests.support import (
    START,
    assert_same_rows,
    at,
    make_df,
    load,
    make_message,
    collect_rows,
    write_tables,
)

ACCOUNTS = [("ann", 9), ("bob", 9), ("cy", 9)]


@pytest.fixture
def sends(monkeypatch):
    """Mock ``send_to_kafka`` and capture the rows passed to each call."""
    calls = []
    monkeypatch.setattr(
        topics, "send_to_kafka", lambda df, broker: calls.append(collect_rows(df))
    )
    return calls


def to_hex(*values):
    return [None if value is None else value.hex().upper() for value in values]


def read_topic_records(topics_dir):
    records = load(topics_dir, "topic_records")
    assert len({(r.topic, r.partition_id, r.record_offset) for r in records}) == len(
        records
    )
    return {
        (r.topic, r.partition_id, r.record_offset, r.key_bytes, r.value_bytes)
        for r in records
    }


def test_republished_policy_applies_to_resumed_and_new_streams(spark, tmp_path):
    topics_dir = str(tmp_path / "topics")

    def publish(**tables):
        source = write_tables(tmp_path / "in", user_quotas=ACCOUNTS, **tables)
        for job in (publish_block_lists, publish_word_batches, send_messages):
            job(spark, source, topics_dir)
        return read_topic_records(topics_dir)

    def run_stream(name):
        routed_df = stream_moderate_topics(spark, topics_dir, str(tmp_path / name))
        return {
            row.record_offset: (row.out_topic, row.content)
            for row in collect_rows(routed_df)
        }

    first_batch = {
        "word_batches": [(1, START, ["spam"], [])],
        "messages": [make_message(1, "bob", "ann")],
    }
    second_batch = {
        "stored_block_lists": [("ann", "ann", ["bob"])],
        "word_batches": [(2, START, ["scam"], [])],
        "messages": [
            make_message(2, "bob", "ann"),
            make_message(3, "cy", "ann", "spam scam"),
        ],
    }
    initial_records = publish(**first_batch)
    assert run_stream("running") == {1: ("processed_messages", "hello")}
    all_records = publish(**second_batch)
    assert (
        initial_records < all_records == publish(**second_batch)
        and len(all_records - initial_records) == 4
    )
    expected = {2: ("blocked_messages", "hello"), 3: ("processed_messages", "*** ***")}
    assert run_stream("running") == {1: ("processed_messages", "hello"), **expected}
    assert run_stream("fresh") == {1: ("blocked_messages", "hello"), **expected}


@pytest.mark.parametrize("job", [auto_block_updates, stream_auto_block])
def test_auto_block_preserves_published_block_lists(spark, tmp_path, job):
    abusive_messages = [make_message(0, "bob", "ann", "*** *** ***")]
    source = write_tables(
        tmp_path / "in", user_quotas=ACCOUNTS, messages=abusive_messages
    )
    topics_dir = str(tmp_path / "out")
    publish_block_lists(spark, source, topics_dir)
    published = read_topic_records(topics_dir)
    job(spark, source, topics_dir)
    (new_record,) = read_topic_records(topics_dir) - published
    assert published < read_topic_records(topics_dir) and new_record[2] > max(
        record[2] for record in published
    )


def test_exchange_matches_drafts_at_shifted_offsets(spark, tmp_path):
    for seq in (50, 7):
        drafts = [make_message(seq, "bob", "ann", f"number {seq}")]
        source = write_tables(tmp_path / "in", user_quotas=ACCOUNTS, messages=drafts)
        outcomes_df = exchange_messages(spark, source, str(tmp_path / "out"))
        assert collect_rows(outcomes_df) == [
            (seq, "ann", "bob", "delivered", f"number {seq}")
        ]


def test_moderate_period_quarantines_incomplete_messages_and_is_idempotent(
    spark, tmp_path
):
    drafts = [make_message(1, "bob", "ann"), make_message(2, "bob", None)]
    drafts.append(make_message(3, "bob", "ann", ts=at(days=1)))
    source = write_tables(tmp_path / "in", messages=drafts)
    output = str(tmp_path / "out")
    for _ in range(2):
        moderated_df = moderate_period(spark, source, output, before=date(2025, 3, 2))
    assert [row.seq for row in collect_rows(moderated_df)] == [1] and len(
        read_topic_records(output)
    ) == 3
    assert [(row.seq, row.reason) for row in load(output, "unsent")] == [
        (2, "null_receiver")
    ]


def test_compaction_drops_only_redundant_records(spark, data_dir, tmp_path):
    expected = set()
    latest_flags = {}
    seen = defaultdict(set)
    for topic in topics.POLICY_TOPICS:
        for record in sorted(
            brute_force.accepted(data_dir, topic), key=lambda r: r.position
        ):
            key = (topic, record.position[0], record.key_bytes)
            row = (
                topic,
                *record.position,
                record.ts,
                *to_hex(record.key_bytes, record.value),
            )
            if topic == topics.WORD_FLAGS:
                latest_flags[key], state_entries = row, {record.value} - {b"\x00"}
            else:
                state_entries = {
                    b"has a list",
                    *(record.fields.get("blockedUsers") or []),
                }
            if state_entries - seen[key]:
                expected.add(row)
            seen[key] |= state_entries
    compacted_rows = collect_rows(compact_policy_topics(spark, data_dir, str(tmp_path)))
    assert_same_rows(compacted_rows, expected | set(latest_flags.values()))
    assert_same_rows(
        collect_rows(compact_policy_topics(spark, str(tmp_path))), compacted_rows
    )
    assert {"malformed", "bad_flag"} <= {
        r.reason for r in load(tmp_path, "topic_records")
    }


def test_forwarding_partitions_by_key_and_preserves_order_across_runs(
    spark, data_dir, tmp_path, sends
):
    records = load(data_dir, "topic_records")
    output = str(tmp_path / "out")
    median_offset = sorted(r.record_offset for r in records)[len(records) // 2]
    initial_records = [r for r in records if r.record_offset < median_offset]
    for source in (
        write_tables(tmp_path / "in", topic_records=initial_records),
        data_dir,
        data_dir,
    ):
        rows = collect_rows(forward_topics(spark, source, output, broker="kafka://a:1"))

    assert_same_rows(
        [(*row[:3], *row[5:]) for row in rows],
        [(*r[:4], *to_hex(*r[4:])) for r in set(records)],
    )
    target_offsets = defaultdict(list)
    partitions_by_key = defaultdict(set)
    source_offsets = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.new_offset):
        target_offsets[row.topic, row.new_partition].append(row.new_offset)
        partitions_by_key[row.key_hex].add(row.new_partition)
        if row.key_hex is not None:
            source_offsets[row.topic, row.partition_id, row.key_hex].append(
                row.record_offset
            )
    assert all(
        offsets == list(range(len(offsets))) for offsets in target_offsets.values()
    )
    assert partitions_by_key.pop(None) == {0, 1, 2} and all(
        len(ids) == 1 for ids in partitions_by_key.values()
    )
    assert all(offsets == sorted(offsets) for offsets in source_offsets.values())
    assert sum(map(len, sends)) == len(rows)
    for file in (tmp_path / "out").rglob("part-*.parquet"):
        positions = [
            (r["partition_id"], r["record_offset"])
            for r in pq.read_table(file).to_pylist()
        ]
        assert positions == sorted(positions)


def test_producer_preserves_per_key_order_and_sends_reason_headers(
    spark, tmp_path, sends, monkeypatch
):
    monkeypatch.setattr(topics, "RECORDS_PER_SEND", 20)
    rows = [
        ("t", 0, n, START, b"hot" if n % 5 else b"cold", bytes([n]))
        for n in range(59, -1, -1)
    ]
    reason_expr = "IF(record_offset = 7, 'bad', NULL) AS reason"
    records_df = make_df(spark, "topic_records", rows).selectExpr("*", reason_expr)
    topics.Producer(spark, "test", str(tmp_path), "kafka://a:1").write(
        records_df, ["t"]
    )
    sent_rows = sum(sends, [])
    assert list(map(len, sends)) == [20, 20, 20]
    assert [row.value[0] for row in sent_rows if row.key == b"hot"] == [
        n for n in range(60) if n % 5
    ]
    headers = {row.value[0]: row.headers for row in sent_rows if row.headers}
    assert headers == {7: [{"key": "reason", "value": b"bad"}]}


def test_failed_kafka_send_is_retried_on_next_run(spark, tmp_path, sends, monkeypatch):
    source = write_tables(tmp_path / "in", user_quotas=ACCOUNTS)
    output = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(topics, "send_to_kafka", lambda df, broker: 1 / 0)
        publish_block_lists(spark, source, output, broker="kafka://a:1")
    for _ in range(2):
        publish_block_lists(spark, source, output, broker="kafka://a:1")
    assert list(map(len, sends)) == [3, 0] and len(read_topic_records(output)) == 3
