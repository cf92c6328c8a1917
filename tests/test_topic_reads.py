"""Test that jobs avoid redundant topic reads.

All chat messages and payloads in this module are synthetic test data.
"""

import pytest

from chatsieve.jobs.periods import republish_policy
from chatsieve.operators.records import encode_messages
from chatsieve.sources import topics
from chatsieve.streaming.memory import SeenPositions
from chatsieve.streaming.runner import BACKLOG, StreamJob
from tests.support import (
    START,
    assert_same_rows,
    at,
    make_block_update,
    make_df,
    make_message,
    collect_rows,
    write_tables,
)


def test_service_reads_each_period_only_twice(spark, tmp_path, monkeypatch):
    original_start, queries = StreamJob.start, []

    def spy_start(*args):
        queries.append(original_start(*args))
        return queries[-1]

    monkeypatch.setattr(StreamJob, "start", spy_start)
    source = write_tables(
        tmp_path / "in",
        messages=[
            make_message(1, "bob", "ann"),
            make_message(3, "bob", "ann", ts=at(days=20)),
        ],
        block_updates=[make_block_update(2, "ann", "bob", ts=at(days=20))],
    )
    moderated_df = republish_policy(spark, source, str(tmp_path / "out")).select(
        "seq", "out_topic"
    )
    assert dict(collect_rows(moderated_df)) == {
        1: "processed_messages",
        3: "blocked_messages",
    }
    input_row_counts = [
        sum(progress.numInputRows for progress in query.recentProgress)
        for query in queries
    ]
    assert input_row_counts == [2 * 1, 2 * 2]


def test_deduplication_handles_duplicates_conflicts_and_nulls(
    spark, tmp_path, either_join
):
    seen = SeenPositions(StreamJob(spark, "test", str(tmp_path), None, BACKLOG))
    topic_names = (topics.BLOCK_LISTS, topics.NEW_MESSAGES)
    valid = (0, 1, START, b"ann", b"a")
    null_fields = (0, 2, None, None, None)
    conflicting = (0, 1, START, b"ann", b"")
    later = (0, 3, START, b"ann", b"a")
    null_partition = (None, 1, START, b"ann", b"a")
    null_offset = (0, None, START, b"ann", b"a")
    batches = [
        (
            [valid, valid, null_fields, conflicting, null_partition, null_offset],
            [valid, null_fields, conflicting, null_partition],
        ),
        ([], []),
        (
            [valid, null_fields, later, later, null_partition, null_offset],
            [later, null_partition],
        ),
    ]
    for batch_id, (input_rows, expected) in enumerate(batches):
        batch_df = make_df(
            spark,
            "topic_records",
            [(topic, *row) for topic in topic_names for row in input_rows],
        )
        for topic, new_records_df in zip(
            topic_names, seen.take_new(batch_df, batch_id), strict=True
        ):
            assert_same_rows(
                collect_rows(new_records_df), [(topic, *row) for row in expected]
            )


@pytest.mark.parametrize("seq, offset", [(4, 6), (5, 6), (9, 9)])
def test_append_scans_only_potentially_conflicting_offsets(
    spark, tmp_path, monkeypatch, seq, offset
):
    producer = topics.Producer(spark, "test", str(tmp_path))
    plans = []
    original_first = type(spark.range(0)).first

    def spy_first(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_first(df)

    def append(*messages):
        records_df = encode_messages(make_df(spark, "messages", messages))
        published_df = producer.append(records_df, [topics.NEW_MESSAGES], ["seq"])
        return [row.record_offset for row in collect_rows(published_df)]

    monkeypatch.setattr(type(spark.range(0)), "first", spy_first)
    assert append(make_message(5, "bob", "ann")) == [5]
    assert append(make_message(seq, "bob", None, None)) == [offset]
    (plan,) = plans
    assert f">= {seq})" in plan and append() == []
