"""Test that streaming results are independent of micro-batch boundaries and restarts.

All chat messages and payloads in this module are synthetic test data.
"""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chatsieve.catalog import all_jobs
from chatsieve.jobs.ingest import decode_block_updates
from chatsieve.streaming.live import LiveService, stream_moderate_live
from chatsieve.streaming.logs import stream_auto_block, stream_block, stream_moderate
from chatsieve.streaming.monitors import stream_chat_sessions, stream_receipt_timeouts
from chatsieve.streaming.runner import Pace, StreamJob
from tests import brute_force
from tests.support import (
    START,
    assert_same_rows,
    at,
    make_word_update,
    make_block_update,
    append_input_files,
    load,
    make_message,
    collect_rows,
)

JOBS = all_jobs()
LOG_TABLES = ("messages", "block_updates", "word_updates")
NUM_BATCHES = 3


def in_seq_order(rows):
    bounds = (-1000, 200, 550, 1000)
    return [
        [r for r in rows if low <= r.seq < high]
        for low, high in zip(bounds, bounds[1:])
    ]


def in_any_order(rows):
    shuffled = random.Random(len(rows)).sample(rows, len(rows))
    return [shuffled[i::NUM_BATCHES] for i in range(NUM_BATCHES)]


def policy_first(records):
    batches = in_any_order(records)
    batches[0] += [r for r in records if r.topic in ("user_info", "cenz_words")]
    return batches


def in_time_order_with_repeats(records):
    return [[r for r in records if r.ts <= at(days=days)] for days in (1, 8, 99)]


# Job name -> (streamed tables, function that batches them in a supported arrival order).
STREAM_INPUTS = {
    "stream_moderate": (LOG_TABLES, in_seq_order),
    "stream_block": (LOG_TABLES, in_seq_order),
    "stream_auto_block": (LOG_TABLES, in_seq_order),
    "stream_block_lists": (["block_updates"], in_seq_order),
    "stream_drop_resends": (["messages"], in_seq_order),
    "stream_sender_quota": (["messages"], in_seq_order),
    "stream_word_flags": (["word_updates"], in_any_order),
    "stream_outcome_windows": (["messages"], in_any_order),
    "stream_flood_alerts": (["messages"], in_any_order),
    "stream_chat_sessions": (["messages"], in_any_order),
    "stream_receipt_timeouts": (["messages", "receipts"], in_any_order),
    "stream_inbox": (["topic_records"], in_any_order),
    "stream_block_topics": (["topic_records"], in_time_order_with_repeats),
    "stream_mask": (["topic_records"], in_time_order_with_repeats),
    "stream_moderate_topics": (["topic_records"], policy_first),
}


@pytest.fixture
def crash(monkeypatch):
    """Run a job and inject a failure after a batch is written but before Spark commits it."""
    original_start = StreamJob.start

    def start_with_failure(job, stream, handle, part="main", pace=None):
        def handle_and_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            if part in ("main", "new_messages"):
                raise OSError("power cut")

        return original_start(job, stream, handle_and_fail, part, pace)

    def run(job, *args):
        with monkeypatch.context() as patch:
            patch.setattr(StreamJob, "start", start_with_failure)
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(*args)

    return run


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_output_after_restarts_and_crash_matches_single_run(
    spark, awkward_dir, tmp_path, crash, name
):
    job, (streamed_tables, split_batches) = JOBS[name], STREAM_INPUTS[name]
    source, output, baseline_dir = (
        str(tmp_path / subdir) for subdir in ("in", "out", "whole")
    )
    append_input_files(
        source,
        **{
            t: load(awkward_dir, t)
            for t in (*LOG_TABLES, "user_quotas")
            if t not in streamed_tables
        },
    )
    batches = {
        table: split_batches(load(awkward_dir, table)) for table in streamed_tables
    }
    for i in range(NUM_BATCHES):
        append_input_files(
            source, **{table: batches[table][i] for table in streamed_tables}
        )
        if i == 1:
            crash(job, spark, source, output)
        else:
            result_df = job(spark, source, output)

    assert_same_rows(
        collect_rows(result_df), collect_rows(job(spark, awkward_dir, baseline_dir))
    )
    for table in Path(baseline_dir).glob("*.parquet"):
        incremental_df, baseline_df = (
            spark.read.parquet(f"{d}/{table.name}") for d in (output, baseline_dir)
        )
        assert_same_rows(
            collect_rows(incremental_df.drop("batch")),
            collect_rows(baseline_df.drop("batch")),
        )


def test_rate_limited_backlog_reports_each_batch_and_writes_all_routes(spark, tmp_path):
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")
    append_input_files(
        source,
        block_updates=[make_block_update(1, "ann", "BOB")],
        word_updates=[make_word_update(2, "spam")],
    )
    append_input_files(
        source,
        messages=[make_message(3, "bob", "ann", "spam "), make_message(4, None, "ann")],
    )
    append_input_files(
        source,
        messages=[make_message(6, "cy", "ann", "spam eggs ")],
        word_updates=[make_word_update(5, "eggs")],
    )
    batch_metrics = {}
    options = Pace(files_per_batch=1)
    stream_moderate(
        spark, source, output, pace=options, on_batch=batch_metrics.__setitem__
    )

    assert sorted(batch_metrics) == [0, 1]
    assert sum(counts["delivered"] for counts in batch_metrics.values()) == 1
    assert_same_rows(
        [
            (row.seq, row.route, row.content, row.reason)
            for row in load(output, "routed")
        ],
        [
            (3, "blocked", "spam ", None),
            (4, "rejected", "hello", "null_sender"),
            (6, "unblocked", "spam eggs ", None),
            (6, "delivered", "*** ***", None),
        ],
    )


def test_chained_jobs_can_share_a_directory(spark, awkward_dir, tmp_path):
    shared_dir = str(tmp_path)
    JOBS["export_logs"](spark, awkward_dir, shared_dir)
    JOBS["stream_moderate_topics"](spark, shared_dir, shared_dir)
    inbox_df = JOBS["stream_inbox"](spark, shared_dir, shared_dir)
    assert_same_rows(
        collect_rows(inbox_df.select("record_offset", "receiver", "sender", "content")),
        collect_rows(JOBS["moderate"](spark, awkward_dir).drop("record_key")),
    )


def test_resuming_output_without_its_state_raises(spark, tmp_path):
    source = append_input_files(
        tmp_path / "in", messages=[make_message(1, "bob", "ann")], block_updates=[]
    )
    stream_block(spark, source, str(tmp_path / "out"), str(tmp_path / "state"))
    with pytest.raises(ValueError, match="state"):
        stream_block(
            spark, source, str(tmp_path / "out"), str(tmp_path / "other state")
        )


def test_late_update_does_not_change_earlier_verdicts(spark, tmp_path):
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")
    stream_block(
        spark,
        append_input_files(
            source, messages=[make_message(5, "bob", "ann")], block_updates=[]
        ),
        output,
    )
    append_input_files(
        source,
        messages=[make_message(6, "bob", "ann")],
        block_updates=[make_block_update(1, "ann", "bob")],
    )
    verdicts_df = stream_block(spark, source, output).select("seq", "blocked")
    assert dict(collect_rows(verdicts_df)) == {5: False, 6: True}


def test_auto_block_feedback_matches_sequential_replay(
    spark, data_dir, either_join, tmp_path
):
    expected = list(brute_force.moderate_with_feedback(data_dir))
    assert_same_rows(
        collect_rows(stream_auto_block(spark, data_dir, str(tmp_path))), expected
    )
    published = collect_rows(decode_block_updates(spark, str(tmp_path)))
    trigger_seqs = [seq for seq, _, triggers_block in expected if triggers_block]
    assert sorted(row.record_offset for row in published) == trigger_seqs


def test_auto_block_feedback_propagates_through_misrouted_messages(spark, tmp_path):
    chain = [
        make_message(n, "bob", f"u{n + 1}", "*** *** ***", key=f"u{n}")
        for n in range(1, 6)
    ]
    source = append_input_files(
        tmp_path,
        messages=chain,
        block_updates=[make_block_update(0, "u1", "bob")],
        word_updates=[],
    )
    rows = collect_rows(stream_auto_block(spark, source))
    assert sorted(row.seq for row in rows if row.triggers_block) == [2, 4]
    assert_same_rows(rows, brute_force.moderate_with_feedback(source))


@pytest.mark.parametrize(
    ("name", "rows"), [("stream_flood_alerts", 6), ("stream_drop_resends", 3)]
)
def test_very_late_rows_are_not_dropped(spark, tmp_path, name, rows):
    for batch_index, days in enumerate(([9], [1, 8])):
        timestamps = [at(days=day) for day in days] * 10
        burst = [
            make_message(seq, "bob", "ann", ts=ts)
            for seq, ts in enumerate(timestamps, 100 * batch_index)
        ]
        result_df = JOBS[name](
            spark,
            append_input_files(tmp_path / "in", messages=burst),
            str(tmp_path / "out"),
        )
    assert result_df.count() == rows


@pytest.mark.parametrize(
    "name",
    [
        "stream_sender_quota",
        "stream_drop_resends",
        "stream_block_lists",
        "stream_auto_block",
    ],
)
def test_unordered_files_are_processed_in_seq_ranges(
    spark, awkward_dir, tmp_path, crash, name
):
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")
    for table in (*LOG_TABLES, "user_quotas"):
        for batch in in_any_order(load(awkward_dir, table)):
            append_input_files(source, **{table: batch})
    rate_limited_job = partial(JOBS[name], pace=Pace(files_per_batch=2))
    crash(rate_limited_job, spark, source, output)
    assert_same_rows(
        collect_rows(rate_limited_job(spark, source, output)),
        collect_rows(JOBS[name](spark, awkward_dir)),
    )
    assert list(Path(output).rglob("progress/0/2_*")), "three files make two ranges"

    append_input_files(
        source,
        messages=[make_message(-9999, "bob", "ann")],
        block_updates=[make_block_update(-9998, "ann")],
    )
    with pytest.raises(StreamingQueryException, match="landed after"):
        rate_limited_job(spark, source, output)


def test_late_message_merges_two_sessions(spark, tmp_path):
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")
    initial_messages = [
        make_message(1, "Ann", "bob", "spam"),
        make_message(2, "bob", "ann", None, ts=at(minutes=60)),
    ]
    append_input_files(
        source, messages=initial_messages, word_updates=[make_word_update(9, "spam")]
    )
    assert stream_chat_sessions(spark, source, output).count() == 2
    append_input_files(
        source, messages=[make_message(3, "ann", "BOB", "spam spam", ts=at(minutes=30))]
    )
    sessions = collect_rows(stream_chat_sessions(spark, source, output))
    assert sessions == [("ann", "bob", START, at(minutes=60), 3, 3)]


def test_late_arriving_receipt_clears_timeout_if_event_time_meets_deadline(
    spark, tmp_path
):
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")

    def get_timed_out_seqs():
        return sorted(
            row.seq
            for row in collect_rows(stream_receipt_timeouts(spark, source, output))
        )

    append_input_files(
        source,
        messages=[make_message(1, "a", "b"), make_message(2, "a", "b")],
        receipts=[(3, START, "b")],
    )
    assert get_timed_out_seqs() == [1, 2]
    receipts = [(1, at(minutes=10), "b"), (2, at(minutes=10, microseconds=1), "b")]
    append_input_files(source, messages=[make_message(3, "a", "b")], receipts=receipts)
    assert get_timed_out_seqs() == [2]


def make_message_record(offset):
    return (
        "new_messages",
        0,
        offset,
        START,
        b"ann",
        b'{"content":"spam","sender":"bob"}',
    )


SPAM_BAN_RECORD = ("cenz_words", 0, 0, START, b"spam", b"\x01")
BOB_BLOCK_RECORD = ("user_info", 0, 0, START, b"ann", b'{"blockedUsers":["BOB"]}')


def test_live_service_applies_policy_updates_while_running(spark, tmp_path):
    source = append_input_files(tmp_path / "in", topic_records=[make_message_record(0)])
    with LiveService(
        spark, source, str(tmp_path / "out"), interval_seconds=0
    ) as service:
        for record in (
            SPAM_BAN_RECORD,
            make_message_record(1),
            BOB_BLOCK_RECORD,
            make_message_record(2),
            make_message_record(0),
        ):
            service.catch_up()
            append_input_files(source, topic_records=[record])
        service.catch_up()
    assert not spark.streams.active
    assert_same_rows(
        collect_rows(service.routed().select("record_offset", "out_topic", "content")),
        [
            (0, "processed_messages", "spam"),
            (1, "processed_messages", "***"),
            (2, "blocked_messages", "spam"),
        ],
    )


def test_live_service_retries_batch_with_original_policy(spark, tmp_path, crash):
    source = append_input_files(tmp_path / "in", topic_records=[make_message_record(0)])
    output = str(tmp_path / "out")
    crash(stream_moderate_live, spark, source, output)
    append_input_files(source, topic_records=[SPAM_BAN_RECORD, make_message_record(1)])
    routed_df = stream_moderate_live(spark, source, output)
    assert dict(collect_rows(routed_df.select("record_offset", "content"))) == {
        0: "spam",
        1: "***",
    }
