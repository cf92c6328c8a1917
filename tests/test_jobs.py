"""Tests for batch job outputs and idempotent reruns.

All chat messages and payloads in this module are synthetic test data.
"""

from datetime import date

import pytest

from chatsieve.catalog import all_jobs
from chatsieve.jobs.archive import open_archive, remoderate_archive
from chatsieve.jobs.exchange import exchange_messages
from chatsieve.jobs.moderate import moderate, moderate_asof
from chatsieve.jobs.publish import publish_block_lists, publish_word_batches
from chatsieve.jobs.stores import (
    merge_block_store,
    merge_word_store,
    open_block_store,
    open_word_store,
)
from tests.support import (
    assert_same_rows,
    at,
    make_word_update,
    make_block_update,
    get_file_mtimes,
    load,
    make_message,
    collect_rows,
    write_tables,
)

JOBS = all_jobs()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows_except_totals(spark, empty_dir, name):
    expected_count = 1 if name in ("reconcile", "moderation_rollup") else 0
    assert len(collect_rows(JOBS[name](spark, empty_dir))) == expected_count


@pytest.mark.parametrize(
    "name",
    [
        "moderate",
        "moderate_asof",
        "auto_block_updates",
        "publish_block_lists",
        "publish_word_batches",
        "send_messages",
        "export_logs",
        "exchange_messages",
        "decode_messages",
        "rejected_records",
    ],
)
def test_rerun_does_not_write_duplicates(spark, awkward_dir, tmp_path, name):
    def run_job():
        result = collect_rows(JOBS[name](spark, awkward_dir, str(tmp_path)))
        return result, {
            p.stem: len(load(tmp_path, p.stem)) for p in tmp_path.glob("*.parquet")
        }

    (first_rows, first_counts), (second_rows, second_counts) = run_job(), run_job()
    assert_same_rows(second_rows, first_rows)
    assert second_counts == first_counts


def test_moderation_partitions_by_outcome_and_clears_stale_rows(spark, tmp_path):
    source = tmp_path / "in"
    output = str(tmp_path / "out")

    def read_partition(outcome):
        df = spark.read.parquet(f"{output}/moderated.parquet/outcome={outcome}")
        return collect_rows(df.select("seq", "content", "reason"))

    messages = [
        make_message(seq, name, "ann", "spam")
        for seq, name in enumerate(["cy", "bob", None])
    ]
    policy = {
        "block_updates": [make_block_update(8, "ann", "Bob")],
        "word_updates": [make_word_update(9, "SPAM")],
    }
    moderate(spark, write_tables(source, messages=messages, **policy), output)
    assert read_partition("delivered") == [(0, "***", None)]
    assert read_partition("blocked") == [(1, "spam", None)]
    assert read_partition("rejected") == [(2, "spam", "null_sender")]

    moderate(spark, write_tables(source, messages=messages[:1], **policy), output)
    assert read_partition("blocked") == read_partition("rejected") == []


def test_backfill_overwrites_only_target_day_partition(spark, tmp_path):
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    timestamps = [
        at(days=1, microseconds=-1),
        at(days=1),
        at(days=2, microseconds=-1),
        at(days=2),
    ]
    messages = [
        make_message(seq, "a", "b", "spam", ts=ts)
        for seq, ts in enumerate(timestamps, 1)
    ]
    moderate_asof(spark, write_tables(source, messages=messages), output)
    other_day_mtimes = get_file_mtimes(f"{output}/history.parquet/utc_day=2025-03-01")

    write_tables(source, messages=messages, word_updates=[make_word_update(0, "spam")])
    history_df = moderate_asof(spark, str(source), output, day=date(2025, 3, 2))
    assert_same_rows(
        collect_rows(history_df.select("seq", "content")),
        [(1, "spam"), (2, "***"), (3, "***"), (4, "spam")],
    )
    assert (
        other_day_mtimes
        and get_file_mtimes(f"{output}/history.parquet/utc_day=2025-03-01")
        == other_day_mtimes
    )


def test_remoderated_archive_matches_current_policy(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "out")
    logs = ("messages", "block_updates", "word_updates")
    initial_logs = {
        log: [row for row in load(awkward_dir, log) if row.seq < 300] for log in logs
    }
    remoderate_archive(spark, write_tables(tmp_path / "early", **initial_logs), output)
    remoderate_archive(spark, awkward_dir, output)
    assert_same_rows(
        collect_rows(open_archive(spark, output).read().select("seq", "content")),
        collect_rows(moderate(spark, awkward_dir).select("seq", "content")),
    )
    mtimes_before = get_file_mtimes(f"{output}/archive")
    remoderate_archive(spark, awkward_dir, output)
    assert get_file_mtimes(f"{output}/archive") == mtimes_before


@pytest.mark.parametrize(
    ("job", "open_store"),
    [(merge_block_store, open_block_store), (merge_word_store, open_word_store)],
)
def test_merge_updates_store_and_is_idempotent(
    spark, awkward_dir, tmp_path, job, open_store
):
    output = str(tmp_path)
    merged = collect_rows(job(spark, awkward_dir, output).drop("merge_action"))
    assert_same_rows(collect_rows(open_store(spark, output).read()), merged)
    mtimes_before = get_file_mtimes(output)
    assert_same_rows(
        collect_rows(job(spark, awkward_dir, output)),
        [(*r, "unchanged") for r in merged],
    )
    assert get_file_mtimes(output) == mtimes_before


def test_policy_topics_share_output_dir_and_preserve_send_order(
    spark, awkward_dir, tmp_path
):
    publish_word_batches(spark, awkward_dir, str(tmp_path))
    publish_block_lists(spark, awkward_dir, str(tmp_path))
    flags = collect_rows(
        spark.read.parquet(f"{tmp_path}/topic_records.parquet/topic=cenz_words")
    )
    offsets = [
        r.record_offset for r in sorted(flags, key=lambda r: (r.batch_id, r.send_order))
    ]
    assert offsets and offsets == sorted(set(offsets))
    assert {row.value_bytes for row in flags} == {b"\x00", b"\x01"}


def test_exchange_writes_to_all_six_topics(spark, awkward_dir, tmp_path):
    outcomes = [
        row.status
        for row in collect_rows(exchange_messages(spark, awkward_dir, str(tmp_path)))
    ]
    record_topics = [row.topic for row in load(tmp_path, "topic_records")]
    blocked_count = outcomes.count("blocked")
    delivered_count = outcomes.count("delivered")
    assert {topic: record_topics.count(topic) for topic in set(record_topics)} == {
        "user_info": len(load(awkward_dir, "block_updates")),
        "cenz_words": len(load(awkward_dir, "word_updates")),
        "new_messages": blocked_count + delivered_count,
        "blocked_messages": blocked_count,
        "unblocked_messages": delivered_count,
        "processed_messages": delivered_count,
    }


@pytest.mark.parametrize("name", ["import_topics", "stream_drop_resends"])
def test_job_refuses_to_overwrite_input(spark, tmp_path, name):
    input_dir = write_tables(tmp_path, messages=[make_message(1, "bob", "ann")])
    mtimes_before = get_file_mtimes(input_dir)
    with pytest.raises(ValueError, match="input tables"):
        JOBS[name](spark, input_dir, f"file://{input_dir}/")
    assert get_file_mtimes(input_dir) == mtimes_before
