"""Test jobs that process raw topic records against a record-by-record reference decoder.

All chat messages and payloads in this module are synthetic test data.
"""

import operator
import random
from collections import Counter, defaultdict

import pytest

from chatsieve.jobs.backfill import moderate_topics, read_published
from chatsieve.jobs.ingest import (
    StoppedOnBadInput,
    decode_block_updates,
    decode_messages,
    decode_word_updates,
    import_topics,
    rejected_records,
    strict_ingest,
)
from chatsieve.jobs.moderate import moderate_asof
from chatsieve.jobs.publish import export_logs, publish_block_lists
from chatsieve.operators.records import decode_records
from chatsieve.reports.operations import partition_keys
from chatsieve.sources import topics
from chatsieve.streaming.live import stream_moderate_live
from chatsieve.streaming.service import (
    stream_block_topics,
    stream_inbox,
    stream_mask,
    stream_moderate_topics,
)
from tests import brute_force
from tests.support import (
    START,
    assert_same_rows,
    make_df,
    load,
    collect_rows,
    write_tables,
)

VALID_PAYLOAD = b'{"content":"hi","receiver":"ann","sender":"bob"}'


def always(update_ts, message_ts):
    return True


@pytest.mark.parametrize(
    ("job", "topic", "fields"),
    [
        (decode_messages, "new_messages", ["content", "receiver", "sender", "blocked"]),
        (decode_block_updates, "user_info", ["userName", "blockedUsers"]),
        (decode_word_updates, "cenz_words", ["banned"]),
    ],
)
def test_ingest_keeps_valid_records_and_quarantines_invalid(
    spark, data_dir, tmp_path, job, topic, fields
):
    valid = brute_force.accepted(data_dir, topic)
    assert_same_rows(
        collect_rows(job(spark, data_dir, str(tmp_path))),
        [(*r.position, r.ts, r.key, *r.get(*fields)) for r in valid],
    )
    rejected = [r for r in brute_force.refused(data_dir) if r.topic == topic]
    quarantined = [row for row in load(tmp_path, topic) if row.status == "quarantined"]
    assert_same_rows(
        [(q.record_offset, q.value_bytes, q.reason) for q in quarantined],
        [(r.position[1], r.value, r.reason) for r in rejected],
    )


def test_rejected_records_lists_dead_letters_from_all_topics(spark, data_dir):
    rejected = [r for r in brute_force.records(data_dir) if r.reason]
    assert_same_rows(
        collect_rows(rejected_records(spark, data_dir)),
        [
            (r.topic, *r.position, r.ts, r.reason, r.value.hex().upper())
            for r in rejected
        ],
    )


def test_validation_matches_standard_parser_on_fuzzed_payloads(spark):
    # The payloads are synthetic and deliberately corrupted with random mutations.
    rng = random.Random(7)
    seed_payloads = {
        "new_messages": (
            b'{"content":"a\\n\xc3\xa9","x":[{"y":-1.5e3}],"sender":"b","blocked":true}'
        ),
        "processed_messages": b'{"content":null, "sender":"b\\u0041","blocked":false}',
        "user_info": b'{"userName":"a","blockedUsers":["b",null,"c"]}',
    }
    insertions = [
        b"",
        b"",
        b"null",
        b'"sender":',
        *(bytes([c]) for c in b"{}[]\",:\\ 01e\n\xc3'/"),
    ]
    rows = []
    for offset in range(20_000):
        topic, value = rng.choice(list(seed_payloads.items()))
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(value))
            value = (
                value[:pos]
                + rng.choice(insertions)
                + value[pos + rng.choice([0, 0, 1, 3]) :]
            )
        rows.append((topic, 0, offset, START, b"k", value))
    decoded_df = decode_records(make_df(spark, "topic_records", rows))
    assert_same_rows(
        collect_rows(decoded_df.select("topic", "value_bytes", "reason")),
        [
            (topic, value, brute_force.decode_value(topic, value)[1])
            for topic, *_, value in rows
        ],
    )


def test_strict_ingest_stops_each_partition_at_its_first_bad_record(spark, data_dir):
    partitions = defaultdict(list)
    for record in brute_force.records(data_dir):
        partitions[record.topic, record.position[0]].append(record)
    expected = []
    for partition, records in partitions.items():
        stop_offset = min((r.position[1] for r in records if r.reason), default=None)
        num_consumed = sum(
            stop_offset is None or r.position[1] < stop_offset for r in records
        )
        expected.append(
            (*partition, stop_offset, num_consumed, len(records) - num_consumed)
        )
    assert_same_rows(collect_rows(strict_ingest(spark, data_dir)), expected)


def test_strict_ingest_resumes_after_repair_without_duplicates(spark, tmp_path):
    def write_source(*values):
        rows = [
            ("new_messages", 0, offset, START, b"ann", v)
            for offset, v in enumerate(values)
        ]
        return write_tables(tmp_path / "in", topic_records=rows + rows[:1])

    def get_ingested_offsets():
        return sorted(row.record_offset for row in load(output, "ingested"))

    output = str(tmp_path / "out")
    with pytest.raises(StoppedOnBadInput):
        strict_ingest(
            spark,
            write_source(VALID_PAYLOAD, None, b"{", VALID_PAYLOAD),
            output,
            fail=True,
        )
    assert get_ingested_offsets() == [0, 1]

    stalled_df = strict_ingest(
        spark, write_source(VALID_PAYLOAD, None, b"{", VALID_PAYLOAD), output
    )
    assert collect_rows(stalled_df) == [("new_messages", 0, 2, 2, 2)]
    assert get_ingested_offsets() == [0, 1]

    repaired_df = strict_ingest(
        spark,
        write_source(VALID_PAYLOAD, None, VALID_PAYLOAD, VALID_PAYLOAD),
        output,
        fail=True,
    )
    assert collect_rows(repaired_df) == [("new_messages", 0, None, 4, 0)]
    assert get_ingested_offsets() == [0, 1, 2, 3]


@pytest.mark.parametrize(
    ("job", "applies"),
    [
        (moderate_topics, operator.le),
        (stream_moderate_topics, always),
        (stream_moderate_live, always),
    ],
)
def test_topic_moderation(spark, data_dir, either_join, job, applies):
    assert_same_rows(
        collect_rows(job(spark, data_dir)),
        brute_force.moderate_topics(data_dir, applies),
    )


def test_backfill_accounts_for_every_message_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    output = str(tmp_path)
    for _ in range(2):
        routed = collect_rows(moderate_topics(spark, awkward_dir, output))
    quarantined = [
        q for q in load(output, "topic_records") if q.topic == "new_messages.quarantine"
    ]
    input_topics = ("new_messages", *topics.POLICY_TOPICS)
    rejected = [r for r in brute_force.refused(awkward_dir) if r.topic in input_topics]
    input_messages = [
        r for r in brute_force.records(awkward_dir) if r.topic == "new_messages"
    ]
    assert_same_rows(
        [(row.partition_id, row.record_offset) for row in routed + quarantined],
        [r.position for r in input_messages if r.value is not None],
    )
    assert "null_content" in {q.reason for q in quarantined}
    published = load(output, "topic_records")
    undecodable = [q for q in published if q.reason not in (None, "null_content")]
    assert_same_rows(
        [(q.topic, q.value_bytes, q.reason) for q in undecodable],
        [(f"{r.topic}.quarantine", r.value, r.reason) for r in rejected],
    )

    original_content = {r.position: r.fields.get("content") for r in input_messages}
    producer = topics.Producer(spark, "moderate_topics", output)
    for row in collect_rows(read_published(producer, *topics.MODERATED_TOPICS)):
        assert row.blocked == (row.topic == "blocked_messages")
        if row.topic != "processed_messages":
            assert row.content == original_content[row.partition_id, row.record_offset]


@pytest.mark.parametrize(
    "job",
    [
        moderate_topics,
        stream_moderate_topics,
        stream_block_topics,
        stream_mask,
        stream_moderate_live,
    ],
)
def test_bad_record_prevents_publishing_until_strict_mode_is_disabled(
    spark, tmp_path, job
):
    topic = "unblocked_messages" if job is stream_mask else "new_messages"
    rows = [
        (topic, 0, offset, START, b"ann", v)
        for offset, v in enumerate([VALID_PAYLOAD, b"{"])
    ]
    valid_source = write_tables(tmp_path / "clean", topic_records=rows[:1])
    assert job(spark, valid_source, strict=True).count() == 1

    source = write_tables(tmp_path / "in", topic_records=rows)
    output = str(tmp_path / "out")
    with pytest.raises(Exception, match="partition 0, offset 1 is malformed"):
        job(spark, source, output, strict=True)
    assert topics.Producer(spark, job.__name__, output).read(()).count() == 0
    assert job(spark, source, output).count() == 1


def test_moderating_imported_logs_matches_topic_moderation(spark, data_dir, tmp_path):
    positions_by_seq = {
        row.seq: row[1:3]
        for row in collect_rows(import_topics(spark, data_dir, str(tmp_path)))
    }
    moderated = collect_rows(
        moderate_asof(spark, str(tmp_path)).filter("outcome <> 'rejected'")
    )
    assert_same_rows(
        [
            (*positions_by_seq[row.seq], row.outcome == "blocked", row.content)
            for row in moderated
        ],
        [
            (partition, offset, topic == "blocked_messages", content)
            for partition, offset, topic, _, content, *_ in brute_force.moderate_topics(
                data_dir, operator.le
            )
        ],
    )


def test_partition_keys_reports_hot_keys_and_cross_partition_keys(spark, data_dir):
    key_counts_by_partition = defaultdict(Counter)
    partitions_by_key = defaultdict(set)
    for row in set(load(data_dir, "topic_records")):
        if row.key_bytes is not None:
            key_counts_by_partition[row.topic, row.partition_id][row.key_bytes] += 1
            partitions_by_key[row.topic, row.key_bytes].add(row.partition_id)
    expected = []
    for (topic, partition), key_counts in key_counts_by_partition.items():
        top_key = min(key_counts, key=lambda key: (-key_counts[key], key))
        num_split_keys = sum(
            len(partitions_by_key[topic, key]) > 1 for key in key_counts
        )
        decoded_key = top_key.decode(errors="replace")
        expected.append(
            (
                topic,
                partition,
                key_counts.total(),
                len(key_counts),
                decoded_key,
                key_counts[top_key],
                num_split_keys,
            )
        )
    assert_same_rows(collect_rows(partition_keys(spark, data_dir)), expected)


def test_blocking_stage(spark, data_dir, either_join):
    blocks = brute_force.load_topic_blocks(data_dir)
    expected = []
    for r in brute_force.accepted(data_dir, "new_messages"):
        blocked = any(
            ts <= r.ts for ts in blocks[r.key, brute_force.fold(r.fields["sender"])]
        )
        topic = "blocked_messages" if blocked else "unblocked_messages"
        fields = r.get("content", "receiver", "sender")
        expected.append((*r.position, r.ts, topic, r.key, *fields, blocked))
    assert_same_rows(collect_rows(stream_block_topics(spark, data_dir)), expected)


def test_chained_block_and_mask_stages_match_full_service(spark, awkward_dir, tmp_path):
    backdated_ts = START.replace(year=1960)
    records = load(awkward_dir, "topic_records")
    records = [
        r._replace(ts=backdated_ts) if r.topic in topics.POLICY_TOPICS else r
        for r in records
    ]
    source = write_tables(tmp_path / "in", topic_records=records)
    staging_dir = str(tmp_path / "out")
    stream_block_topics(spark, source, staging_dir)
    expected_df = stream_moderate_topics(spark, source).filter(
        "out_topic = 'processed_messages'"
    )
    chained_df = stream_mask(spark, staging_dir, policy_dir=source)
    assert_same_rows(
        collect_rows(chained_df.drop("blocked")),
        collect_rows(expected_df.drop("out_topic")),
    )


def test_decode_plan_excludes_validators_for_other_topics(spark, awkward_dir, capsys):
    def get_query_plan(topic):
        decode_records(topics.read_topics(spark, awkward_dir), topic).explain()
        return capsys.readouterr().out

    assert "from_json" not in get_query_plan("cenz_words")
    assert "StructField(userName" not in get_query_plan("new_messages")
    assert "StructField(userName" in get_query_plan("user_info")


def test_masking_stage(spark, data_dir, either_join):
    bans = brute_force.load_topic_bans(data_dir)
    expected = [
        (*r.position, r.key, brute_force.mask_record(r, bans, operator.le))
        + r.get("receiver", "sender", "blocked")
        for r in brute_force.accepted(data_dir, "unblocked_messages")
        if r.fields.get("content") is not None
    ]
    assert_same_rows(collect_rows(stream_mask(spark, data_dir)), expected)


def test_inbox_includes_all_parseable_records(spark, data_dir):
    expected = [
        (*r.position, r.ts, *r.get("receiver", "sender", "content"))
        for r in brute_force.records(data_dir)
        if r.topic == "processed_messages"
        and r.value is not None
        and r.reason != "malformed"
    ]
    assert_same_rows(collect_rows(stream_inbox(spark, data_dir)), expected)


def test_export_and_decode_round_trip(spark, awkward_dir, tmp_path):
    export_dir = str(tmp_path)
    export_logs(spark, awkward_dir, export_dir)

    def decode_exported(job):
        return collect_rows(job(spark, export_dir).drop("partition_id"))

    messages = [m for m in load(awkward_dir, "messages") if m.sender is not None]
    assert_same_rows(
        decode_exported(decode_messages), [(*m[:-1], bool(m.blocked)) for m in messages]
    )
    assert_same_rows(
        decode_exported(decode_block_updates),
        [
            row
            for row in load(awkward_dir, "block_updates")
            if row.record_key is not None
        ],
    )
    assert_same_rows(
        decode_exported(decode_word_updates),
        [row for row in load(awkward_dir, "word_updates") if None not in row],
    )


def test_kafka_rows_map_to_records_and_back(spark):
    kafka_df = spark.createDataFrame(
        [
            (b"spam", bytes([offset % 2]), "cenz_words", 2, offset, START, 0)
            for offset in (9, 4, 7)
        ],
        "key binary, value binary, topic string, partition int, offset bigint,"
        " timestamp timestamp, timestampType int",
    )
    records_df = topics.from_kafka(kafka_df)
    assert collect_rows(records_df)[0] == ("cenz_words", 2, 9, START, b"spam", b"\x01")
    assert collect_rows(topics.to_kafka(records_df)) == [
        ("cenz_words", b"spam", flag, None) for flag in (b"\x00", b"\x01", b"\x01")
    ]
    assert topics.kafka_source_options(
        "kafka://a:1,b:2", ["user_info", "cenz_words"], 500
    ) == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "user_info,cenz_words",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_broker_receives_only_topics_from_current_run(
    spark, awkward_dir, tmp_path, monkeypatch
):
    sent = []
    monkeypatch.setattr(
        topics, "send_to_kafka", lambda df, broker: sent.extend(collect_rows(df))
    )
    export_logs(spark, awkward_dir, str(tmp_path))
    published_df = publish_block_lists(
        spark, awkward_dir, str(tmp_path), broker="kafka://a:1"
    )
    expected = [
        ("user_info", k.encode(), v.encode(), None)
        for k, v in collect_rows(published_df)
    ]
    assert_same_rows(sent, expected)
