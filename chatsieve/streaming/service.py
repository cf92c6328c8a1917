"""Streaming jobs on raw topics: full moderation, blocking only, masking only and the client inbox.

``data_dir`` is a directory containing a ``topic_records`` table, or ``kafka://host:port``. Records
captured more than once are deduplicated. Invalid records are quarantined with their reason and raw
bytes, and the stream continues.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.strict_json import MALFORMED
from chatsieve.jobs.backfill import OUTPUT_TOPICS, read_published, read_routed
from chatsieve.operators.policy import Clock
from chatsieve.operators.records import (
    ACCEPTED,
    MESSAGE_JSON,
    QUARANTINED,
    accepted,
    get_dead_letters,
    decode_records,
    classify_records,
)
from chatsieve.operators.relay import (
    block_records,
    fail_on_bad_record,
    mask_records,
    moderate_records,
)
from chatsieve.plans.scratch import checkpoint_rows
from chatsieve.sources import topics
from chatsieve.streaming.memory import NewRecords, PolicyState, SeenPositions
from chatsieve.streaming.runner import BACKLOG, Pace, StreamJob


def stream_moderate_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = BACKLOG,
    strict: bool = False,
    broker: str | None = None,
) -> DataFrame:
    """Run the service end to end: load all available policy updates, then moderate new messages.

    Publishes to the blocked, unblocked and processed topics and a quarantine topic for each input.
    With ``strict``, an invalid record fails the stream instead, before its batch is published.
    Returns each routed message with its final topic.
    """
    job = StreamJob(spark, "stream_moderate_topics", output_dir, state_dir, pace)
    policy = PolicyState(job, Clock.SNAPSHOT)
    seen_positions = SeenPositions(job)
    input_topics = (topics.NEW_MESSAGES, *topics.POLICY_TOPICS)
    producer = job.producer(broker)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates, messages = _decode_updates_and_messages(
            seen_positions.take_new(batch_df, batch_id), *input_topics
        )
        policy.learn_blocks(accepted(updates, topics.BLOCK_LISTS), batch_id)
        policy.learn_words(accepted(updates, topics.WORD_FLAGS), batch_id)
        blocks = policy.blocks_for(messages, batch_id)
        words = policy.words_for(messages, batch_id)
        output_df = moderate_records(messages, blocks, words).union(
            get_dead_letters(updates)
        )
        checked_df = fail_on_bad_record(output_df) if strict else output_df
        producer.write(checked_df, OUTPUT_TOPICS, batch_id)

    job.run(
        _stream_with_policy_updates(job, data_dir, data_dir, *input_topics),
        process_batch,
    )
    return read_routed(producer)


def stream_block_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = BACKLOG,
    strict: bool = False,
    broker: str | None = None,
) -> DataFrame:
    """Run only the blocking stage: route new messages to the blocked or unblocked topic.

    A block applies to messages with an equal or later timestamp. ``stream_mask`` can consume the
    output directly. With ``strict``, an invalid record fails the stream before its batch is
    published.
    """
    job = StreamJob(spark, "stream_block_topics", output_dir, state_dir, pace)
    policy = PolicyState(job, Clock.TIMESTAMP)
    seen_positions = SeenPositions(job)
    input_topics = (topics.NEW_MESSAGES, topics.BLOCK_LISTS)
    producer = job.producer(broker)
    routes = (topics.BLOCKED_MESSAGES, topics.UNBLOCKED_MESSAGES)
    output_topics = (*routes, *topics.get_quarantine_topics(*input_topics))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates, messages = _decode_updates_and_messages(
            seen_positions.take_new(batch_df, batch_id), *input_topics
        )
        policy.learn_blocks(accepted(updates, topics.BLOCK_LISTS), batch_id)
        routed_df = block_records(messages, policy.blocks_for(messages, batch_id))
        output_df = routed_df.union(get_dead_letters(updates))
        producer.write(
            fail_on_bad_record(output_df) if strict else output_df,
            output_topics,
            batch_id,
        )

    job.run(
        _stream_with_policy_updates(job, data_dir, data_dir, *input_topics),
        process_batch,
    )
    published_df = read_published(producer, *routes).withColumnRenamed(
        "topic", "out_topic"
    )
    return published_df.select(
        *topics.POSITION, "ts", "out_topic", "record_key", *MESSAGE_JSON.fields
    )


def stream_mask(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = BACKLOG,
    policy_dir: str | None = None,
    strict: bool = False,
    broker: str | None = None,
) -> DataFrame:
    """Run only the masking stage: mask unblocked messages and publish them for delivery.

    A ban applies to messages with an equal or later timestamp. Set ``policy_dir`` if the
    banned-word topic is not in ``data_dir``. With ``strict``, an invalid record fails the stream.
    """
    job = StreamJob(spark, "stream_mask", output_dir, state_dir, pace)
    policy = PolicyState(job, Clock.TIMESTAMP)
    seen_positions = SeenPositions(job)
    input_topics = (topics.UNBLOCKED_MESSAGES, topics.WORD_FLAGS)
    producer = job.producer(broker)
    output_topics = (
        topics.PROCESSED_MESSAGES,
        *topics.get_quarantine_topics(*input_topics),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates, messages = _decode_updates_and_messages(
            seen_positions.take_new(batch_df, batch_id), *input_topics
        )
        policy.learn_words(accepted(updates, topics.WORD_FLAGS), batch_id)
        masked_df = mask_records(messages, policy.words_for(messages, batch_id))
        output_df = masked_df.union(get_dead_letters(updates))
        producer.write(
            fail_on_bad_record(output_df) if strict else output_df,
            output_topics,
            batch_id,
        )

    job.run(
        _stream_with_policy_updates(
            job, data_dir, policy_dir or data_dir, *input_topics
        ),
        process_batch,
    )
    return read_published(producer, topics.PROCESSED_MESSAGES).drop("topic", "ts")


def stream_inbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Run the client-side consumer: append each delivered message to the ``inbox`` table.

    Client validation is more lenient than the service's. It ignores unknown fields and a missing
    sender, and writes only malformed records to ``status=quarantined``.
    """
    job = StreamJob(spark, "stream_inbox", output_dir, state_dir, pace)
    seen_positions = SeenPositions(job)
    malformed_reason = F.when(F.col("reason") == MALFORMED, MALFORMED)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = decode_records(
            seen_positions.take_new(batch_df, batch_id).messages,
            topics.PROCESSED_MESSAGES,
        )
        classified_df = classify_records(
            decoded_df.withColumn("reason", malformed_reason),
            ["receiver", "sender", "content"],
        )
        job.route(classified_df, "inbox", "status", [ACCEPTED, QUARANTINED], batch_id)

    job.run(job.topic(data_dir, topics.PROCESSED_MESSAGES), process_batch)
    schema = (
        "partition_id int, record_offset bigint, ts timestamp, receiver string, sender string,"
        " content string, status string"
    )
    return job.read("inbox", schema).filter(F.col("status") == ACCEPTED).drop("status")


def _decode_updates_and_messages(
    records: NewRecords, message_topic: str, *policy_topics: str
) -> tuple[DataFrame, DataFrame]:
    """Decode a batch's policy updates and messages, checkpointing the small, reused updates."""
    return checkpoint_rows(
        decode_records(records.updates, *policy_topics)
    ), decode_records(records.messages, message_topic)


def _stream_with_policy_updates(
    job: StreamJob,
    location: str,
    policy_location: str,
    message_topic: str,
    *policy_topics: str,
) -> DataFrame:
    updates = topics.stream_topics(job.spark, policy_location, policy_topics)
    return job.topic(location, message_topic).union(updates)
