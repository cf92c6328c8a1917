"""Batch moderation of raw topic records: decode, block, mask and publish."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.operators.policy import Clock, build_block_rules, build_word_rules
from chatsieve.operators.records import (
    accepted,
    get_dead_letters,
    decode_records,
    decode_trusted_messages,
)
from chatsieve.operators.relay import fail_on_bad_record, moderate_records
from chatsieve.plans.scratch import checkpoint_rows, new_scratch_dir
from chatsieve.sources import topics

OUTPUT_TOPICS = (
    *topics.MODERATED_TOPICS,
    *topics.get_quarantine_topics(topics.NEW_MESSAGES, *topics.POLICY_TOPICS),
)


def moderate_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clock: Clock = Clock.TIMESTAMP,
    strict: bool = False,
    broker: str | None = None,
) -> DataFrame:
    """Backfill from a topic archive: moderate each message under the policy as of its timestamp.

    A single pass over the messages writes the blocked, unblocked and processed topics. Rejected
    records go to a quarantine topic, such as ``new_messages.quarantine``, with the reason and raw
    bytes. With ``strict``, a rejected record fails the job instead and nothing is published.

    Offsets are only comparable within a partition, so ``clock`` must be ``TIMESTAMP`` or
    ``SNAPSHOT``. Returns each routed message with its destination topic.
    """
    output_dir = output_dir or new_scratch_dir(spark, "moderate_topics")
    policy_records = topics.read_topics(spark, data_dir, topics.POLICY_TOPICS)
    updates = checkpoint_rows(decode_records(policy_records, *topics.POLICY_TOPICS))
    blocks = build_block_rules(accepted(updates, topics.BLOCK_LISTS), clock)
    words = build_word_rules(accepted(updates, topics.WORD_FLAGS), clock)
    records = topics.read_topics(spark, data_dir, [topics.NEW_MESSAGES]).distinct()
    messages = decode_records(records, topics.NEW_MESSAGES)
    outgoing = moderate_records(messages, blocks, words).union(
        get_dead_letters(updates).distinct()
    )
    producer = topics.Producer(spark, "moderate_topics", output_dir, broker)
    producer.write(fail_on_bad_record(outgoing) if strict else outgoing, OUTPUT_TOPICS)
    return read_routed(producer)


def read_published(producer: topics.Producer, *topic_names: str) -> DataFrame:
    """Read the messages a job has published to the given topics as typed rows."""
    return decode_trusted_messages(producer.read(topic_names))


def read_routed(producer: topics.Producer) -> DataFrame:
    """Read the messages a job has moderated, each with its destination topic."""
    return read_published(
        producer, topics.BLOCKED_MESSAGES, topics.PROCESSED_MESSAGES
    ).select(
        *topics.POSITION,
        F.col("topic").alias("out_topic"),
        "record_key",
        "content",
        "receiver",
        "sender",
    )
