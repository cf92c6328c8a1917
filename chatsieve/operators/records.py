"""The wire format: decoding and validating raw topic records, and encoding rows as records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.evaluation import evaluate_once
from chatsieve.functions.strict_json import FlatJsonSchema
from chatsieve.operators.moderation import NULL_SENDER
from chatsieve.sources import topics

# Payload schemas for the message topics and the block-list topic.
MESSAGE_JSON = FlatJsonSchema(
    {
        "content": "string",
        "receiver": "string",
        "sender": "string",
        "blocked": "boolean",
    }
)
BLOCK_LIST_JSON = FlatJsonSchema(
    {"userName": "string", "blockedUsers": "array<string>"}
)

# Single-byte payloads for the word-flag topic.
BAN = b"\x01"
LIFT = b"\x00"

BAD_FLAG = "bad_flag"

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

TOPIC_PARTITIONS = 3


def decode_records(records: DataFrame, *topic_names: str) -> DataFrame:
    """Decode raw records from the given topics (default: all) into typed columns in one pass.

    Every record gets ``record_key``. Messages get ``content``, ``receiver``, ``sender`` and
    ``blocked``; block lists get ``user_name`` and ``blocked_users``; word flags get ``word`` and
    ``banned``. ``reason`` holds the validation error, or null if there is none. A null value is
    not an error; the record just has no payload. Only the validators the topics need are run.
    """
    topic = F.col("topic")
    value = F.col("value_bytes")
    is_word_flag = topic == topics.WORD_FLAGS
    is_block_list = topic == topics.BLOCK_LISTS
    parsed = records.filter(topic.isin(*topic_names)) if topic_names else records
    if not topic_names or set(topic_names) - set(topics.POLICY_TOPICS):
        parsed = MESSAGE_JSON.read(
            parsed, F.when(~is_word_flag & ~is_block_list, value), "message_fault"
        )
    else:
        parsed = MESSAGE_JSON.absent(parsed, "message_fault")
    if not topic_names or topics.BLOCK_LISTS in topic_names:
        parsed = BLOCK_LIST_JSON.read(
            parsed, F.when(is_block_list, value), "list_fault"
        )
    else:
        parsed = BLOCK_LIST_JSON.absent(parsed, "list_fault")
    key = F.make_valid_utf8(F.col("key_bytes").cast("string"))
    flag = F.when(value == F.lit(BAN), True).when(value == F.lit(LIFT), False)
    null_sender_reason = F.when(F.col("sender").isNull(), NULL_SENDER)
    reason = (
        F.when(value.isNull(), None)
        .when(is_word_flag, F.when(flag.isNull(), BAD_FLAG))
        .when(is_block_list, F.col("list_fault"))
        .otherwise(F.coalesce("message_fault", null_sender_reason))
    )
    return parsed.select(
        *records.columns,
        key.alias("record_key"),
        "content",
        "receiver",
        "sender",
        F.coalesce("blocked", F.lit(False)).alias("blocked"),
        F.col("userName").alias("user_name"),
        F.col("blockedUsers").alias("blocked_users"),
        F.when(is_word_flag, key).alias("word"),
        F.when(is_word_flag, flag).alias("banned"),
        reason.alias("reason"),
    )


def is_accepted() -> Column:
    """Return whether a decoded record is valid and has a payload."""
    return _has_payload() & F.col("reason").isNull()


def accepted(decoded: DataFrame, topic: str) -> DataFrame:
    """Return the accepted records for the given topic."""
    return decoded.filter((F.col("topic") == topic) & is_accepted())


def get_dead_letters(decoded: DataFrame) -> DataFrame:
    """Route invalid records to their quarantine topics, keeping the raw bytes and ``reason``."""
    invalid = decoded.filter(_has_payload() & F.col("reason").isNotNull())
    return invalid.withColumn("topic", _quarantine_topic()).select(
        *topics.RECORD_COLUMNS, "reason"
    )


def classify_records(decoded: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build rows for a typed table, with a ``status`` of accepted or quarantined.

    Rows include the record's position, timestamp and ``fields``. Invalid records also keep their
    raw bytes. Records without a payload are dropped.
    """
    is_invalid = F.col("reason").isNotNull()
    return decoded.filter(_has_payload()).select(
        *topics.POSITION,
        "ts",
        *fields,
        "reason",
        *(
            F.when(is_invalid, F.col(name)).alias(name)
            for name in ("key_bytes", "value_bytes")
        ),
        F.when(is_invalid, QUARANTINED).otherwise(ACCEPTED).alias("status"),
    )


def message_json() -> Column:
    """Serialize a message as JSON, writing a null ``blocked`` flag as false."""
    flag = F.coalesce("blocked", F.lit(False))
    return MESSAGE_JSON.write(
        F.col("content"), F.col("receiver"), F.col("sender"), flag
    )


def encode_messages(messages: DataFrame) -> DataFrame:
    """Encode messages as records for the new-message topic."""
    return _to_records(messages, topics.NEW_MESSAGES, "record_key", message_json())


def encode_block_updates(block_updates: DataFrame) -> DataFrame:
    """Encode block-list updates as records keyed by the list owner."""
    payload = BLOCK_LIST_JSON.write(F.col("user_name"), F.col("blocked_users"))
    return _to_records(block_updates, topics.BLOCK_LISTS, "record_key", payload)


def encode_word_updates(
    word_updates: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Encode word updates as records keyed by word; a null flag produces a null value."""
    flag = F.when(F.col("banned"), F.lit(BAN)).when(~F.col("banned"), F.lit(LIFT))
    return _to_records(word_updates, topics.WORD_FLAGS, "word", flag, extra_cols)


def forward_messages(messages: DataFrame, routes: Mapping[str, Column]) -> DataFrame:
    """Fan out decoded messages as records, preserving the source key, position and timestamp.

    A message is routed to every topic whose predicate in ``routes`` it matches. The processed
    topic receives ``masked_content``; other topics receive ``content``. A message with a
    ``reason`` is also routed to quarantine with its original payload.
    """
    targets = [F.when(condition, topic) for topic, condition in routes.items()]
    targets.append(F.when(F.col("reason").isNotNull(), _quarantine_topic()))
    text = F.col("content")
    if topics.PROCESSED_MESSAGES in routes:
        is_processed = F.col("target") == topics.PROCESSED_MESSAGES
        text = F.when(is_processed, F.col("masked_content")).otherwise(text)
    is_dead_letter = ~F.col("target").isin(*routes)
    value = F.when(is_dead_letter, F.col("value_bytes")).otherwise(
        message_json().cast("binary")
    )
    return (
        messages.withColumn("target", F.explode(F.array(*targets)))
        .filter(F.col("target").isNotNull())
        .withColumn("content", text)
        .withColumns({"topic": F.col("target"), "value_bytes": value})
        .select(
            *topics.RECORD_COLUMNS,
            F.when(is_dead_letter, F.col("reason")).alias("reason"),
        )
    )


def decode_trusted_messages(records: DataFrame) -> DataFrame:
    """Decode message records written by this library, skipping validation."""
    return records.select(
        "topic",
        *topics.POSITION,
        "ts",
        F.make_valid_utf8(F.col("key_bytes").cast("string")).alias("record_key"),
        evaluate_once(
            MESSAGE_JSON.read_trusted(F.col("value_bytes")), *MESSAGE_JSON.fields
        ),
    )


def _has_payload() -> Column:
    """Return whether a record has a non-null value and, for policy updates, a non-null key."""
    has_required_key = F.col("key_bytes").isNotNull() | ~F.col("topic").isin(
        *topics.POLICY_TOPICS
    )
    return F.col("value_bytes").isNotNull() & has_required_key


def _quarantine_topic() -> Column:
    return F.concat("topic", F.lit(topics.QUARANTINE_SUFFIX))


def _to_records(
    df: DataFrame,
    topic: str,
    key_col: str,
    value: Column,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build records hash-partitioned by key, with ``seq`` as the offset to keep per-key order.

    ``seq`` is also kept as a column, since appending to a non-empty topic may increase the offset.
    """
    return df.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.hash(key_col), F.lit(TOPIC_PARTITIONS)).alias("partition_id"),
        F.col("seq").alias("record_offset"),
        "ts",
        F.col(key_col).cast("binary").alias("key_bytes"),
        value.cast("binary").alias("value_bytes"),
        "seq",
        *extra_cols,
    )
