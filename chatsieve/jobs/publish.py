"""Jobs that publish administrator policy, client messages and full logs to topics.

Each job writes its topics as partitions of ``topic_records.parquet``, so its output directory can
be the input of any job that reads topics. Topics are append-only: a run appends its unpublished
records at offsets above all existing ones, so that a running service consumes them.
With a ``broker`` (``kafka://host:port``), the records are also sent to Kafka.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatsieve.operators.block_lists import get_account_block_lists
from chatsieve.operators.quotas import INVALID, OVER_QUOTA, SENT, validate_drafts
from chatsieve.operators.records import (
    encode_block_updates,
    encode_messages,
    encode_word_updates,
)
from chatsieve.operators.word_flags import batches_to_word_updates
from chatsieve.plans.scratch import new_scratch_dir
from chatsieve.sources import topics
from chatsieve.sources.schemas import SCHEMAS
from chatsieve.sources.tables import read_output, read_table, read_texts, write_routes

DRAFTS_TABLE = "drafts"


def publish_block_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    broker: str | None = None,
) -> DataFrame:
    """Publish every account's block list as one record, keyed by its owner."""
    output_dir = output_dir or new_scratch_dir(spark, "publish_block_lists")
    block_lists = get_account_block_lists(
        read_table(spark, data_dir, "user_quotas"),
        read_table(spark, data_dir, "stored_block_lists"),
    )
    updates = block_lists.withColumns(
        {"seq": F.monotonically_increasing_id(), "ts": F.now()}
    )
    producer = topics.Producer(spark, "publish_block_lists", output_dir, broker)
    published = producer.append(
        encode_block_updates(updates), [topics.BLOCK_LISTS], ["key_bytes"]
    )
    return published.select(
        _text("key_bytes", "record_key"), _text("value_bytes", "value_json")
    )


def publish_word_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    broker: str | None = None,
) -> DataFrame:
    """Publish each batch of word updates: bans first, then unbans that do not conflict with them.

    Offsets increase with ``batch_id`` and ``send_order``, both of which are stored on each record.
    """
    output_dir = output_dir or new_scratch_dir(spark, "publish_word_batches")
    producer = topics.Producer(spark, "publish_word_batches", output_dir, broker)
    return append_word_batches(
        producer, read_table(spark, data_dir, "word_batches")
    ).select(
        "batch_id",
        "send_order",
        _text("key_bytes", "word"),
        F.hex("value_bytes").alias("value_hex"),
    )


def append_word_batches(
    producer: topics.Producer, word_batches: DataFrame
) -> DataFrame:
    """Append the batches' updates to the word topic and return the published records."""
    order_cols = ["batch_id", "send_order"]
    updates = batches_to_word_updates(word_batches).orderBy(*order_cols)
    records = encode_word_updates(
        updates.withColumn("seq", F.monotonically_increasing_id()), order_cols
    )
    return producer.append(records, [topics.WORD_FLAGS], order_cols)


def send_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    broker: str | None = None,
    on_screened: Callable[[dict[str, int]], None] | None = None,
) -> DataFrame:
    """Publish each sender's first valid drafts, up to their quota, keyed by recipient.

    The ``drafts`` table is partitioned by status, so ``status=invalid`` and ``status=over_quota``
    record which drafts were rejected and why. ``on_screened`` is called with the count per status.
    """
    output_dir = output_dir or new_scratch_dir(spark, "send_messages")
    quotas = read_table(spark, data_dir, "user_quotas")
    validated = validate_drafts(read_texts(spark, data_dir), quotas)
    counts = write_routes(
        validated, output_dir, DRAFTS_TABLE, "status", [SENT, INVALID, OVER_QUOTA]
    )
    if on_screened is not None:
        on_screened(counts)
    records = encode_messages(
        read_drafts(spark, output_dir).filter(F.col("status") == SENT)
    )
    producer = topics.Producer(spark, "send_messages", output_dir, broker)
    return producer.append(records, [topics.NEW_MESSAGES], ["seq"]).select(
        "seq", _text("key_bytes", "record_key"), _text("value_bytes", "value_json")
    )


def read_sent(producer: topics.Producer) -> DataFrame:
    """Read the position, ``ts`` and ``seq`` of each new message the producer has published."""
    schema = StructType.fromDDL(f"{SCHEMAS[topics.RECORDS_TABLE]}, seq bigint")
    return producer.read([topics.NEW_MESSAGES], schema).select(
        *topics.POSITION, "ts", "seq"
    )


def read_drafts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the drafts validated by ``send_messages``, each with its ``status``."""
    return read_output(
        spark, output_dir, DRAFTS_TABLE, f"{SCHEMAS['messages']}, status string"
    )


def export_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    broker: str | None = None,
) -> DataFrame:
    """Publish the three logs to their topics, one record per row, in ``seq`` order.

    The result shows each value as text: JSON, or the word flag in hex.
    """
    output_dir = output_dir or new_scratch_dir(spark, "export_logs")
    topic_names = [topics.NEW_MESSAGES, *topics.POLICY_TOPICS]
    messages = encode_messages(read_texts(spark, data_dir))
    records = messages.union(read_policy_records(spark, data_dir))
    producer = topics.Producer(spark, "export_logs", output_dir, broker)
    value = F.col("value_bytes")
    text = F.when(F.col("topic") == topics.WORD_FLAGS, F.hex(value)).otherwise(
        value.cast("string")
    )
    return producer.append(records, topic_names, ["seq"]).select(
        "topic", "seq", "ts", _text("key_bytes", "record_key"), text.alias("value_text")
    )


def read_policy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the block-list and word logs and encode them as topic records."""
    blocks = encode_block_updates(read_table(spark, data_dir, "block_updates"))
    return blocks.union(
        encode_word_updates(read_table(spark, data_dir, "word_updates"))
    )


def _text(column: str, alias: str) -> Column:
    return F.col(column).cast("string").alias(alias)
