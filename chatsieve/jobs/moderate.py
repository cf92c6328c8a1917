"""Batch moderation of the message log under the current or point-in-time policy."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.times import utc_day
from chatsieve.inputs import read_blocks, read_moderated, read_words
from chatsieve.operators.feedback import to_block_updates, offends
from chatsieve.operators.moderation import OUTCOMES, is_delivered, moderate_messages
from chatsieve.operators.policy import Clock
from chatsieve.operators.records import decode_records, encode_block_updates
from chatsieve.plans.scratch import new_scratch_dir
from chatsieve.sources import topics
from chatsieve.sources.files import StoragePath
from chatsieve.sources.tables import (
    read_output,
    read_texts,
    table_path,
    overwrite_partition,
    write_routes,
    write_table,
)

MODERATED_TABLE = "moderated"
HISTORY_TABLE = "history"


def moderate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the full current policy to all messages and return the delivered ones.

    A single pass writes three partitions of ``moderated.parquet``: ``outcome=delivered`` with
    masked text, ``outcome=blocked`` with the original text, and ``outcome=rejected`` with a
    ``reason``.
    """
    output_dir = output_dir or new_scratch_dir(spark, "moderate")
    columns = ["seq", "record_key", "receiver", "sender", "content"]
    moderated = read_moderated(spark, data_dir, Clock.SNAPSHOT).select(
        *columns, "ts", "hits", "reason", "outcome"
    )
    write_routes(moderated, output_dir, MODERATED_TABLE, "outcome", OUTCOMES)
    written = read_output(spark, output_dir, MODERATED_TABLE, moderated.schema)
    return written.filter(is_delivered()).select(*columns)


def moderate_asof(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day: date | None = None
) -> DataFrame:
    """Compute each message's outcome and text under the policy as of its arrival.

    The ``history`` table is partitioned by the UTC day of ``ts``. With ``day``, only that day's
    messages are read and only its partition is overwritten. Returns the full table.
    """
    output_dir = output_dir or new_scratch_dir(spark, "moderate_asof")
    messages = read_texts(spark, data_dir, together=utc_day("ts"))
    if day is not None:
        start = datetime.combine(day, time.min, timezone.utc)
        messages = messages.filter(
            (F.col("ts") >= start) & (F.col("ts") < start + timedelta(1))
        )
    blocks = read_blocks(spark, data_dir, Clock.ARRIVAL)
    words = read_words(spark, data_dir, Clock.ARRIVAL)
    history = moderate_messages(messages, blocks, words).select(
        "seq", "ts", "receiver", "sender", "outcome", "content", "hits"
    )
    if day is None:
        with_day = history.withColumn("utc_day", utc_day("ts"))
        if not StoragePath(spark, table_path(data_dir, "messages")).is_file():
            # Rebalance to avoid small files: with late data every input file spans every day,
            # which would produce one output file per (input file, day) pair.
            with_day = with_day.hint("rebalance", "utc_day")
        write_table(with_day, output_dir, HISTORY_TABLE, ["utc_day"])
    else:
        overwrite_partition(history, output_dir, HISTORY_TABLE, "utc_day", day)
    return read_output(spark, output_dir, HISTORY_TABLE, history.schema)


def auto_block_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a block update for each delivered message with more than two masks.

    This is a single pass over history: the new updates affect no outcomes until they are read back.
    """
    output_dir = output_dir or new_scratch_dir(spark, "auto_block_updates")
    violations = read_moderated(spark, data_dir).filter(is_delivered() & offends())
    records = encode_block_updates(to_block_updates(violations))
    producer = topics.Producer(spark, "auto_block_updates", output_dir)
    published = producer.append(records, [topics.BLOCK_LISTS], ["seq"])
    return decode_records(published, topics.BLOCK_LISTS).select(
        "seq", "record_key", "user_name", "blocked_users"
    )
