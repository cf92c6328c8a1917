"""Readers for the policy rules and moderated messages that most jobs and reports use as input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.operators.moderation import (
    is_delivered,
    moderate_messages,
    route_messages,
)
from chatsieve.operators.policy import Clock, Rules, build_block_rules, build_word_rules
from chatsieve.sources.tables import read_table, read_texts


def read_blocks(spark: SparkSession, data_dir: str, clock: Clock) -> Rules:
    return build_block_rules(read_table(spark, data_dir, "block_updates"), clock)


def read_words(spark: SparkSession, data_dir: str, clock: Clock) -> Rules:
    return build_word_rules(read_table(spark, data_dir, "word_updates"), clock)


def read_moderated(
    spark: SparkSession, data_dir: str, clock: Clock = Clock.ARRIVAL
) -> DataFrame:
    """Return all messages with their outcome and text, using the policy as of arrival by default."""
    block_rules = read_blocks(spark, data_dir, clock)
    word_rules = read_words(spark, data_dir, clock)
    return moderate_messages(read_texts(spark, data_dir), block_rules, word_rules)


def read_deliverable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages delivered under the block lists as of arrival, before masking."""
    block_rules = read_blocks(spark, data_dir, Clock.ARRIVAL)
    return route_messages(read_texts(spark, data_dir), block_rules).filter(
        is_delivered()
    )


def read_finish_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's ``seq``, ``ts`` and earliest receipt ``finished_ts`` (null if none)."""
    messages = read_table(spark, data_dir, "messages").select("seq", "ts")
    receipts = read_table(spark, data_dir, "receipts").select("seq", "finished_ts")
    return (
        messages.unionByName(receipts, allowMissingColumns=True)
        .groupBy("seq")
        .agg(F.min("ts").alias("ts"), F.min("finished_ts").alias("finished_ts"))
        .filter(F.col("ts").isNotNull())
    )
