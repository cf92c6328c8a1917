"""Incremental runs on append-only topics: publish policy, send messages and moderate."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.jobs.publish import append_word_batches, read_sent
from chatsieve.operators.moderation import NULL_CONTENT, NULL_SENDER
from chatsieve.operators.quotas import key_drafts_by_receiver, is_incomplete
from chatsieve.operators.records import encode_block_updates, encode_messages
from chatsieve.plans.scratch import new_scratch_dir
from chatsieve.sources import topics
from chatsieve.sources.tables import read_table, overwrite_partition
from chatsieve.streaming.service import stream_moderate_topics

NULL_RECEIVER = "null_receiver"


def moderate_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    since: date | None = None,
    before: date | None = None,
) -> DataFrame:
    """Publish one period's policy and messages, then run the service until it catches up.

    The period covers the UTC days in ``[since, before)`` and is unbounded by default. Its block
    updates, word batches and messages are appended to the topics in ``output_dir``, and the service
    resumes from ``state_dir``, so each message is moderated under the policy of its own and earlier
    periods. Messages with a null sender, receiver or content go to the ``unsent`` table with a
    ``reason``. Rerunning a period is idempotent. Returns all messages moderated so far.
    """
    output_dir = output_dir or new_scratch_dir(spark, "moderate_period")

    def read_period(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        df = df if since is None else df.filter(~_is_before(since))
        return df if before is None else df.filter(_is_before(before))

    producer = topics.Producer(spark, "moderate_period", output_dir)
    producer.append(
        encode_block_updates(read_period("block_updates")),
        [topics.BLOCK_LISTS],
        ["seq"],
    )
    append_word_batches(producer, read_period("word_batches"))
    drafts = read_period("messages")
    valid_drafts = key_drafts_by_receiver(drafts.filter(~is_incomplete()))
    producer.append(encode_messages(valid_drafts), [topics.NEW_MESSAGES], ["seq"])
    reason = F.when(F.isnull("sender"), NULL_SENDER).when(
        F.isnull("receiver"), NULL_RECEIVER
    )
    unsent = drafts.filter(is_incomplete()).withColumn(
        "reason", reason.otherwise(NULL_CONTENT)
    )
    overwrite_partition(
        unsent, output_dir, "unsent", "period", f"from-{since or 'start'}"
    )

    routed = stream_moderate_topics(spark, output_dir, output_dir, state_dir)
    return routed.join(read_sent(producer), list(topics.POSITION)).select(
        "seq", "ts", "out_topic", "receiver", "sender", "content"
    )


def republish_policy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    since: date = date(2025, 3, 15),
) -> DataFrame:
    """Run the service over two periods, republishing policy for the second.

    ``round_no`` is 1 for messages before the UTC day ``since``, and 2 otherwise.
    """
    output_dir = output_dir or new_scratch_dir(spark, "republish_policy")
    moderate_period(spark, data_dir, output_dir, state_dir, before=since)
    moderated = moderate_period(spark, data_dir, output_dir, state_dir, since=since)
    period = F.when(_is_before(since), 1).otherwise(2)
    return moderated.withColumn("ts", period).withColumnRenamed("ts", "round_no")


def _is_before(day: date) -> Column:
    return F.col("ts") < datetime.combine(day, time.min, timezone.utc)
