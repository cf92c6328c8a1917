"""Run the service end to end in startup order, with stages communicating only through topics."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatsieve.jobs.backfill import moderate_topics
from chatsieve.jobs.publish import (
    read_drafts,
    read_policy_records,
    read_sent,
    send_messages,
)
from chatsieve.operators.moderation import BLOCKED, DELIVERED
from chatsieve.operators.policy import Clock
from chatsieve.operators.quotas import SENT
from chatsieve.plans.scratch import new_scratch_dir
from chatsieve.sources import topics
from chatsieve.sources.tables import write_table


class UnfinishedMessages(RuntimeError):
    """Raised when the sent count does not equal the blocked count plus the delivered count."""


def exchange_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish policy, send within quota, moderate and receive; return each draft's outcome.

    All six topics are written to ``output_dir``, where each stage reads the previous one's output.
    The result is also written to the ``draft_outcomes`` table.
    """
    output_dir = output_dir or new_scratch_dir(spark, "exchange_messages")
    policy_producer = topics.Producer(spark, "exchange_messages", output_dir)
    policy_producer.append(
        read_policy_records(spark, data_dir), topics.POLICY_TOPICS, ["seq"]
    )
    offsets_are_seq = policy_producer.is_first_to_write(topics.NEW_MESSAGES)
    status_counts: dict[str, int] = {}
    published = send_messages(
        spark, data_dir, output_dir, on_screened=status_counts.update
    )
    # A new topic receives every sent draft; an existing topic must be queried for the count.
    sent_count = status_counts[SENT] if offsets_are_seq else published.count()
    routed = moderate_topics(spark, output_dir, output_dir, clock=Clock.SNAPSHOT)

    drafts = read_drafts(spark, output_dir)
    if offsets_are_seq:
        routed = routed.withColumn("seq", F.col("record_offset"))
    else:
        routed = routed.join(
            _get_draft_positions(drafts, output_dir), list(topics.POSITION)
        )
    is_received = F.col("out_topic") == topics.PROCESSED_MESSAGES
    sent_outcomes = routed.select(
        "seq",
        "receiver",
        "sender",
        F.when(is_received, DELIVERED).otherwise(BLOCKED).alias("status"),
        F.when(is_received, F.col("content")).alias("received_content"),
    )
    unsent = drafts.filter(F.col("status") != SENT)
    outcomes = sent_outcomes.unionByName(
        unsent.select("seq", "receiver", "sender", "status"), allowMissingColumns=True
    )
    observation = Observation()
    is_finished = F.col("status").isin(BLOCKED, DELIVERED)
    observed = outcomes.observe(observation, F.count_if(is_finished).alias("finished"))
    written = write_table(observed, output_dir, "draft_outcomes")
    if observation.get["finished"] != sent_count:
        raise UnfinishedMessages(
            f"{sent_count} sent, but {observation.get['finished']} blocked or delivered"
        )
    return written


def _get_draft_positions(drafts: DataFrame, output_dir: str) -> DataFrame:
    """Return each sent draft's latest position in a topic shared with other runs."""
    published = read_sent(
        topics.Producer(drafts.sparkSession, "send_messages", output_dir)
    )
    sent_records = published.join(drafts.filter(F.col("status") == SENT), "seq", "semi")
    latest_position = F.max(F.struct("record_offset", "partition_id")).alias("position")
    return sent_records.groupBy("seq").agg(latest_position).select("seq", "position.*")
