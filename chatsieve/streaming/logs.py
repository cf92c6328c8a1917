"""Streaming moderation of the typed logs, using the policy in effect when each message arrives.

The logs are read as a single stream. A policy update must arrive no later than the messages that
follow it in ``seq``; a late update applies from then on and does not change earlier results.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.operators.blocking import flag_blocked
from chatsieve.operators.feedback import apply_feedback, to_block_updates, offends
from chatsieve.operators.moderation import (
    BLOCKED,
    NULL_SENDER,
    OUTCOMES,
    REJECTED,
    moderate_messages,
)
from chatsieve.operators.policy import Clock
from chatsieve.operators.records import TOPIC_PARTITIONS, encode_block_updates
from chatsieve.plans.scratch import checkpoint_rows
from chatsieve.sources import topics
from chatsieve.sources.tables import stream_table
from chatsieve.streaming.memory import PolicyState
from chatsieve.streaming.runner import BACKLOG, Pace, StreamJob

UNBLOCKED = "unblocked"
ROUTED_TABLE = "routed"
FLAGGED_TABLE = "flagged"


def stream_moderate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = BACKLOG,
    on_batch: Callable[[int, dict[str, int]], None] | None = None,
) -> DataFrame:
    """Moderate a message stream against continuously updated block lists and banned words.

    The ``routed`` table has four outputs: ``route=blocked``, ``route=unblocked`` (before masking),
    ``route=delivered`` and ``route=rejected`` with a ``reason``. Their row counts are logged after
    every batch and passed to ``on_batch``. Returns one row per message, with its outcome.
    """
    job = StreamJob(spark, "stream_moderate", output_dir, state_dir, pace)
    policy = PolicyState(job, Clock.ARRIVAL)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        routed_df = _with_unblocked_copies(_moderate_batch(batch_df, policy, batch_id))
        counts = job.route(
            routed_df, ROUTED_TABLE, "route", [*OUTCOMES, UNBLOCKED], batch_id
        )
        if on_batch is not None:
            on_batch(batch_id, counts)

    job.run(
        _union_log_streams(job, data_dir, "block_updates", "word_updates"),
        process_batch,
    )
    schema = (
        "seq bigint, record_key string, receiver string, sender string, route string,"
        " content string"
    )
    outcomes_df = job.read(ROUTED_TABLE, schema).filter(F.col("route") != UNBLOCKED)
    return outcomes_df.withColumnRenamed("route", "outcome")


def stream_block(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Run only the blocking stage: flag messages against persisted block lists and route them.

    The ``flagged`` table has the outputs ``route=blocked`` and ``route=unblocked``, which are
    returned, and ``route=rejected`` for messages with a null sender.
    """
    job = StreamJob(spark, "stream_block", output_dir, state_dir, pace)
    policy = PolicyState(job, Clock.ARRIVAL)
    sender_is_null = F.col("sender").isNull()
    routing_columns = {
        "reason": F.when(sender_is_null, NULL_SENDER),
        "route": F.when(sender_is_null, REJECTED)
        .when(F.col("blocked"), BLOCKED)
        .otherwise(UNBLOCKED),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        policy.learn_blocks(_select_log_rows(batch_df, "block_updates"), batch_id)
        messages = _select_log_rows(batch_df, "messages")
        routed_df = flag_blocked(
            messages, policy.blocks_for(messages, batch_id)
        ).withColumns(routing_columns)
        job.route(
            routed_df, FLAGGED_TABLE, "route", [BLOCKED, UNBLOCKED, REJECTED], batch_id
        )

    job.run(_union_log_streams(job, data_dir, "block_updates"), process_batch)
    schema = (
        "seq bigint, record_key string, content string, receiver string, sender string,"
        " blocked boolean, route string"
    )
    return (
        job.read(FLAGGED_TABLE, schema).filter(F.col("route") != REJECTED).drop("route")
    )


def stream_auto_block(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Moderate messages, blocking a sender after a delivery with more than two masked words.

    An automatic block takes effect from the next message, even within the same batch. It is stored
    with the input blocks and published to the block-list topic. The job fails if a message arrives
    after a later one has been processed. The ``verdicts`` table holds each message's outcome and
    whether it triggered a block.
    """
    job = StreamJob(spark, "stream_auto_block", output_dir, state_dir, pace)
    policy = PolicyState(job, Clock.ARRIVAL)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Use two state versions per batch so that a retry does not read its own automatic blocks.
        input_version = 2 * batch_id
        auto_block_version = 2 * batch_id + 1
        moderated_df = _moderate_batch(batch_df, policy, input_version).withColumn(
            "offends", offends()
        )
        metadata_columns = ["seq", "ts", "record_key", "receiver", "sender"]
        provisional_df = checkpoint_rows(
            moderated_df.select(*metadata_columns, "outcome", "offends")
        )
        verdicts, new_blocks = apply_feedback(provisional_df)
        updates = encode_block_updates(
            to_block_updates(verdicts.filter("triggers_block"))
        )
        # Use a separate partition range to avoid offset collisions with a concurrent publish.
        shifted_updates = updates.withColumn(
            "partition_id", F.col("partition_id") + TOPIC_PARTITIONS
        )
        job.producer().append(shifted_updates, [topics.BLOCK_LISTS], ["seq"])
        job.append(
            verdicts.select("seq", "outcome", "triggers_block"), "verdicts", batch_id
        )
        policy.blocks.commit(auto_block_version, new_blocks)

    logs = _union_log_streams(
        job, data_dir, "block_updates", "word_updates", in_order=True
    )
    job.run_in_order(logs, process_batch, [policy.blocks, policy.words], "messages.seq")
    return job.read("verdicts", "seq bigint, outcome string, triggers_block boolean")


def _union_log_streams(
    job: StreamJob, data_dir: str, *policy_logs: str, in_order: bool = False
) -> DataFrame:
    """Union the messages and the given policy logs into one stream with a struct column per log."""
    if in_order:
        messages = job.log_in_order(data_dir, "messages", spread=True)
        message_struct = F.struct(*messages.drop("_file").columns)
        combined_df = messages.select(message_struct.alias("messages"), "_file")
    else:
        max_files = job.pace.files_per_batch
        messages = stream_table(job.spark, data_dir, "messages", max_files, spread=True)
        combined_df = messages.select(F.struct("*").alias("messages"))
    for log_name in policy_logs:
        updates = stream_table(job.spark, data_dir, log_name).select(
            F.struct("*").alias(log_name)
        )
        combined_df = combined_df.unionByName(updates, allowMissingColumns=True)
    return combined_df


def _select_log_rows(batch_df: DataFrame, log_name: str) -> DataFrame:
    return batch_df.filter(F.col(log_name).isNotNull()).select(f"{log_name}.*")


def _moderate_batch(
    batch_df: DataFrame, policy: PolicyState, version: int
) -> DataFrame:
    """Commit a batch's policy updates, then moderate its messages.

    Only the updates are checkpointed. Rereading the messages is cheaper than caching them.
    """
    updates = checkpoint_rows(batch_df.filter(F.col("messages").isNull()))
    policy.learn_blocks(_select_log_rows(updates, "block_updates"), version)
    policy.learn_words(_select_log_rows(updates, "word_updates"), version)
    messages = _select_log_rows(batch_df, "messages")
    blocks = policy.blocks_for(messages, version)
    words = policy.words_for(messages, version)
    return moderate_messages(messages, blocks, words)


def _with_unblocked_copies(moderated_df: DataFrame) -> DataFrame:
    """Route each message by outcome, adding an unmasked copy if it passed the blocking stage."""
    is_unblocked = F.col("sender").isNotNull() & ~F.col("blocked")
    routes = F.array_compact(F.array("outcome", F.when(is_unblocked, UNBLOCKED)))
    is_copy = F.col("route") == UNBLOCKED
    content = F.when(is_copy, F.col("original_content")).otherwise(F.col("content"))
    routed_df = moderated_df.withColumn("route", F.explode(routes)).withColumn(
        "content", content
    )
    return routed_df.drop("original_content", "outcome", "hits")
