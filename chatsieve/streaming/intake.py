"""Pre-moderation filters: deduplicate producer retries and enforce sender quotas.

Both process messages in ``seq`` order. Backlog files may hold messages in any order, but the job
fails if a message arrives after a later one has already been processed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.functions.text import fingerprint
from chatsieve.operators.quotas import apply_quotas, quotas_to_credits
from chatsieve.plans.lookups import Lookup
from chatsieve.plans.scratch import checkpoint_rows
from chatsieve.sources.schemas import SCHEMAS
from chatsieve.sources.tables import read_table, require_distinct_dirs
from chatsieve.streaming.runner import BACKLOG, Pace, StreamJob

ADMITTED = "admitted"
REFUSED = "refused"


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Deduplicate messages, however late a retry arrives, and append to the ``messages`` table.

    Spark's state holds only each message's digest and minimum ``seq``. Each batch contains its
    messages unioned with the updated state entries, and keeps messages whose ``seq`` matches one.
    Unlike ``dropDuplicates``, this always keeps the first occurrence, and duplicates are partially
    aggregated before the shuffle, so a retry storm does not overload a single task.
    """
    if output_dir is not None:
        require_distinct_dirs(spark, data_dir, output_dir)
    job = StreamJob(spark, "stream_drop_resends", output_dir, state_dir, pace)
    messages = job.log_in_order(data_dir, "messages")
    digest = fingerprint("record_key", "content", "receiver", "sender", "blocked")
    first_seen = messages.groupBy("ts", digest.alias("digest")).agg(
        F.min("seq").alias("seq")
    )
    is_first = F.count("digest").over(Window.partitionBy("seq")) > 0

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = batch_df.withColumn(
            "keep", is_first & F.col("digest").isNull()
        ).filter("keep")
        job.append(deduped_df.drop("digest", "keep"), "messages", batch_id)

    messages_with_state = messages.unionByName(
        first_seen.drop("ts"), allowMissingColumns=True
    )
    job.run_in_order(messages_with_state, process_batch, stateful=True)
    return job.read("messages", SCHEMAS["messages"])


def stream_sender_quota(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Enforce each sender's quota on live messages. A quota never resets.

    The ``charged`` table is partitioned into ``route=admitted`` and ``route=refused``. Quota usage
    per sender is persisted across restarts.
    """
    job = StreamJob(spark, "stream_sender_quota", output_dir, state_dir, pace)
    initial_credits = quotas_to_credits(read_table(spark, data_dir, "user_quotas"))
    usage = job.state("used_quota", "sender string, used bigint", ["sender"], F.sum)
    route = F.when(F.col("admitted"), ADMITTED).otherwise(REFUSED)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        sender_counts = Lookup.of(messages.groupBy("sender").count())
        balances = checkpoint_rows(
            initial_credits.join(sender_counts.join_side, "sender")
            .join(
                usage.read(batch_id - 1, sender_counts.rows.select("sender")),
                "sender",
                "left",
            )
            .withColumn(
                "credit", F.greatest(F.col("credit") - F.zeroifnull("used"), F.lit(0))
            )
        )
        charged = apply_quotas(
            messages, balances.select("sender", "credit")
        ).withColumn("route", route)
        job.route(charged, "charged", "route", [ADMITTED, REFUSED], batch_id)
        usage.commit(
            batch_id,
            balances.select("sender", F.least("credit", "count").alias("used")),
        )

    job.run_in_order(job.log_in_order(data_dir, "messages"), process_batch, [usage])
    return job.read(
        "charged", "seq bigint, sender string, admitted boolean, remaining int"
    )
