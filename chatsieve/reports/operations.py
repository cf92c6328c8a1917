"""Service health reports covering processing completeness and input integrity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.functions.times import MINUTE, floor_time
from chatsieve.inputs import read_blocks, read_finish_times
from chatsieve.operators.moderation import BLOCKED, DELIVERED, REJECTED, route_messages
from chatsieve.operators.policy import Clock
from chatsieve.plans.ordered import with_preceding_aggregates
from chatsieve.plans.scratch import checkpoint_rows
from chatsieve.sources import topics
from chatsieve.sources.tables import read_table


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row reconciling the finished message count with the sum of all quotas.

    Only messages with a record key count as finished; the rest are ``unkeyed`` unless rejected.
    ``pending`` is negative if more messages were sent than the quotas allow.
    """
    routed = route_messages(
        read_table(spark, data_dir, "messages"),
        read_blocks(spark, data_dir, Clock.ARRIVAL),
    )
    outcome = F.col("outcome")
    is_unkeyed = F.col("record_key").isNull() & (outcome != REJECTED)
    classified = routed.select(
        F.when(is_unkeyed, "unkeyed").otherwise(outcome).alias("outcome")
    )
    quotas = read_table(spark, data_dir, "user_quotas").select("quota")
    categories = (BLOCKED, DELIVERED, "unkeyed", REJECTED)
    return (
        classified.unionByName(quotas, allowMissingColumns=True)
        .agg(
            F.coalesce(F.sum("quota"), F.lit(0)).alias("expected"),
            F.count(outcome).alias("received"),
            *(
                F.count_if(outcome == category).alias(category)
                for category in categories
            ),
        )
        .withColumn("pending", F.col("expected") - F.col(BLOCKED) - F.col(DELIVERED))
        .withColumn("all_processed", F.col("pending") == 0)
    )


def receipt_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unfinished messages, messages finished more than once, and orphaned receipts."""
    messages = read_table(spark, data_dir, "messages").select("seq")
    receipts = read_table(spark, data_dir, "receipts").select("seq", "finished_ts")
    receipt_count = F.col("receipt_count")
    finding = (
        F.when(~F.col("was_sent"), "stray")
        .when(receipt_count == 0, "unfinished")
        .when(receipt_count > 1, "repeated")
    )
    return (
        receipts.unionByName(messages, allowMissingColumns=True)
        .distinct()
        .groupBy("seq")
        .agg(
            F.bool_or(F.col("finished_ts").isNull()).alias("was_sent"),
            F.count("finished_ts").alias("receipt_count"),
            F.min("finished_ts").alias("first_finished_ts"),
            F.max("finished_ts").alias("last_finished_ts"),
        )
        .select(
            "seq",
            finding.alias("finding"),
            receipt_count,
            "first_finished_ts",
            "last_finished_ts",
        )
        .filter(F.col("finding").isNotNull())
    )


def backlog_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog of unfinished messages for each minute with an arrival or completion."""
    finished_ts = F.col("finished_ts")
    dequeued_ts = F.when(finished_ts.isNotNull(), F.greatest("ts", finished_ts))
    is_enqueue = F.col("move") == 0
    minute_counts = (
        read_finish_times(spark, data_dir)
        .select(F.posexplode(F.array("ts", dequeued_ts)).alias("move", "at"))
        .filter(F.col("at").isNotNull())
        .groupBy(floor_time("at", MINUTE).alias("minute_start"))
        .agg(
            F.count_if(is_enqueue).alias("entered"),
            F.count_if(~is_enqueue).alias("finished"),
        )
    )
    net_change = F.col("entered") - F.col("finished")
    timeline = checkpoint_rows(
        minute_counts.withColumn("second", F.unix_seconds("minute_start"))
    )
    return with_preceding_aggregates(
        timeline, [], ["second"], sums={"before": net_change}
    ).select(*minute_counts.columns, (F.col("before") + net_change).alias("backlog"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate and out-of-order records per partition of a raw topic archive."""
    partition_cols = ["topic", "partition_id"]
    offset, ts = F.col("record_offset"), F.col("ts")
    records = (
        topics.read_topics(spark, data_dir)
        .groupBy(*partition_cols, offset)
        .agg(F.min(ts).alias("ts"), F.count("*").alias("copies"))
    )
    max_exprs = {"previous_offset": offset, "latest_ts": ts}
    gap_size = F.coalesce(offset - F.col("previous_offset") - 1, F.lit(0))
    return (
        with_preceding_aggregates(
            checkpoint_rows(records),
            partition_cols,
            ["record_offset"],
            maxima=max_exprs,
        )
        .groupBy(*partition_cols)
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.count("*").alias("records"),
            F.sum(F.col("copies") - 1).alias("repeats"),
            F.sum(gap_size).alias("missing"),
            F.count_if(gap_size > 0).alias("gaps"),
            F.count_if(ts < F.col("latest_ts")).alias("out_of_order"),
        )
    )


def partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of non-null record keys in each topic partition.

    ``top_key`` has the most records, making it the hot key if the partition lags. ``split_keys``
    counts keys that also occur in another partition of the topic. Brokers preserve order only
    within a partition, so such a key's messages, or a word's ban and unban, may be reordered.
    """
    key = F.col("key_bytes")
    record_count = F.col("records")
    top_key = F.min_by(key, F.struct(-record_count, key))
    return (
        topics.read_topics(spark, data_dir)
        .filter(key.isNotNull())
        .groupBy("topic", "partition_id", key)
        .agg(F.count_distinct("record_offset").alias("records"))
        .withColumn("partitions", F.count("*").over(Window.partitionBy("topic", key)))
        .groupBy("topic", "partition_id")
        .agg(
            F.sum(record_count).alias("records"),
            F.count("*").alias("keys"),
            F.make_valid_utf8(top_key.cast("string")).alias("top_key"),
            F.max(record_count).alias("top_key_records"),
            F.count_if(F.col("partitions") > 1).alias("split_keys"),
        )
    )
