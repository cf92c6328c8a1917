"""Reports on moderation outcomes, using the policy as of each message's arrival."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.text import count_masks, fold_case
from chatsieve.functions.times import utc_day, utc_hour
from chatsieve.inputs import read_deliverable, read_moderated, read_words
from chatsieve.operators.masking import mask_words
from chatsieve.operators.moderation import OUTCOMES, outcome_counts
from chatsieve.operators.policy import Clock
from chatsieve.plans.ordered import top_n_per_group


def mask_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the masks shown in each delivered message and the masks typed by its sender."""
    word_rules = read_words(spark, data_dir, Clock.ARRIVAL)
    return mask_words(read_deliverable(spark, data_dir), word_rules).select(
        "seq",
        "receiver",
        "sender",
        count_masks("masked_content").alias("masks"),
        count_masks("content").alias("typed_masks"),
    )


def inbox_latest(spark: SparkSession, data_dir: str, *, size: int = 20) -> DataFrame:
    """Return each recipient's latest delivered messages, masked, with the total inbox size.

    The latest messages are selected first, so only the returned rows need masking.
    """
    delivered = read_deliverable(spark, data_dir).filter(F.col("receiver").isNotNull())
    delivered = delivered.select("receiver", "seq", "ts", "sender", "content")
    latest = top_n_per_group(
        delivered, ["receiver"], [F.desc("ts"), F.desc("seq")], size
    )
    inbox_sizes = delivered.groupBy("receiver").agg(F.count("*").alias("inbox_size"))
    masked = mask_words(latest, read_words(spark, data_dir, Clock.ARRIVAL))
    content = F.col("masked_content").alias("content")
    return masked.join(inbox_sizes, "receiver").select(
        "receiver", "place", "seq", "ts", "sender", content, "inbox_size"
    )


def moderation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes and distinct senders per UTC hour, per day and overall.

    Messages are pre-aggregated to one row per hour and sender before the rollup.
    """
    count_cols = [*OUTCOMES, "masked"]
    hourly_counts = (
        read_moderated(spark, data_dir)
        .groupBy(
            utc_day("ts").alias("utc_day"),
            utc_hour("ts").alias("utc_hour"),
            fold_case("sender").alias("sender"),
        )
        .agg(*outcome_counts())
    )
    # A row of zeros with a null day ensures a grand total even when there are no messages.
    zero_row = spark.range(1, numPartitions=1).select(
        *(F.lit(0).alias(name) for name in count_cols)
    )
    grain = F.get(F.lit(["hour", "day", "total"]), F.bit_count(F.grouping_id()))
    return (
        hourly_counts.unionByName(zero_row, allowMissingColumns=True)
        .rollup("utc_day", "utc_hour")
        .agg(
            grain.alias("grain"),
            *(F.sum(name).alias(name) for name in count_cols),
            F.count_distinct("sender").alias("senders"),
        )
        .filter(F.col("utc_day").isNotNull() | (F.col("grain") == "total"))
        .select("grain", "utc_day", "utc_hour", *count_cols, "senders")
    )
