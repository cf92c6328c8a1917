"""Reports on harassment that spans multiple messages from senders the target has not blocked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.text import user_id
from chatsieve.functions.times import utc_day
from chatsieve.inputs import read_moderated
from chatsieve.operators.moderation import is_delivered
from chatsieve.plans.ordered import with_preceding_aggregates
from chatsieve.plans.scratch import checkpoint_rows


def unanswered_streaks(
    spark: SparkSession, data_dir: str, *, min_messages: int = 5
) -> DataFrame:
    """Find streaks of messages delivered from one user to another with no reply in between.

    Streaks follow arrival order. ``masked`` counts a streak's messages that had a banned word.
    """
    conversation_keys = ["user_a", "user_b"]
    user_cols = ("sender", "receiver")
    deliveries = _read_deliveries(spark, data_dir).withColumns(
        {"user_a": F.least(*user_cols), "user_b": F.greatest(*user_cols)}
    )
    is_from_a = F.col("sender") == F.col("user_a")
    seq = F.col("seq")
    max_exprs = {
        "last_from_a": F.when(is_from_a, seq),
        "last_from_b": F.when(~is_from_a, seq),
    }
    last_reply_seq = F.when(is_from_a, F.col("last_from_b")).otherwise(
        F.col("last_from_a")
    )
    return (
        with_preceding_aggregates(
            checkpoint_rows(deliveries), conversation_keys, ["seq"], maxima=max_exprs
        )
        .groupBy(*user_cols, last_reply_seq.alias("last_answer"))
        .agg(
            F.min(seq).alias("first_seq"),
            F.max(seq).alias("last_seq"),
            F.count("*").alias("message_count"),
            F.count_if("is_masked").alias("masked"),
        )
        .filter(F.col("message_count") >= min_messages)
        .drop("last_answer")
    )


def pile_ons(
    spark: SparkSession, data_dir: str, *, min_offenders: int = 3
) -> DataFrame:
    """Find users who received banned words from several senders on the same UTC day.

    The ``offenders`` must also be at least half of all ``senders`` who reached the user that day,
    which distinguishes targeted users from high-traffic accounts.
    """
    return (
        _read_deliveries(spark, data_dir)
        .groupBy("receiver", "utc_day", "sender")
        .agg(F.count_if("is_masked").alias("masked"))
        .groupBy("receiver", "utc_day")
        .agg(
            F.count_if(F.col("masked") > 0).alias("offenders"),
            F.count("*").alias("senders"),
            F.sum("masked").alias("masked"),
        )
        .filter(
            F.col("offenders") >= F.greatest(F.lit(min_offenders), F.col("senders") / 2)
        )
    )


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read metadata of messages delivered between distinct users, with case-folded user IDs."""
    return (
        read_moderated(spark, data_dir)
        .filter(is_delivered())
        .select(
            "seq",
            utc_day("ts").alias("utc_day"),
            user_id("sender").alias("sender"),
            user_id("receiver").alias("receiver"),
            (F.col("hits") > 0).alias("is_masked"),
        )
        .filter(F.col("sender") != F.col("receiver"))
    )
