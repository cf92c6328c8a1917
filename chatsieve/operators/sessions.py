"""Sessionization of messages between two users, in either direction, by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.functions.text import fold_case
from chatsieve.functions.times import floor_time, shift_time

PAIR = ("user_a", "user_b")


def build_session_fragments(messages: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate message counts and ``hits`` per user pair and tumbling window of ``gap_seconds``.

    A pair's messages within one window always belong to the same session. This partial
    aggregation limits even the busiest pair to one row per window.
    """
    participants = (fold_case("sender"), fold_case("receiver"))
    return (
        messages.dropna(subset=["sender", "receiver"])
        .groupBy(
            F.least(*participants).alias("user_a"),
            F.greatest(*participants).alias("user_b"),
            floor_time("ts", gap_seconds).alias("period"),
        )
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("message_count"),
            F.sum("hits").alias("hits"),
        )
        .drop("period")
    )


def merge_sessions(
    sessions: DataFrame, fragments: DataFrame, gap_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Merge fragments into sessions; return the new or updated sessions and the superseded ones.

    A session is keyed by user pair and start time. A late-arriving fragment can move the start
    earlier or bridge a gap; an existing session whose start changes this way is superseded.
    """
    intervals = sessions.withColumn("is_new", F.lit(False)).unionByName(
        fragments.withColumn("is_new", F.lit(True))
    )
    pair_window = Window.partitionBy(*PAIR).orderBy("start_ts")
    prev_max_end = F.max("end_ts").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = F.coalesce(
        F.col("start_ts") > shift_time(prev_max_end, gap_seconds), F.lit(True)
    )
    sessionized = intervals.withColumn(
        "opening", F.when(is_start, F.col("start_ts"))
    ).withColumn("session", F.max("opening").over(pair_window))
    upserts = (
        sessionized.groupBy(*PAIR, F.col("session").alias("start_ts"))
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("message_count").alias("message_count"),
            F.sum("hits").alias("hits"),
            F.bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
    )
    superseded = sessionized.filter(
        ~F.col("is_new") & (F.col("start_ts") != F.col("session"))
    )
    return upserts.select(*sessions.columns), superseded.select(*sessions.columns)
