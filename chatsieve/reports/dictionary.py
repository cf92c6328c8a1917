"""Reports on the contents, data quality and impact of the banned-word dictionary."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.functions.text import fold_case
from chatsieve.functions.times import WEEK, shift_time
from chatsieve.inputs import read_deliverable, read_words
from chatsieve.operators.masking import join_tokens, find_word_hits
from chatsieve.operators.policy import Clock, filter_bans
from chatsieve.operators.word_flags import (
    build_ban_periods,
    get_latest_flags,
    with_ban_state,
)
from chatsieve.plans.lookups import Lookup, lookup_join, get_shuffle_partitions
from chatsieve.sources.tables import read_table, read_texts

_TEXT_BYTES_PER_TASK = 4 * 1024 * 1024


def banned_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case-folded word ever banned, its first ban and whether any ban is active."""
    flags = get_latest_flags(read_table(spark, data_dir, "word_updates"))
    return (
        flags.filter(F.col("ever_banned") & (F.col("word") != ""))
        .groupBy(fold_case("word").alias("word"))
        .agg(
            F.min("first_ban_seq").alias("first_ban_seq"),
            F.count("*").alias("spellings"),
            F.bool_or("banned").alias("still_active"),
        )
    )


def ban_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ban intervals for each exact spelling; open intervals have a null end."""
    return build_ban_periods(read_table(spark, data_dir, "word_updates"))


def dictionary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ineffective or conflicting dictionary entries, one row per word and issue.

    ``unmatchable``: a ban that no token can match. ``lift_without_ban``: lifted but never banned.
    ``lift_ignored``: lifted but still masked. ``case_conflict``: a case variant of the word
    has the opposite flag.
    """
    flags = get_latest_flags(read_table(spark, data_dir, "word_updates"))
    flags = flags.withColumn("folded", fold_case("word"))
    word = F.col("word")
    banned = F.col("banned")
    ever_banned = F.col("ever_banned")
    case_conflicts = (
        flags.groupBy("folded")
        .agg((F.bool_or(banned) & ~F.bool_and(banned)).alias("disputed"))
        .filter("disputed")
    )
    checks = {
        "unmatchable": ever_banned & ((word == "") | word.contains(" ")),
        "lift_without_ban": ~ever_banned,
        "lift_ignored": ever_banned & ~banned,
        "case_conflict": F.col("disputed"),
    }
    issues = F.array_compact(
        F.array(*(F.when(check, name) for name, check in checks.items()))
    )
    return lookup_join(
        flags, case_conflicts, ["folded"], "left", spread_by=["word"]
    ).select("word", F.explode(issues).alias("issue"), "last_seq")


def word_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each banned word was masked in delivered messages, including zero counts."""
    words = read_words(spark, data_dir, Clock.ARRIVAL)
    delivered = read_deliverable(spark, data_dir).select("seq", "sender", "content")
    hit_counts = (
        find_word_hits(delivered, words)
        .groupBy("word", "seq", fold_case("sender").alias("sender"))
        .count()
        .groupBy("word")
        .agg(
            F.sum("count").alias("hits"),
            F.count("*").alias("message_count"),
            F.count_distinct("sender").alias("sender_count"),
        )
    )
    return words.table.rows.select("word").join(hit_counts, "word", "left").fillna(0)


def lifted_word_overmasking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word that were masked after all its bans had been lifted."""
    texts = read_texts(spark, data_dir).select("seq", "content")
    hits = find_word_hits(texts, read_words(spark, data_dir, Clock.ARRIVAL)).select(
        "word", "seq"
    )
    return (
        with_ban_state(hits, read_table(spark, data_dir, "word_updates"))
        .filter(~F.col("active"))
        .groupBy("word")
        .agg(
            F.count("*").alias("tokens"),
            F.count_distinct("seq").alias("message_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def proposed_ban_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the past tokens and messages that each proposed new ban would have masked on its own.

    ``newly_masked`` counts the messages that match no existing ban. Proposals and bans share one
    lookup, so the texts are tokenized once. If common words are proposed, most tokens match, so
    matches are repartitioned before aggregation, with a partition count based on total text size.
    """
    proposals = read_table(spark, data_dir, "word_batches").select(
        "batch_id", F.explode("ban_words").alias("spelling")
    )
    existing_bans = filter_bans(read_table(spark, data_dir, "word_updates")).select(
        "word"
    )
    word_lookup = Lookup.of(
        proposals.filter(F.col("spelling") != "")
        .select("batch_id", fold_case("spelling").alias("word"))
        .unionByName(existing_bans, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.count_distinct("batch_id").alias("batch_count"),
            F.bool_or(F.col("batch_id").isNull()).alias("banned"),
        )
    )
    text_bytes = F.zeroifnull(F.sum(F.octet_length("content")))
    partition_estimate = read_table(spark, data_dir, "messages").agg(
        text_bytes / _TEXT_BYTES_PER_TASK
    )
    impact = (
        join_tokens(read_texts(spark, data_dir), word_lookup)
        .repartition(
            max(ceil(partition_estimate.first()[0]), get_shuffle_partitions(spark)),
            "seq",
        )
        .groupBy("seq", "word", "banned")
        .count()
        .withColumn(
            "already_masked", F.bool_or("banned").over(Window.partitionBy("seq"))
        )
        .filter(~F.col("banned"))
        .groupBy("word")
        .agg(
            F.sum("count").alias("tokens"),
            F.count("*").alias("message_count"),
            F.count_if(~F.col("already_masked")).alias("newly_masked"),
        )
    )
    proposed_words = word_lookup.rows.filter(~F.col("banned")).select(
        "word", "batch_count"
    )
    return proposed_words.join(impact, "word", "left").fillna(0)


def ban_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages using each word in the week before and the week after its first ban."""
    first_bans = Lookup.of(
        filter_bans(read_table(spark, data_dir, "word_updates"))
        .groupBy("word")
        .agg(F.min_by("ts", "seq").alias("ban_ts"))
    )
    ts, ban_ts = F.col("ts"), F.col("ban_ts")
    counts = (
        join_tokens(read_texts(spark, data_dir), first_bans)
        .select("word", "seq", ts, ban_ts)
        .distinct()
        .groupBy("word")
        .agg(
            F.count_if((ts >= shift_time(ban_ts, -WEEK)) & (ts < ban_ts)).alias(
                "messages_before"
            ),
            F.count_if((ts >= ban_ts) & (ts < shift_time(ban_ts, WEEK))).alias(
                "messages_after"
            ),
        )
    )
    return first_bans.rows.join(counts, "word", "left").fillna(0)
