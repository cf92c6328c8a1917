"""Reports on sender behavior: moderation history, quota usage and moderation evasion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.text import fingerprint, fold_case, case_folded_tokens
from chatsieve.functions.times import utc_day
from chatsieve.inputs import read_blocks, read_moderated, read_words
from chatsieve.operators.blocking import flag_blocked
from chatsieve.operators.masking import mask_words
from chatsieve.operators.moderation import outcome_counts
from chatsieve.operators.policy import Clock, block_pairs
from chatsieve.operators.quotas import apply_quotas, quotas_to_credits
from chatsieve.plans.lookups import lookup_join
from chatsieve.plans.ordered import top_n_per_group, with_preceding_aggregates
from chatsieve.plans.scratch import checkpoint_rows
from chatsieve.sources.tables import read_table, read_texts


def sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize moderation history in one row per case-folded sender, for account review."""
    count_cols = ["sent", "blocked", "delivered", "masked"]
    sender_stats = (
        read_moderated(spark, data_dir)
        .filter(F.col("sender").isNotNull())
        .groupBy(fold_case("sender").alias("sender"))
        .agg(
            F.count("*").alias("sent"),
            *outcome_counts(),
            F.count_distinct("record_key").alias("recipients"),
        )
    )
    blocked_by_counts = (
        block_pairs(read_table(spark, data_dir, "block_updates"))
        .groupBy(F.col("blocked_user").alias("sender"))
        .agg(F.count("*").alias("blocked_by"))
    )
    violation_rate = (F.col("blocked") + F.col("masked")) / F.col("sent")
    return (
        sender_stats.join(blocked_by_counts, "sender", "left")
        .fillna(0)
        .select(
            "sender",
            *count_cols,
            "recipients",
            "blocked_by",
            violation_rate.alias("trouble_rate"),
        )
    )


def top_offenders_daily(
    spark: SparkSession, data_dir: str, *, size: int = 10
) -> DataFrame:
    """Return each UTC day's top senders by words banned as of arrival, blocked messages included."""
    with_sender = read_texts(spark, data_dir).filter(F.col("sender").isNotNull())
    daily_hits = (
        mask_words(with_sender, read_words(spark, data_dir, Clock.ARRIVAL))
        .filter(F.col("hits") > 0)
        .groupBy(utc_day("ts").alias("utc_day"), fold_case("sender").alias("sender"))
        .agg(F.sum("hits").alias("hits"), F.count("*").alias("message_count"))
    )
    ranked = top_n_per_group(
        daily_hits, ["utc_day"], [F.desc("hits"), F.col("sender")], size
    )
    return ranked.select("utc_day", "place", "sender", "hits", "message_count")


def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's quota usage and first refusal, including senders with no quota."""
    quotas = read_table(spark, data_dir, "user_quotas")
    attempts = read_table(spark, data_dir, "messages").select("seq", "sender").dropna()
    is_refused = ~F.col("admitted")
    usage = (
        apply_quotas(attempts, quotas_to_credits(quotas))
        .groupBy(F.col("sender").alias("user_name"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("admitted").alias("admitted"),
            F.count_if(is_refused).alias("refused"),
            F.min(F.when(is_refused, F.col("seq"))).alias("first_refused_seq"),
        )
    )
    count_cols = ["attempts", "admitted", "refused"]
    remaining = F.greatest("quota", F.lit(0)) - F.col("admitted")
    return (
        quotas.join(usage, "user_name", "full")
        .fillna(0, count_cols)
        .select(
            "user_name",
            "quota",
            *count_cols,
            remaining.alias("remaining"),
            "first_refused_seq",
        )
    )


def mass_mailings(
    spark: SparkSession, data_dir: str, *, min_receivers: int = 10
) -> DataFrame:
    """Find texts that one sender sent to many recipients in a UTC day, ignoring case and spacing.

    A first pass counts messages per sender and day without reading their content, so the
    aggregation by text only processes senders and days with enough messages to qualify.
    """
    sender_day_keys = ["sender", "utc_day"]
    messages = (
        read_texts(spark, data_dir)
        .dropna(subset=["sender", "receiver"])
        .withColumns({"sender": fold_case("sender"), "utc_day": utc_day("ts")})
    )
    high_volume_days = (
        messages.groupBy(*sender_day_keys)
        .count()
        .filter(F.col("count") >= min_receivers)
    )
    return (
        lookup_join(messages, high_volume_days, sender_day_keys)
        .filter(F.rtrim("content") != "")
        .groupBy(
            *sender_day_keys,
            F.array_join(case_folded_tokens("content"), " ").alias("wording"),
        )
        .agg(
            F.count_distinct(fold_case("receiver")).alias("receivers"),
            F.count("*").alias("message_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter(F.col("receivers") >= min_receivers)
    )


def block_evasion_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unblocked messages with the same record key and content as an earlier blocked message.

    Most key and content pairs are unique, so counting short hashes filters them out before the
    block list join. The remaining rows are shuffled with digests instead of content, and only
    texts that were blocked at least once are sorted.
    """
    messages = read_texts(spark, data_dir).dropna(subset=["record_key", "sender"])
    digests = messages.filter(F.rtrim("content") != "").select(
        *("seq", "record_key", "sender"),
        F.xxhash64("record_key", "content").alias("hash"),
        fingerprint("record_key", "content").alias("text"),
    )
    duplicate_hashes = (
        digests.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = checkpoint_rows(
        lookup_join(digests, duplicate_hashes, ["hash"], "semi").drop("hash")
    )
    flagged = checkpoint_rows(
        flag_blocked(candidates, read_blocks(spark, data_dir, Clock.ARRIVAL))
    )
    first_blocked = (
        flagged.filter("blocked").groupBy("text").agg(F.min("seq").alias("since"))
    )
    duplicates = checkpoint_rows(
        lookup_join(flagged, first_blocked, ["text"]).filter("seq >= since")
    )
    blocked_message = F.when(F.col("blocked"), F.struct("seq", "sender"))
    return (
        with_preceding_aggregates(
            duplicates, ["text"], ["seq"], maxima={"original": blocked_message}
        )
        .filter(~F.col("blocked"))
        .select(
            "seq",
            "record_key",
            "sender",
            F.col("original.seq").alias("blocked_seq"),
            F.col("original.sender").alias("blocked_sender"),
        )
    )
