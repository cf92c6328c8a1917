"""Reports on block list history, blocked users and incorrect blocking decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.text import fold_case
from chatsieve.inputs import read_blocks
from chatsieve.operators.block_lists import build_list_history
from chatsieve.operators.blocking import flag_blocked, join_block_pairs
from chatsieve.operators.policy import (
    BLOCK_PAIR,
    Clock,
    block_pairs,
    explode_block_lists,
    find_mutual_blocks,
)
from chatsieve.plans.lookups import Lookup, lookup_join
from chatsieve.plans.ordered import top_n_overall
from chatsieve.sources.tables import read_table


def block_list_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block list changelog: the users each update added and the resulting list size."""
    return build_list_history(read_table(spark, data_dir, "block_updates"))


def block_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each blocked message with the update and list entry that first blocked its sender."""
    entry = F.struct(
        F.col("seq").alias("update_seq"),
        "list_position",
        F.col("ts").alias("update_ts"),
        "listed_as",
    )
    first_entries = (
        explode_block_lists(read_table(spark, data_dir, "block_updates"))
        .groupBy(*BLOCK_PAIR)
        .agg(F.min(entry).alias("entry"))
        .select(*BLOCK_PAIR, "entry.*")
    )
    return (
        join_block_pairs(read_table(spark, data_dir, "messages"), first_entries)
        .filter(F.col("update_seq") < F.col("seq"))
        .select("seq", "record_key", "sender", "update_seq", "update_ts", "listed_as")
    )


def block_pair_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages sent before and after each block took effect."""
    blocks = read_blocks(spark, data_dir, Clock.ARRIVAL)
    is_blocked = blocks.in_force()
    traffic = (
        join_block_pairs(read_table(spark, data_dir, "messages"), blocks.table)
        .groupBy(*BLOCK_PAIR)
        .agg(
            F.count_if(~is_blocked).alias("messages_before"),
            F.count_if(is_blocked).alias("messages_after"),
            F.max(F.when(is_blocked, F.col("ts"))).alias("last_attempt_ts"),
        )
    )
    pairs = blocks.table.rows.withColumnRenamed("since", "since_seq")
    return pairs.join(traffic, list(BLOCK_PAIR), "left").fillna(0)


def most_blocked_users(
    spark: SparkSession, data_dir: str, *, size: int = 100
) -> DataFrame:
    """Return the top ``size`` users by the number of list owners who blocked them."""
    block_counts = (
        block_pairs(read_table(spark, data_dir, "block_updates"))
        .filter(F.col("blocked_user") != "")
        .groupBy("blocked_user")
        .agg(F.count("*").alias("owners"), F.min("since").alias("first_seq"))
    )
    ranked = top_n_overall(
        block_counts, [F.desc("owners"), F.col("blocked_user")], size
    )
    return ranked.select("place", *block_counts.columns)


def mutual_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users who have blocked each other, and who blocked first."""
    first_blocker = F.when(F.col("a_seq") < F.col("b_seq"), F.col("user_a")).otherwise(
        F.col("user_b")
    )
    pairs = find_mutual_blocks(read_table(spark, data_dir, "block_updates"))
    return pairs.withColumn("first_blocker", first_blocker)


def misrouted_block_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that bypassed the receiver's block list due to a null or wrong record key."""
    blocks = read_blocks(spark, data_dir, Clock.ARRIVAL)
    key = F.col("record_key")
    receiver = F.col("receiver")
    misrouted = read_table(spark, data_dir, "messages").filter(
        ~key.eqNullSafe(receiver)
    )
    cause = F.when(key.isNull(), "null_key").when(
        fold_case(key) == fold_case(receiver), "key_case"
    )
    rekeyed = (
        flag_blocked(misrouted, blocks)
        .filter(~F.col("blocked"))
        .select(
            "seq",
            "receiver",
            "sender",
            key.alias("used_key"),
            receiver.alias("record_key"),
            cause.otherwise("other_key").alias("cause"),
        )
    )
    return (
        flag_blocked(rekeyed, blocks)
        .filter("blocked")
        .select(
            "seq", F.col("used_key").alias("record_key"), "receiver", "sender", "cause"
        )
    )


def late_block_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose block verdict differs between event time and arrival order.

    A ``leaked`` message is blocked only by event time, an ``overblocked`` one only by arrival.
    """
    first_blocks = (
        explode_block_lists(read_table(spark, data_dir, "block_updates"))
        .groupBy(*BLOCK_PAIR)
        .agg(F.min("seq").alias("block_seq"), F.min("ts").alias("block_ts"))
    )
    blocked_by_arrival = F.col("block_seq") < F.col("seq")
    blocked_by_event_time = F.col("block_ts") <= F.col("ts")
    kind = (
        F.when(blocked_by_event_time, "leaked").otherwise("overblocked").alias("kind")
    )
    return (
        join_block_pairs(read_table(spark, data_dir, "messages"), first_blocks)
        .filter(blocked_by_arrival != blocked_by_event_time)
        .select("seq", "ts", "record_key", "sender", kind, "block_seq", "block_ts")
    )


def name_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidental blocks for accounts whose names differ only by case.

    Listing one account blocks every account with the same case-folded name. An account's accidental
    blockers are therefore its group's blockers minus its own, which avoids a pairwise self-join.
    """
    accounts = read_table(spark, data_dir, "user_quotas").select(
        "user_name", fold_case("user_name").alias("family")
    )
    name_groups = (
        accounts.groupBy("family")
        .agg((F.count("*") - 1).alias("twins"))
        .filter("twins > 0")
    )
    collisions = Lookup.of(
        lookup_join(accounts, name_groups, ["family"], spread_by=["user_name"])
    )
    entries = explode_block_lists(read_table(spark, data_dir, "block_updates")).select(
        "seq", "record_key", F.col("listed_as").alias("user_name")
    )
    matched_entries = lookup_join(entries, collisions, ["user_name"])
    owner_count = F.count_distinct("record_key")
    direct_counts = matched_entries.groupBy("user_name").agg(
        owner_count.alias("listed_by")
    )
    group_counts = matched_entries.groupBy("family").agg(
        owner_count.alias("family_listed_by")
    )
    account_counts = collisions.rows.join(direct_counts, "user_name", "left")
    accidental_count = F.col("family_listed_by") - F.col("listed_by")
    return (
        lookup_join(
            account_counts, group_counts, ["family"], "left", spread_by=["user_name"]
        )
        .fillna(0)
        .select(
            "user_name",
            "twins",
            "listed_by",
            accidental_count.alias("blocked_by_accident"),
        )
    )
